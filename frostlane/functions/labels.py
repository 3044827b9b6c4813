"""String expressions for display labels and normalised match keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_padded_id(prefix: str, id_col: str, width: int) -> Column:
    """Zero-pad an ID to `width` and prepend `prefix`; longer IDs are never truncated."""
    digits = F.col(id_col).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def location_label() -> Column:
    """Format a location as 'city, province'. Multiple facilities can share a label."""
    return F.concat("city", F.lit(", "), "province_state")


def verdict(passed: Column) -> Column:
    """Return a `result` column: PASS if `passed` is true, FAIL if it is false or null."""
    return F.when(passed, "PASS").otherwise("FAIL").alias("result")


def normalised_email() -> Column:
    """Trim surrounding spaces from the email address and lowercase its ASCII letters."""
    return F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)


def normalised_phone() -> Column:
    """Strip non-digit characters from the phone number."""
    return F.regexp_replace("phone", "[^0-9]", "")
