"""SQL predicates that are true when a row violates its table's row-level constraints."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from frostlane.model.spec import Table, quoted


def missing_values(table: Table) -> dict[str, str]:
    """Map each required column to an IS NULL predicate."""
    return {
        field.name: f"{field.name} IS NULL" for field in table.fields if field.required
    }


def overlong_text(table: Table) -> dict[str, str]:
    """Map each length-limited column to a predicate that detects values over the limit."""
    return {
        field.name: f"length({field.name}) > {field.max_length}"
        for field in table.fields
        if field.max_length is not None
    }


def decimal_overflow_conditions(source: Table, target: Table) -> dict[str, str]:
    """Build predicates for `source` values that overflow `target` decimal types after rounding."""
    decimal_types = {
        field.name: field.type.simpleString()
        for field in target.fields
        if isinstance(field.type, DecimalType) and field.name in source.columns
    }
    return {
        name: f"{name} IS NOT NULL AND try_cast({name} AS {decimal_type}) IS NULL"
        for name, decimal_type in decimal_types.items()
    }


def broken_rules(table: Table) -> dict[str, str]:
    """Map each row rule to its negation. A null result does not count as a violation."""
    return {name: f"NOT ({rule})" for name, rule in table.rules.items()}


def failure_reasons(conditions: Mapping[str, str]) -> Column:
    """Return the semicolon-separated names of the true conditions, or null if there are none."""
    if not conditions:
        return F.lit(None).cast("string")
    reasons_sql = ", ".join(
        f"if({sql}, {quoted(name)}, NULL)" for name, sql in conditions.items()
    )
    return F.when(any_of(conditions), F.expr(f"concat_ws('; ', {reasons_sql})"))


def any_of(conditions: Mapping[str, str]) -> Column:
    """Check whether any condition is true, treating null as false."""
    return F.expr(" OR ".join(f"({sql}) IS TRUE" for sql in conditions.values()))


def row_violation_conditions(table: Table) -> dict[str, str]:
    """Return all row-level violation predicates, keyed by failure message."""
    conditions_by_template = {
        "{} is missing": missing_values(table),
        "{} is too long": overlong_text(table),
        "breaks rule {}": broken_rules(table),
    }
    return {
        template.format(name): condition
        for template, conditions in conditions_by_template.items()
        for name, condition in conditions.items()
    }
