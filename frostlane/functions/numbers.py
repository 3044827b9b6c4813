"""Numeric column expressions. Monetary amounts, means and rates use exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(22,2)"


def rounded_ratio(
    dividend: Column, divisor: Column, precision: int, scale: int = 2
) -> Column:
    """Divide and round once, half away from zero; null if the divisor is null or zero.

    Spark implicitly rounds decimal division, and double rounding can shift the result by a cent.
    Subtracting the remainder first makes the division exact, leaving one guard digit for
    rounding. Both operands may have up to two decimal places.
    """
    dividend = dividend.cast("decimal(31,2)")
    divisor = divisor.cast("decimal(26,2)")
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal(1).scaleb(-scale - 1)))
    quotient = F.try_divide(dividend - remainder, divisor)
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def percentage(part: Column, total: Column) -> Column:
    """Return `100 * part / total` to two decimal places; null if `total` is zero."""
    return rounded_ratio(part * 100, total, precision=5)


def money_total(amount: Column | str) -> Column:
    """Sum a monetary column; null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def or_zero(name: str) -> Column:
    """Replace nulls with zero, preserving the column's name and type."""
    return F.coalesce(name, F.lit(0).cast("tinyint")).alias(name)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high] to limit the effect of outliers, preserving nulls."""
    return (
        F.when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
        .cast("double")
    )
