"""Gapless sequence numbers across an entire table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.operators.slices import Slices


def assign_sequence(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Number rows consecutively from `start`, ascending by the non-null `order_by` columns.

    Those columns must uniquely identify a row; duplicate rows are dropped before numbering. The
    table is treated as one ordered series split into slices, avoiding a single-partition window.
    """
    slices = Slices.plan(df, None, order_by)
    sliced_df = slices.arrange(df, keep_lowest=order_by[-1])
    numbered_df = slices.with_running_total(sliced_df, output_col, F.lit(1))
    return numbered_df.select(
        *df.columns, (F.col(output_col) + (start - 1)).alias(output_col)
    )
