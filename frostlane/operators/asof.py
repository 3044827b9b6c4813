"""As-of join: look up the latest value for a key at a given point in time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.operators.slices import Slices


def as_of_join(
    probes_df: DataFrame,
    facts_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    distinct: bool = False,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add the key's latest non-null `value_col` at or before each probe row, or null if none.

    Both sides need the key and the `order_by` columns: a timestamp, then a tie-breaker. Among
    facts with the same timestamp, the one with the highest tie-breaker is used. Facts that match
    on all three columns must be exact duplicates. Probes may contain duplicates only with
    `distinct`, which deduplicates them. `per_key`, a lookup table with one row per key, is
    inner-joined without reshuffling the probes.

    The two sides are unioned into one timeline per key and the value is forward-filled, which
    avoids the fan-out of a range join.
    """
    time_col, tie_breaker = order_by
    timeline_df = facts_df.withColumn("_is_probe", F.lit(False)).unionByName(
        probes_df.withColumn("_is_probe", F.lit(True)), allowMissingColumns=True
    )
    slices = Slices.plan(timeline_df, key, [time_col, "_is_probe", tie_breaker])
    sliced_df = slices.arrange(
        timeline_df, keep_lowest=tie_breaker if slices.crowded else None
    )
    filled_df = slices.with_last_seen(sliced_df, value_col, F.col(value_col))
    # Duplicates do not affect the forward fill, so drop them afterwards using the same window.
    result_df = (
        slices.collapse(filled_df, tie_breaker) if distinct else filled_df
    ).where("_is_probe")
    if per_key is None:
        return result_df.select(*probes_df.columns, value_col)
    return slices.join(result_df, per_key).select(
        *probes_df.columns, value_col, *per_key.drop(key).columns
    )
