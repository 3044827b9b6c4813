"""Interval overlap detection whose cost scales with the number of overlapping pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostlane.operators.slices import Slices
from frostlane.session import get_shuffle_partitions

# Matches for a very long interval are generated in blocks of this size, spread across tasks.
PARTNERS_PER_BLOCK = 4096


def find_overlapping_pairs(
    intervals_df: DataFrame, key: str, row_id: str, start: str, end: str
) -> DataFrame:
    """Find all pairs of intervals per key in which each starts strictly before the other ends.

    Intervals must end after they start. Returns the key, `first_id` and `second_id` (the lower
    and the higher row id), `overlap_start` and `overlap_end`.

    This is a sweep-line algorithm. With a key's intervals ranked by start, an interval's later
    matches are exactly the ranks after its own, up to the number of starts before its end. A
    running count over start and end events gives both bounds, so non-overlapping pairs are never
    generated.
    """
    events_df = intervals_df.select(
        key, row_id, F.inline(F.array(_point(start, 1), _point(end, 0)))
    )
    # Ends sort before starts at the same timestamp, so adjacent intervals do not overlap.
    slices = Slices.plan(events_df, key, ["at", "opens", row_id])
    start_counts_df = slices.with_running_total(
        slices.arrange(events_df), "started", F.col("opens")
    )
    ranked_df = start_counts_df.groupBy(key, row_id).agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.min("started").alias("rank"),
        F.max("started").alias("last_partner"),
    )
    earlier_interval = F.struct(F.col(row_id).alias("id"), "end").alias("earlier")
    block_starts = F.sequence(
        F.col("rank") + 1, "last_partner", F.lit(PARTNERS_PER_BLOCK)
    )
    block_end = F.least(F.col("block") + (PARTNERS_PER_BLOCK - 1), "last_partner")
    matches_df = (
        ranked_df.where("last_partner > rank")
        .select(
            key,
            earlier_interval,
            "last_partner",
            F.explode(block_starts).alias("block"),
        )
        # An explicit partition count stops AQE from coalescing partitions before the explode.
        .repartition(
            get_shuffle_partitions(intervals_df.sparkSession), "earlier.id", "block"
        )
        .select(key, "earlier", F.explode(F.sequence("block", block_end)).alias("rank"))
    )
    return matches_df.join(ranked_df, [key, "rank"]).select(
        key,
        F.least("earlier.id", row_id).alias("first_id"),
        F.greatest("earlier.id", row_id).alias("second_id"),
        F.col("start").alias("overlap_start"),
        F.least("earlier.end", "end").alias("overlap_end"),
    )


def _point(time_col: str, start_flag: int) -> Column:
    return F.struct(F.col(time_col).alias("at"), F.lit(start_flag).alias("opens"))
