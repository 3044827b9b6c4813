"""Skew-tolerant window functions for keys that have too many rows for one task.

A window partitioned by shipment sorts all rows of a hot key, such as a standing order, in a single
task. This module detects hot keys from a small sample and range-partitions each into slices of
roughly equal size. Windows run per slice, and one summary row per slice propagates results across
slice boundaries. Other keys are not split and add no overhead. Sampling affects only load
balancing, never results.

    slices = Slices.plan(events_df, "shipment_id", ["status_time", "status_id"])
    periods_df = slices.with_next(slices.arrange(events_df), "valid_to", F.col("status_time"))
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from frostlane.operators.keyed import first_per_key
from frostlane.operators.tally import literal_array
from frostlane.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32
MIN_SLICE_ROWS = 2048

# Caps the sample, the slice boundaries and the broadcast slice summaries regardless of table size.
MAX_SLICES = 16_384


@dataclass(frozen=True)
class Slices:
    """A plan for splitting hot keys into slices. Without a `key`, the whole table is one group.

    A position is a key followed by its `order` columns, all non-null. `cuts` holds the slice
    boundaries: the positions at which a new slice starts, in ascending order. `crowded` is true
    when a single position has enough rows to fill a slice, as no boundary can separate them.
    """

    key: str | None
    order: tuple[str, ...]
    cuts: tuple[tuple, ...] = ()
    crowded: bool = False

    @classmethod
    def plan(cls, df: DataFrame, key: str | None, order_by: Sequence[str]) -> "Slices":
        """Sample `df` and choose boundaries for every key large enough to fill a shuffle partition."""
        base_plan = cls(key, tuple(order_by))
        sample = sorted(
            map(
                tuple,
                _sample_positions(
                    df.select(*base_plan._position(df)).dropna()
                ).collect(),
            )
        )
        boundaries = set()
        for _, group in groupby(
            sample, key=lambda position: position[: len(base_plan._keys)]
        ):
            positions = list(group)
            num_slices = len(positions) // SAMPLES_PER_SLICE
            if num_slices >= SLICES_PER_PARTITION:
                boundaries.update(
                    positions[len(positions) * i // num_slices]
                    for i in range(1, num_slices)
                )
        has_hot_position = max(Counter(sample).values(), default=0) >= SAMPLES_PER_SLICE
        return replace(
            base_plan, cuts=tuple(sorted(boundaries)), crowded=has_hot_position
        )

    def arrange(self, df: DataFrame, keep_lowest: str | None = None) -> DataFrame:
        """Repartition rows by slice so that the other methods need not shuffle them again.

        With `keep_lowest`, deduplicate by position, keeping the row with the lowest value in that
        column. This normally reuses the window's sort, but when `crowded` is set, an aggregation
        removes the duplicates before the shuffle.
        """
        if keep_lowest and self.crowded:
            df = first_per_key(df, [*self._keys, *self.order], [keep_lowest])
        sliced_df = self._label(df).repartition(*self._partition)
        if keep_lowest and not self.crowded:
            return self.collapse(sliced_df, keep_lowest)
        return sliced_df

    def collapse(self, sliced_df: DataFrame, keep_lowest: str) -> DataFrame:
        """Deduplicate by position, keeping the row with the lowest value in `keep_lowest`."""
        window = self._window.orderBy(*dict.fromkeys([*self.order, keep_lowest]))
        is_duplicate = F.lit(True)
        for name in self.order:
            is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
        return (
            sliced_df.withColumn("_repeats", is_duplicate)
            .where("NOT _repeats")
            .drop("_repeats")
        )

    def join(
        self, sliced_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table with one row per key, replicating that row to each of the key's slices."""
        if not self.cuts:
            return sliced_df.join(lookup_df, self.key, how)
        entries = [
            {"key": key, "slices": slice_ids}
            for key, slice_ids in self._slices_by_key.items()
        ]
        schema = f"key {dict(lookup_df.dtypes)[self.key]}, slices array<int>"
        hot_key_slice_ids = F.map_from_entries(literal_array(entries, schema))[
            F.col(self.key)
        ]
        slice_ids = F.when(self._is_cut, hot_key_slice_ids).otherwise(F.array(F.lit(0)))
        return sliced_df.join(
            lookup_df.withColumn(SLICE_COLUMN, F.explode(slice_ids)),
            self._partition,
            how,
        )

    def with_next(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add `value` from the key's next row, or null for its last row. `value` must be non-null."""
        return self._across_cuts(
            sliced_df,
            output_col,
            inside=F.lead(value).over(self._window),
            summary=F.min_by(value, F.struct(*self.order)),
            hand_over=lambda summary, window: F.lead(summary).over(window),
            combine=F.coalesce,
        )

    def with_last_seen(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Forward-fill the key's latest non-null `value`, up to and including the current row."""
        return self._across_cuts(
            sliced_df,
            output_col,
            inside=F.last(value, ignorenulls=True).over(
                _cumulative_window(self._window, 0)
            ),
            summary=F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))),
            hand_over=lambda summary, window: F.last(summary, True).over(
                _cumulative_window(window, -1)
            ),
            combine=F.coalesce,
        )

    def with_running_total(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running total of the integer `value` per key, including the current row."""
        return self._across_cuts(
            sliced_df,
            output_col,
            inside=F.sum(value).over(_cumulative_window(self._window, 0)),
            summary=F.sum(value),
            hand_over=lambda summary, window: F.sum(summary).over(
                _cumulative_window(window, -1)
            ),
            combine=lambda local_total, offset: local_total
            + F.coalesce(offset, F.lit(0)),
        )

    def _across_cuts(
        self,
        sliced_df: DataFrame,
        output_col: str,
        inside: Column,
        summary: Column,
        hand_over: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Evaluate a window function across slice boundaries.

        `inside` is evaluated within each slice, and `summary` aggregates each slice to one value.
        `hand_over` derives a carry value from the summaries of the key's other slices, and
        `combine` merges it with the per-slice result.
        """
        result_df = sliced_df.withColumn(output_col, inside)
        if not self.cuts:
            return result_df
        summary_window = Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN)
        carry_df = (
            sliced_df.where(self._is_cut)
            .groupBy(*self._partition)
            .agg(summary.alias("_summary"))
            .select(
                *self._partition,
                hand_over(F.col("_summary"), summary_window).alias("_handed"),
            )
        )
        # Safe to broadcast: one row per slice of a hot key, so about MAX_SLICES rows at most.
        result_df = result_df.join(F.broadcast(carry_df), self._partition, "left")
        return result_df.withColumn(
            output_col, combine(F.col(output_col), F.col("_handed"))
        ).drop("_handed")

    def _label(self, df: DataFrame) -> DataFrame:
        """Assign slice ids: the number of boundaries at or before the row, or zero for unsplit keys.

        The binary search is unrolled into one projection per step, which Spark compiles. The final
        explode blocks predicate pushdown. Without it, Spark would inline every step into any filter
        on the result, doubling the size of the expression each time.
        """
        if SLICE_COLUMN not in self._partition:
            return df
        position_cols = self._position(df)
        fields = df.select(*position_cols).dtypes
        names = [name for name, _ in fields]
        schema = ", ".join(map(" ".join, fields))
        position = F.when(self._is_cut, F.struct(*position_cols))
        search_df = df.withColumns({"_position": position, SLICE_COLUMN: F.lit(0)})
        for level in reversed(range(len(self.cuts).bit_length())):
            step = 2**level
            pivots = (
                dict(zip(names, boundary))
                for boundary in self.cuts[step - 1 :: 2 * step]
            )
            in_upper_half = F.col("_position") >= F.get(
                literal_array(pivots, schema), SLICE_COLUMN
            )
            search_df = search_df.withColumn(
                SLICE_COLUMN,
                F.col(SLICE_COLUMN) * 2 + F.when(in_upper_half, 1).otherwise(0),
            )
        return search_df.select(
            *df.columns, F.explode(F.array(SLICE_COLUMN)).alias(SLICE_COLUMN)
        )

    def _position(self, df: DataFrame) -> list[Column]:
        """Return the position columns, with timestamps as microseconds for a lossless Python round trip."""
        dtypes = dict(df.dtypes)
        return [
            (
                F.unix_micros(name).alias(name)
                if dtypes[name] == "timestamp"
                else F.col(name)
            )
            for name in (*self._keys, *self.order)
        ]

    @property
    def _slices_by_key(self) -> dict[object, list[int]]:
        slice_ids: dict[object, list[int]] = {}
        for index, (key, *_) in enumerate(self.cuts):
            slice_ids.setdefault(key, [index]).append(index + 1)
        return slice_ids

    @property
    def _keys(self) -> list[str]:
        return [self.key] if self.key else []

    @property
    def _is_cut(self) -> Column:
        return (
            F.col(self.key).isin(list(self._slices_by_key)) if self.key else F.lit(True)
        )

    @property
    def _partition(self) -> list[str]:
        return self._keys if self.key and not self.cuts else [*self._keys, SLICE_COLUMN]

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self.order)


def _sample_positions(positions_df: DataFrame) -> DataFrame:
    """Take a uniform sample of bounded size in one pass, without knowing the row count.

    Rows are sampled at the rate needed for the minimum slice size and randomly assigned to buckets,
    one per shuffle partition. Each bucket keeps only enough samples for one partition's slices.
    """
    fraction = min(SAMPLES_PER_SLICE / MIN_SLICE_ROWS, 1.0)
    num_buckets = min(
        get_shuffle_partitions(positions_df.sparkSession),
        MAX_SLICES // SLICES_PER_PARTITION,
    )
    sampled_df = positions_df.withColumn("_draw", F.rand(seed=0) / fraction).where(
        "_draw < 1"
    )
    bucket_window = Window.partitionBy(F.floor(F.col("_draw") * num_buckets)).orderBy(
        "_draw"
    )
    ranked_df = sampled_df.withColumn("_rank", F.row_number().over(bucket_window))
    capped_df = ranked_df.where(
        F.col("_rank") <= SLICES_PER_PARTITION * SAMPLES_PER_SLICE
    )
    return capped_df.drop("_draw", "_rank")


def _cumulative_window(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
