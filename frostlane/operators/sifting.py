"""Join a large table to a smaller lookup table, shuffling only the rows that might match.

The lookup table may be too large to broadcast, but a Bloom filter of its keys has a bounded size.
The filter has no false negatives and few false positives, though their rate rises once it reaches
its maximum size. An exact join resolves them, so the size affects performance but not results.

Both inputs are scanned more than once: pass stored tables, or cheap views of them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.operators.keyed import join_aggregate

# Each Bloom filter cell has 64 bits, and each key sets three bits in one cell.
MAX_FILTER_CELLS = 1 << 20
KEYS_PER_CELL = 4


def split_by_candidate_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key might be in `lookup_df` and rows whose key definitely is not."""
    # Cast to a common type, since equal values of different types can hash differently.
    common_schema = df.select(*on).union(lookup_df.select(*on)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )
    num_cells = min(lookup_df.count() // KEYS_PER_CELL + 1, MAX_FILTER_CELLS)
    cell_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_cells))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ],
    )
    bloom_filter = (
        lookup_df.select(cell_index.alias("cell"), bitmask.alias("bits"))
        .union(
            lookup_df.sparkSession.range(num_cells, numPartitions=1).selectExpr(
                "id", "0L"
            )
        )
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"].alias(
                "cells"
            )
        )
        .scalar()
    )
    might_contain = (
        F.get(bloom_filter, cell_index.cast("int"))
        .bitwiseAND(bitmask)
        .eqNullSafe(bitmask)
    )
    return df.where(might_contain), df.where(~might_contain)


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table that few rows are expected to match."""
    candidates_df, unmatched_df = split_by_candidate_keys(df, lookup_df, on)
    return unmatched_df.unionByName(
        join_aggregate(candidates_df, lookup_df, list(on), "left"),
        allowMissingColumns=True,
    )
