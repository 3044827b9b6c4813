"""Look up the counts that each corpus block needs from a count table of any size.

The table packs many counts into each row, and the largest counts are broadcast. A block requests
each remaining key once, in one packed row per bucket of the table, and the bucket responds with
only the counts, in request order. A task therefore holds one block or one bucket at a time,
regardless of key skew.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostlane.llm.batches import limit_batch_bytes, sizes_to_offsets
from frostlane.llm.buckets import (
    assign_buckets,
    argsort_by_bucket,
    pack_keys,
    unpack_keys,
    distinct,
    factorize_keys,
    pack,
    unpack_column,
)

BUCKET_KEYS = 1 << 19

PACKED_COUNTS_SCHEMA = "size long, counts binary, keys binary"


class TailCounts(NamedTuple):
    """The tail of a packed `counts` table: the `size` entries whose count is at most `most`."""

    counts: DataFrame
    most: int
    size: int


def to_counts_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Pack keys and counts into a single-row batch, or an empty batch if there are none."""
    return pack_keys(keys, np.zeros_like(keys), counts=counts).drop_columns("bucket")


def pack_counts(counts_df: DataFrame) -> DataFrame:
    """Convert (`key`, `count`) rows into packed rows."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield to_counts_batch(table["key"].to_numpy(), table["count"].to_numpy())

    return counts_df.mapInArrow(pack_batches, PACKED_COUNTS_SCHEMA)


def unpack_counts(counts_df: DataFrame, threshold: int = 0) -> DataFrame:
    """Return one row per `key` whose `count` exceeds `threshold`, passing other columns through."""
    passthrough_schema = counts_df.drop("size", "counts", "keys").schema

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = unpack_column(batch, "counts")
            indices = np.flatnonzero(counts > threshold)
            row_indices = np.repeat(np.arange(len(batch)), batch["size"].to_numpy())[
                indices
            ]
            passthrough_cols = {
                name: batch[name].take(row_indices) for name in passthrough_schema.names
            }
            yield pa.record_batch(
                {
                    "key": unpack_keys(batch)[indices],
                    "count": counts[indices],
                    **passthrough_cols,
                }
            )

    limit_batch_bytes(counts_df.sparkSession)
    schema = StructType(
        [*StructType.fromDDL("key long, count long"), *passthrough_schema]
    )
    return counts_df.mapInArrow(unpack_batches, schema)


def split_head_and_tail(
    counts_df: DataFrame, limit: int
) -> tuple[pd.Series, TailCounts]:
    """Split packed counts into a head of up to `limit` largest counts, indexed by key, and a tail."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, num_keys = np.unique_counts(unpack_column(batch, "counts"))
            yield pa.record_batch({"count": counts, "keys": num_keys})

    limit_batch_bytes(counts_df.sparkSession)
    histogram = sorted(
        counts_df.select("size", "counts")
        .mapInArrow(build_histogram, "count long, keys long")
        .groupBy(F.floor(4 * F.log2("count")).alias("grade"))
        .agg(F.max("count").alias("most"), F.sum("keys").alias("keys"))
        .collect(),
        reverse=True,
    )
    cumulative_keys = accumulate(row.keys for row in histogram)
    tail_bins = [
        row for row, num_keys in zip(histogram, cumulative_keys) if num_keys > limit
    ]
    max_tail_count = max((row.most for row in tail_bins), default=0)
    head = unpack_counts(counts_df, max_tail_count).toArrow()
    tail = TailCounts(counts_df, max_tail_count, sum(row.keys for row in tail_bins))
    return _index_by_key(head["key"].to_numpy(), head["count"].to_numpy()), tail


def lookup_counts(keys: np.ndarray, counts: pd.Series) -> np.ndarray:
    """Return each distinct key's count, or 0. Sorted keys use a merge join, not a hash table."""
    _, _, indexer = pd.Index(keys).join(counts.index, how="left", return_indexers=True)
    return np.append(counts.to_numpy(), 0)[
        slice(len(keys)) if indexer is None else indexer
    ]


def fetch_counts(
    blocks: DataFrame,
    keys_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    head: Broadcast,
    tail: TailCounts,
    most_keys: int,
    part: int,
    parts: int,
) -> DataFrame:
    """Fetch counts from `tail` for each `block`, for its keys in `part` that are not in `head`.

    Each block is one row. `most_keys` estimates the key count of the larger side across all parts.
    """
    num_buckets = (most_keys // (BUCKET_KEYS * parts) + 1) * parts
    max_tail_count = tail.most

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            part_keys = (
                keys.compress(assign_buckets(keys, parts) == part)
                for keys in keys_of(block)
            )
            keys = distinct(np.concatenate(list(part_keys)))
            keys = keys.compress(lookup_counts(keys, head.value) == 0)
            yield pack_keys(
                keys, assign_buckets(keys, num_buckets), block=block["block"][0].as_py()
            )

    def partition_tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = unpack_keys(batch)
            counts = unpack_column(batch, "counts")
            indices = np.flatnonzero(
                (counts <= max_tail_count) & (assign_buckets(keys, parts) == part)
            )
            indices = indices[argsort_by_bucket(keys[indices])]
            yield pack_keys(
                keys[indices],
                assign_buckets(keys[indices], num_buckets),
                counts=counts[indices],
            )

    def build_responses(requests: pa.Table, tail_rows: pa.Table) -> pa.Table:
        counts_by_key = _index_by_key(
            unpack_keys(tail_rows), unpack_column(tail_rows, "counts")
        )
        counts = counts_by_key.reindex(unpack_keys(requests), fill_value=0).to_numpy()
        packed = pack(counts, sizes_to_offsets(requests["size"].to_numpy()))
        return requests.drop_columns("keys").append_column("counts", packed)

    limit_batch_bytes(blocks.sparkSession)
    requests_df = blocks.mapInArrow(
        build_requests, "bucket long, size long, block long, keys binary"
    )
    tail_df = tail.counts.mapInArrow(
        partition_tail, f"bucket long, {PACKED_COUNTS_SCHEMA}"
    )
    cogrouped = requests_df.groupBy("bucket").cogroup(tail_df.groupBy("bucket"))
    return cogrouped.applyInArrow(
        build_responses, "bucket long, size long, block long, counts binary"
    )


def lookup_block_counts(
    keys: np.ndarray, head: pd.Series, responses: pa.Table
) -> np.ndarray:
    """Return counts for one block's sorted, distinct keys from `head` and all its tail responses."""
    counts = lookup_counts(keys, head)
    counts[counts == 0] = unpack_column(responses.sort_by("bucket"), "counts")
    return counts


def _index_by_key(keys: np.ndarray, counts: np.ndarray) -> pd.Series:
    """Index counts by sorted key, keeping the maximum count for duplicate keys."""
    keys, key_ids = factorize_keys(keys)
    max_counts = np.zeros(len(keys), np.int64)
    np.maximum.at(max_counts, key_ids, counts)
    return pd.Series(max_counts, keys)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Spark's batches, which each hold too few of these narrow rows to fill a packed row."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= BUCKET_KEYS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
