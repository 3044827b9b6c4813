"""Pack documents into fixed-length training sequences using best-two-fit bin packing.

Pieces are hash-partitioned into shards, and each shard is packed independently using only the
lengths. A shard fills thousands of sequences, so the waste from its one partial sequence is
negligible.

Every input row is packed, including duplicate rows and null ids; null text is treated as empty.
Ties between pieces of equal length are broken by input order. Empty input produces no rows.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.llm.batches import expand_runs, sizes_to_offsets
from frostlane.llm.corpus import read_table
from frostlane.llm.tokens import tokenize_documents
from frostlane.sources.scratch import Scratch

CAPACITY = 4096
SHARD_PIECES = 32_768


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Pack rows contiguously by `length`, assigning each a `sequence_id` and an `offset` in it."""
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        "piece_key", F.monotonically_increasing_id()
    )
    saved, num_pieces = Scratch(pieces.sparkSession, "pieces").save_counting(keyed)
    n_shards = max(1, -(-num_pieces // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("piece_key")
        lengths = shard["length"].to_numpy()
        bins = list(best_two_fit(lengths.tolist(), capacity))
        order = np.concatenate(bins)
        bin_idx, position = expand_runs(np.array([len(items) for items in bins]))
        offsets = sizes_to_offsets(lengths[order])[:-1]
        return pa.table(
            {
                "piece_key": shard["piece_key"].take(order),
                "sequence_id": bin_idx * n_shards + shard["shard"][0].as_py(),
                "offset": offsets - offsets[np.arange(len(order)) - position],
            }
        )

    assignments = (
        saved.select(
            "piece_key",
            "length",
            F.pmod(F.xxhash64("piece_key"), n_shards).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "piece_key long, sequence_id long, offset long")
    )
    return saved.join(assignments, "piece_key").drop("piece_key")


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
    ids: bool = True,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    Each row includes `sequence_id`, `offset`, `ids_crc32` and, optionally, the token `ids`.
    """
    pieces = tokenize_documents(docs, capacity, tokenizer_file).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces if ids else pieces.drop("ids"), capacity)


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence.

    Each row has `sequence_id`, `length`, the `doc_ids` and `offsets` of its pieces, and `ids`,
    which holds the token ids as little-endian uint32 values without padding.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate("pieces.ids", F.lit(b""), lambda ids, x: F.concat(ids, x)).alias(
            "ids"
        ),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the items of each bin, as indices into `lengths`.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then swapped
    for the two remaining items that best fill the resulting gap, if that wastes less space. See
    Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    remaining = _RemainingItems(lengths)
    while remaining.lengths:
        items, free_space = [], capacity
        while (length := remaining.longest_within(free_space)) is not None:
            items.append(remaining.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        # Skip single-item bins: the item swapped out would just need another bin.
        if free_space and len(items) > 1:
            pair = remaining.tightest_pair(free_space + shortest)
            if sum(pair) > shortest:
                remaining.put(items.pop(), shortest)
                items += map(remaining.take, pair)
        yield items


class _RemainingItems:
    """Unassigned items indexed by length; `lengths` holds the distinct lengths, ascending."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def longest_within(self, free_space: int) -> int | None:
        num_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[num_fitting - 1] if num_fitting else None

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill `free_space`; () if no pair fits."""
        best = ()
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low <= high and sum(best) < free_space:
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > free_space:
                high -= 1
                continue
            if sum(pair) > sum(best) and (low < high or len(self._items[pair[0]]) > 1):
                best = pair
            low += 1
        return best


def query_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to training sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), ids=False)
