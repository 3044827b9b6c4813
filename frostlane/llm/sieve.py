"""A Bloom filter over a table's hashes, used to skip work for keys that are definitely absent.

There are no false negatives. The false positive rate is low, but rises once the filter reaches its
maximum size. Callers verify matches against the table, so the size affects cost but not results.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.llm.buckets import bucket_column, assign_buckets

MAX_SIEVE_CELLS = 1 << 22

# The two bits that a hash sets in its cell, indexed by the lowest 12 bits of the hash.
_BIT_MASKS = 1 << (np.arange(4096) & 63) | 1 << (np.arange(4096) >> 6)

BloomFilter = Callable[[np.ndarray], np.ndarray]


def build_bloom_filter(df: DataFrame, key_col: str) -> BloomFilter:
    """Broadcast a Bloom filter of the int64 hashes in `key_col` and return its membership test."""
    num_cells = min(df.count() // 2 + 1, MAX_SIEVE_CELLS)
    mask_expr = f"shiftleft(1L, int({key_col} & 63)) | shiftleft(1L, int(shiftright({key_col}, 6) & 63))"
    populated_cells = (
        df.groupBy(bucket_column(key_col, num_cells).alias("cell"))
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    broadcast_cells = df.sparkSession.sparkContext.broadcast(cells)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        masks = _BIT_MASKS.take(keys & 4095)
        return (
            broadcast_cells.value.take(assign_buckets(keys, num_cells)) & masks
        ) == masks

    return might_contain
