"""Helpers for running NumPy code over a text column in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 << 20
SLICE_BYTES = 512 << 10
MAX_SEEN_KEYS = 500_000


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batches that Spark sends to Python by byte size as well as row count."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def over_texts(
    func: Callable[[pa.Array], pa.Array | Sequence], return_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF that maps non-null texts to one `return_type` value each."""
    limit_batch_bytes(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(func(texts), arrow_type)

    return F.arrow_udf(apply, spark_type)(text)


def slice_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of non-null texts, each at most `SLICE_BYTES` or one longer text.

    Texts are never split. Use this when intermediate arrays are many times larger than the input.
    """
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            offsets.searchsorted(offsets[start] + SLICE_BYTES, "right") - 1, start + 1
        )
        yield texts[start:end]
        start = end


def deduplicate_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each partition by `key` to reduce shuffle size.

    Assumes that rows with equal keys are identical. Best effort: some duplicates may remain.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            if len(seen) > MAX_SEEN_KEYS:
                seen.clear()
            unseen_indices = {
                k: i for i, k in enumerate(batch[key].to_pylist()) if k not in seen
            }
            seen.update(unseen_indices)
            yield batch.take(np.fromiter(unseen_indices.values(), np.int64))

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(deduplicate_batches, df.schema)


def find_with_prefilter(
    texts: pa.Array, pattern: str, find: Callable[[str], list]
) -> list[list]:
    """Return `find(text)` for texts containing an RE2 `pattern` match, else an empty list."""
    mask = pc.match_substring_regex(texts, pattern).to_pylist()
    return [
        find(text.as_py()) if has_match else [] for text, has_match in zip(texts, mask)
    ]


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group values into `num_lists` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
