"""Shuffle int64 hashes as packed rows, with one row per sender and hash range bucket."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to one of `num_buckets` equal-width, ascending ranges."""
    return ((keys >> 32) + (1 << 31)) * num_buckets >> 32


def bucket_column(key: str, num_buckets: int) -> Column:
    """Return the column expression equivalent to `assign_buckets`."""
    return F.shiftright((F.shiftright(key, 32) + (1 << 31)) * num_buckets, 32)


def argsort_by_bucket(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort hashes by their high bits, several times faster than `argsort`."""
    index_mask = (1 << len(keys).bit_length()) - 1
    return np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the unique hashes in ascending order."""
    keys = np.sort(keys)
    return keys[run_starts(keys)]


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return `distinct(keys)` and each input key's index into that array."""
    order = argsort_by_bucket(keys)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        exact_order = keys.argsort(kind="stable")
        order = order[exact_order]
        keys = keys[exact_order]
    starts = run_starts(keys)
    increments = np.zeros(len(keys), np.int32)
    increments[starts[1:]] = 1
    codes = np.empty_like(increments)
    codes[order] = increments.cumsum(out=increments)
    return keys.take(starts), codes


def pack_buckets(bucket: np.ndarray, **columns: np.ndarray | int) -> pa.RecordBatch:
    """Build one row per run in `bucket` with its `size`, packing arrays and repeating scalars."""
    starts = run_starts(bucket)
    offsets = np.append(starts, len(bucket))
    packed_columns = {
        name: pack(values, offsets) if np.ndim(values) else np.full(len(starts), values)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[starts], "size": np.diff(offsets), **packed_columns}
    )


def pack_keys(
    keys: np.ndarray, bucket: np.ndarray, **columns: np.ndarray | int
) -> pa.RecordBatch:
    """Pack sorted hashes by bucket, storing `keys` as byte planes for better shuffle compression."""
    batch = pack_buckets(bucket, **columns)
    chunks = np.split(
        keys.view(np.uint8).reshape(-1, 8), batch["size"].to_numpy().cumsum()
    )[:-1]
    # Copying first is several times faster than calling `tobytes` on a strided view.
    planes = [chunk.T.copy().tobytes() for chunk in chunks]
    return batch.append_column("keys", pa.array(planes, pa.binary()))


def unpack_keys(table: pa.Table) -> np.ndarray:
    """Decode and concatenate the hashes in rows produced by `pack_keys`."""
    chunks = [
        np.frombuffer(blob, np.uint8).reshape(8, -1)
        for blob in table["keys"].to_pylist()
    ]
    planes = np.hstack([np.empty((8, 0), np.uint8), *chunks])
    return np.stack(list(planes), axis=1).ravel().view(np.int64)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split int64 values at `offsets` into binaries, using the narrowest dtype that fits all."""
    unsigned = values.view(np.uint64)
    downcast = np.ascontiguousarray(
        unsigned, np.min_scalar_type(unsigned.max(initial=0))
    )
    byte_offsets = (offsets * downcast.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(downcast)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_column(table: pa.Table, name: str, size_column: str = "size") -> np.ndarray:
    """Decode a packed column to a flat int64 array. `size_column` holds each row's value count."""
    chunks = [
        np.frombuffer(blob, f"u{len(blob) // size}")
        for blob, size in zip(table[name].to_pylist(), table[size_column].to_pylist())
    ]
    return np.concatenate([np.empty(0, np.uint64), *chunks]).view(np.int64)
