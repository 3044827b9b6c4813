"""Compute exact corpus-wide counts of hashed keys and return them to the source blocks.

Joining one row per key back to its total would shuffle many times the corpus size. Instead, the
hash range is partitioned into buckets, and a block sends each bucket one packed row of keys and
counts. The bucket sums the counts and responds with only the totals, in request order.

Keeping buckets small requires as many buckets as blocks. With millions of blocks each writing to
millions of buckets, a row would hold a single key, and a hot key present in every block would send
all those rows to one task. Requests are therefore routed one digit of the bucket id per hop, with
partial aggregation at each hop. This limits each block or bucket to `fan_out` peers per hop.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostlane.llm.batches import sizes_to_offsets

REQUEST_SCHEMA = "bucket long, asker long, keys binary, counts binary"
_RESPONSE_SCHEMA = "bucket long, asker long, counts binary"


@dataclass(frozen=True)
class Route:
    """Multi-hop routing plan in which block and bucket ids have `hops` digits in base `base`."""

    base: int
    hops: int

    @classmethod
    def between(cls, num_blocks: int, fan_out: int) -> "Route":
        """Build the route with the fewest hops, then the smallest base, for 0-based block ids."""
        if fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        hops = next(hops for hops in count(1) if fan_out**hops >= num_blocks)
        return cls(next(base for base in count(1) if base**hops >= num_blocks), hops)

    def ask(
        self, requester: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build per-bucket requests from sorted, distinct uint64 keys and their local counts."""
        stride = self.base**hop
        ranges = (keys >> 32) * (stride * self.base) >> 32
        digits, starts = np.unique(
            ranges.astype(np.int64) % self.base, return_index=True
        )
        return pa.table(
            {
                "bucket": requester
                + (digits - requester // stride % self.base) * stride,
                "asker": np.full(len(digits), requester, np.int64),
                "keys": _pack_byte_planes(keys, starts),
                "counts": _pack_byte_planes(counts.astype(np.float32), starts),
            }
        )

    def answer(self, requests: DataFrame, hop: int = 0) -> DataFrame:
        """Return one response per request. Group them by `asker` before passing to `totals`."""

        def sum_counts(group: pa.Table) -> pa.Table:
            merged = _MergedRequests(group)
            return merged.reply(merged.counts)

        def forward_requests(group: pa.Table) -> pa.Table:
            merged = _MergedRequests(group)
            return self.ask(
                group["bucket"][0].as_py(), merged.keys, merged.counts, hop + 1
            )

        def relay_totals(group: pa.Table, responses: pa.Table) -> pa.Table:
            return _MergedRequests(group).reply(totals(responses))

        buckets = requests.groupBy("bucket")
        if hop + 1 == self.hops:
            return buckets.applyInArrow(sum_counts, _RESPONSE_SCHEMA)
        next_hop = self.answer(
            buckets.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        return buckets.cogroup(next_hop.groupBy("asker")).applyInArrow(
            relay_totals, _RESPONSE_SCHEMA
        )


def totals(responses: pa.Table) -> np.ndarray:
    """Decode all responses to one requester into a float32 total for each of its keys."""
    return np.concatenate(
        _unpack_byte_planes(responses.sort_by("bucket")["counts"], np.float32)
    )


class _MergedRequests:
    """One bucket's requests, aggregated into distinct `keys` and summed `counts`."""

    def __init__(self, requests: pa.Table):
        key_chunks = _unpack_byte_planes(requests["keys"], np.uint64)
        counts = np.concatenate(_unpack_byte_planes(requests["counts"], np.float32))
        self.keys, self._key_numbers = np.unique(
            np.concatenate(key_chunks), return_inverse=True
        )
        self.counts = np.bincount(self._key_numbers, counts).astype(np.float32)
        self._firsts = sizes_to_offsets([len(chunk) for chunk in key_chunks])[:-1]
        self._addresses = requests.select(["bucket", "asker"])

    def reply(self, key_totals: np.ndarray) -> pa.Table:
        packed = _pack_byte_planes(key_totals[self._key_numbers], self._firsts)
        return self._addresses.append_column("counts", packed)


def _pack_byte_planes(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split values into chunks and encode each as byte planes for better shuffle compression."""
    planes = values.view(np.uint8).reshape(len(values), -1)
    return pa.array(
        [chunk.T.tobytes() for chunk in np.split(planes, starts[1:])], pa.binary()
    )


def _unpack_byte_planes(chunks: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    width = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(chunk.as_buffer(), np.uint8).reshape(width, -1)
        for chunk in chunks
    ]
    return [chunk.T.ravel().view(dtype) for chunk in planes]
