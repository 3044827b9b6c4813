"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Distinct texts are hash-partitioned into blocks. Each block requests the document frequencies of its
distinct shingles and computes weights from the responses. A shingle is therefore shuffled once per
block, at about six bytes, regardless of how many texts in the block contain it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.llm.batches import sizes_to_offsets, deduplicate_within_partitions
from frostlane.llm.frequencies import REQUEST_SCHEMA, Route, totals
from frostlane.llm.words import shingle_hashes, word_hashes
from frostlane.session import get_shuffle_partitions

VECTOR_SCHEMA = (
    "digest binary, shared double, own double, shingles binary, weights binary"
)


@dataclass(frozen=True)
class TfidfConfig:
    """Settings for shingling, TF-IDF weighting and partitioning.

    A shingle's weight is (1 + ln tf) * (1 + ln(N / df)) ** idf_power, over N distinct texts.
    Undamped IDF lowers a passage's weight the more often it is copied, which would make the
    largest near-duplicate clusters the most likely to be missed. Words are split on whitespace
    and lowercased. A text with fewer than `shingle_words` words produces a single shingle.

    Each block of `block_bytes` exchanges counts with at most `fan_out` buckets.
    """

    shingle_words: int = 5
    idf_power: float = 0.5
    block_bytes: int = 8 << 20
    fan_out: int = 16_384


class _Postings(NamedTuple):
    """A block's sorted `vocabulary` and the term frequency (`count`) per (`text`, `term`) pair."""

    digests: list[bytes]
    vocabulary: np.ndarray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def build_shingle_vectors(
    df: DataFrame,
    num_texts: int,
    total_bytes: int,
    config: TfidfConfig,
    min_shared: float = 0.0,
) -> DataFrame:
    """Build a TF-IDF vector for each distinct row of `df(digest, text)`.

    `num_texts` and `total_bytes` are the count and size of the distinct rows.

    `shingles` holds sorted uint64 values and `weights` holds float32 values. Shingles unique to a
    text can never match, so they are merged into one entry of weight `own`, which preserves
    weighted Jaccard similarity. `shared` is the total weight of the other shingles. A text whose
    shared fraction of weight is below `min_shared` cannot reach that similarity and is dropped.
    """
    num_blocks = max(
        get_shuffle_partitions(df.sparkSession), -(-total_bytes // config.block_bytes)
    )
    route = Route.between(num_blocks, config.fan_out)

    def request_frequencies(block: pa.Table) -> pa.Table:
        postings = _build_postings(block, config.shingle_words)
        return route.ask(
            block["block"][0].as_py(), postings.vocabulary, np.bincount(postings.term)
        )

    def vectorize(block: pa.Table, responses: pa.Table) -> pa.Table:
        postings = _build_postings(block, config.shingle_words)
        doc_freq = totals(responses)[postings.term].astype(float)
        idf = (1 + np.log(num_texts / doc_freq)) ** config.idf_power
        weights = ((1 + np.log(postings.count)) * idf).astype(np.float32)
        return _build_vectors(postings, weights, doc_freq > 1, min_shared)

    with_block_df = df.withColumn("block", F.pmod(F.xxhash64("digest"), num_blocks))
    blocks = deduplicate_within_partitions(with_block_df, "digest").groupBy("block")
    responses_df = route.answer(
        blocks.applyInArrow(request_frequencies, REQUEST_SCHEMA)
    )
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        vectorize, VECTOR_SCHEMA
    )


def _build_postings(block: pa.Table, width: int) -> _Postings:
    rows = {digest: row for row, digest in enumerate(block["digest"].to_pylist())}
    words = word_hashes(
        pc.utf8_lower(block["text"].take(list(rows.values())).combine_chunks())
    )
    shingles = shingle_hashes(
        words.padded(np.maximum(width - words.sizes(), 0), 0), width
    )
    vocabulary, term_ids = np.unique(shingles.values, return_inverse=True)
    pairs, counts = np.unique(shingles.owners() << 32 | term_ids, return_counts=True)
    return _Postings(list(rows), vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _build_vectors(
    postings: _Postings, weights: np.ndarray, is_shared: np.ndarray, min_shared: float
) -> pa.Table:
    shared_weight = np.bincount(postings.text, weights * is_shared)
    unique_weight = np.bincount(postings.text, weights * ~is_shared).astype(np.float32)
    candidates = np.flatnonzero(
        shared_weight >= min_shared * (shared_weight + unique_weight)
    )
    offsets = sizes_to_offsets(np.bincount(postings.text))
    packed_shingles, packed_weights = [], []
    for i in candidates:
        shared_idx = offsets[i] + np.flatnonzero(is_shared[offsets[i] : offsets[i + 1]])
        keys = postings.vocabulary[postings.term[shared_idx]]
        values = weights[shared_idx]
        if unique_weight[i]:
            merged_key = np.frombuffer(postings.digests[i], np.uint64)[0]
            pos = keys.searchsorted(merged_key)
            keys = np.insert(keys, pos, merged_key)
            values = np.insert(values, pos, unique_weight[i])
        packed_shingles.append(keys.tobytes())
        packed_weights.append(values.tobytes())
    return pa.table(
        {
            "digest": pa.array([postings.digests[i] for i in candidates], pa.binary()),
            "shared": shared_weight[candidates],
            "own": unique_weight[candidates].astype(float),
            "shingles": pa.array(packed_shingles, pa.binary()),
            "weights": pa.array(packed_weights, pa.binary()),
        }
    )
