"""Benchmark contamination detection using size-partitioned MinHash containment search.

Plain MinHash estimates Jaccard similarity, which is tiny for a short item inside a long document.
Items are therefore partitioned by size in powers of two, and for each partition a document is split
into windows no larger than that partition's items. If a document contains a fraction t of an item's
shingles, at any positions, each hash function gives the item and one of those windows the same
MinHash value with probability at least t/2. Items with enough matching values become candidates,
which are verified by exact shingle containment in the whole document. Partitioning by size follows
Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (2016).

The benchmark is broadcast in blocks of bounded size, and documents are scanned once per block.
Passes after the first persist only their matches, which are attached to the documents in one join.

Case and punctuation are ignored. Null text is treated as empty, and a document or item shorter than
one shingle matches nothing. Every document row produces one result, including duplicate rows and
null ids; benchmark rows are deduplicated. Other columns are never read.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.llm.batches import expand_runs, sizes_to_offsets, over_texts
from frostlane.llm.corpus import read_table, sanitised_text
from frostlane.llm.words import Hashes, bare_word_hashes, splitmix64, shingle_hashes
from frostlane.operators.tally import union_all
from frostlane.sources.scratch import Scratch

_SIGNATURE_BYTES = 512


@dataclass(frozen=True)
class ContainmentSearch:
    """Configuration for the containment search.

    An item matches when a document contains at least a `threshold` fraction of its distinct
    shingles. Changing one word affects up to `shingle_words` shingles, so the default of 0.5 still
    detects a copy with a one-word edit for any item with ten or more shingles.

    `miss_chance` bounds the false negative probability for an item exactly at the threshold.
    `block_bytes` sets how much of the benchmark is indexed and broadcast at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.5
    hash_functions: int = 88
    miss_chance: float = 1e-6
    block_bytes: int = 16 << 20

    def min_agreements(self) -> int:
        """Return the number of MinHash matches a candidate needs, based on the binomial tail."""
        n, p = self.hash_functions, self.threshold / 2
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))

    def shingles(self, texts: pa.Array) -> Hashes:
        """Compute the shingle hashes of documents or benchmark items."""
        return shingle_hashes(bare_word_hashes(texts), self.shingle_words)

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per hash function, used to permute the shingle hashes."""
        return splitmix64(np.arange(1, self.hash_functions + 1, dtype=np.uint64)) | 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return each document's `doc_id` and `matches`, an array of (`item_id`, `containment`)."""
    return _with_matches(docs, F.col("doc_id"), benchmark, config)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop rows that contain an item of `benchmark(item_id, text)`, leaving the rest unchanged."""
    matched = _with_matches(docs, F.struct("*").alias("row"), benchmark, config)
    return matched.where(F.size("matches") == 0).select("row.*")


def benchmark_exposure(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Count the `documents` containing each `item_id`, with the lowest id as `first_doc_id`.

    Items shorter than one shingle are not `searchable`, so their zero count does not rule out
    contamination.
    """
    hits = find_contamination(docs, benchmark, config).select(
        "doc_id", F.explode(F.array_distinct("matches.item_id")).alias("item_id")
    )
    num_shingles = over_texts(
        lambda texts: config.shingles(texts).sizes(), "long", sanitised_text()
    )
    items = benchmark.select("item_id", (num_shingles > 0).alias("searchable"))
    return (
        items.unionByName(hits.withColumn("hit", F.lit(True)), allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            F.bool_or("searchable").alias("searchable"),
            F.count("hit").alias("documents"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )


def _with_matches(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    config: ContainmentSearch,
) -> DataFrame:
    items = benchmark.select("item_id", sanitised_text().alias("text")).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _SIGNATURE_BYTES)).first()[0] or 0
    )
    num_blocks = max(1, -(-total_bytes // config.block_bytes))

    def match_block(block: int) -> Column:
        return _matches_column(
            items.where(F.pmod(F.xxhash64("*"), num_blocks) == block), config
        )

    digest = F.sha2(sanitised_text(), 256).alias("digest")
    matches = F.col("matches")
    rows = docs.select(passthrough_col, digest, match_block(0).alias("matches"))
    if num_blocks > 1:
        # Materialise each pass separately so that a task never holds more than one block's index.
        scratch = Scratch(docs.sparkSession, "contamination")
        hits = union_all(
            scratch.save(
                docs.select(F.explode(match_block(block)).alias("match"), digest)
            )
            for block in range(1, num_blocks)
        )
        extra_hits = scratch.save(
            hits.groupBy("digest").agg(F.collect_set("match").alias("further"))
        )
        rows = rows.join(extra_hits, "digest", "left")
        matches = F.concat(matches, F.coalesce("further", F.array()))
    merged = F.sort_array(F.array_distinct(matches))
    return rows.withColumn("matches", merged).drop("digest", "further")


def _matches_column(items: DataFrame, config: ContainmentSearch) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), config)
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return over_texts(
        lambda texts: _search_index(config.shingles(texts), index.value, config),
        f"array<struct<item_id: {id_type}, containment: double>>",
        sanitised_text(),
    )


def _build_index(items: pa.Table, config: ContainmentSearch) -> dict:
    """Build the items' shingle sets and a sorted MinHash-to-item index for each size class."""
    shingles = config.shingles(items["text"].combine_chunks())
    sets = [np.unique(shingles.of(item)) for item in range(len(items))]
    sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
    size_class = np.frexp(sizes)[1] - 1
    multipliers = config.multipliers()[:, None]
    partitions = {}
    for level in set(size_class[sizes > 0].tolist()):
        members = np.flatnonzero(size_class == level)
        minhashes = np.concatenate(
            [(sets[item] * multipliers).min(axis=1) for item in members]
        )
        order = minhashes.argsort()
        # Most windows match no item; a bitmap on the low hash bits filters them out cheaply.
        bitmap = np.zeros(16 << len(minhashes).bit_length(), bool)
        bitmap[minhashes & (len(bitmap) - 1)] = True
        partitions[level] = (
            bitmap,
            minhashes[order],
            members.repeat(config.hash_functions)[order],
        )
    return {
        "ids": items["item_id"].to_pylist(),
        "sets": (np.concatenate([shingles.values[:0], *sets]), sizes_to_offsets(sizes)),
        "partitions": partitions,
    }


def _search_index(
    docs: Hashes, index: dict, config: ContainmentSearch
) -> list[list[tuple]]:
    shingles, offsets = index["sets"]
    matches = [[] for _ in docs.sizes()]
    for doc_idx, items in _find_candidates(docs, index["partitions"], config):
        sizes = offsets[items + 1] - offsets[items]
        candidate_idx, position = expand_runs(sizes)
        in_doc = np.isin(
            shingles[offsets[items][candidate_idx] + position], docs.of(doc_idx)
        )
        for item, containment in zip(items, np.bincount(candidate_idx, in_doc) / sizes):
            if containment >= config.threshold:
                matches[doc_idx].append((index["ids"][item], containment))
    return matches


def _find_candidates(
    docs: Hashes, partitions: dict, config: ContainmentSearch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (document index, candidate items) pairs for each size class."""
    min_matches = config.min_agreements()
    for level, (doc_indices, hashes) in _find_minhash_matches(
        docs, partitions, config
    ).items():
        _, minhashes, item_indices = partitions[level]
        order = doc_indices.argsort()
        bounds = sizes_to_offsets(np.bincount(doc_indices))
        for doc_idx in np.flatnonzero(np.diff(bounds) >= min_matches):
            matched_hashes = np.unique(
                hashes[order[bounds[doc_idx] : bounds[doc_idx + 1]]]
            )
            starts = minhashes.searchsorted(matched_hashes)
            run, position = expand_runs(
                minhashes.searchsorted(matched_hashes, "right") - starts
            )
            items, counts = np.unique(
                item_indices[starts[run] + position], return_counts=True
            )
            if counts.max() >= min_matches:
                yield doc_idx, items[counts >= min_matches]


def _find_minhash_matches(
    docs: Hashes, partitions: dict, config: ContainmentSearch
) -> dict:
    """Return the document indices and MinHashes of windows that match an item, by size class."""
    merges = []
    window_docs = [docs.owners()]
    sizes = docs.sizes()
    for _ in range(max(partitions, default=0)):
        offsets = sizes_to_offsets(sizes)
        sizes = (sizes + 1) // 2
        doc_indices, position = expand_runs(sizes)
        left = offsets[doc_indices] + 2 * position
        merges.append((left, np.minimum(left + 1, offsets[doc_indices + 1] - 1)))
        window_docs.append(doc_indices)

    matches = {level: [] for level in partitions}
    for multiplier in config.multipliers():
        mins = docs.values * multiplier
        for level, doc_indices in enumerate(window_docs):
            if level:
                mins = np.minimum(*map(mins.take, merges[level - 1]))
            if level in partitions:
                bitmap, minhashes, _ = partitions[level]
                idx = np.flatnonzero(
                    bitmap.take(mins.view(np.int64) & (len(bitmap) - 1))
                )
                idx = idx[
                    minhashes.take(minhashes.searchsorted(mins[idx]), mode="clip")
                    == mins[idx]
                ]
                matches[level].append((doc_indices[idx], mins[idx]))
    return {
        level: tuple(map(np.concatenate, zip(*parts)))
        for level, parts in matches.items()
    }


def query_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched items and maximum containment."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        F.concat_ws(",", "matches.item_id").alias("items"),
    )
