"""Language-model scoring with a word-level probabilistic suffix tree.

A word is predicted from the longest suffix of its history that is a state of the tree. The root
uses add-one smoothing over all training tokens, with one pseudocount for unknown words. Every other
state s is interpolated with its parent by Witten-Bell smoothing, where T distinct words follow s:

    P(w | s) = (count(s, w) + T * P(w | parent)) / (count(s) + T)

The model stores the counts, which grow with the corpus, and scoring applies this formula from the
root down. The most frequently used counts are broadcast, up to a fixed limit. Each block of texts
fetches the remaining counts it needs through a shuffle, which therefore has no hot keys.

Tokens are whitespace-delimited words with A-Z lowercased, followed by an end token; they are
compared by 64-bit hash. A null text is treated as empty. Every input row produces one output row,
and rows are not deduplicated. A model with no training texts scores every text as 0.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostlane.llm.batches import (
    sizes_to_offsets,
    over_texts,
    slice_by_bytes,
    to_struct_array,
)
from frostlane.llm.buckets import factorize_keys
from frostlane.llm.contexts import (
    SMALL_ROW_GROUPS,
    START,
    NgramCounter,
    Tokens,
    ContextTreeConfig,
    save_token_blocks,
    select_states,
)
from frostlane.llm.corpus import in_fold, read_table, releasing_shuffles, sanitised_text
from frostlane.llm.count_lookup import (
    lookup_block_counts,
    lookup_counts,
    fetch_counts,
    pack_counts,
    split_head_and_tail,
    unpack_counts,
)
from frostlane.llm.sieve import BloomFilter, build_bloom_filter
from frostlane.operators.tally import union_all
from frostlane.sources.scratch import Scratch

MAX_BROADCAST_WEIGHTS = 1_000_000

# Large shuffles run in sequential parts so that only one part is on disk at a time.
MAX_PARTS = 2
MIN_PART_BYTES = 36 << 20

_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree language model.

    `states` holds each state's `context` hash, `depth`, `count` and log10 `backoff`. `counts` is
    the lookup table for scoring, stored as packed rows. Rows with a non-null `depth` hold the
    transitions, and the rest hold additional per-state counts.
    """

    states: DataFrame
    counts: DataFrame
    train_tokens: int

    @property
    def transitions(self) -> DataFrame:
        """One row per observed (state, word) pair, with its `gram` hash, `depth` and `count`.

        Also includes rows for frequent contexts not selected as states; these do not affect scores.
        """
        ngrams = unpack_counts(self.counts.where("depth IS NOT NULL"))
        return ngrams.selectExpr("key AS gram", "depth", "count")


def fit_suffix_tree(
    docs: DataFrame, config: ContextTreeConfig = ContextTreeConfig()
) -> SuffixTree:
    """Learn the states and their next-word distributions from all texts in `docs`."""
    spark = docs.sparkSession
    texts = docs.select(sanitised_text().alias("text"))
    scratch = Scratch(spark, "suffix-tree")
    with releasing_shuffles(spark), Scratch(spark, "contexts") as temp_scratch:
        counter = NgramCounter(texts, temp_scratch)
        levels = counter.count_levels(config, _num_parts(counter.size), scratch)
        totals = scratch.save(select_states(levels, config, temp_scratch))
    root = totals.where("depth = 0").first()
    oov_prob = 1 / (root.uses + root.words + 1)
    backoff = F.when(F.col("depth") == 0, math.log10(oov_prob)).otherwise(
        F.expr("log10(words / (uses + words))")
    )
    states = totals.select(
        "context", "depth", F.expr("uses AS count"), backoff.alias("backoff")
    )
    state_counts = scratch.save(pack_counts(_state_counts(totals)), **SMALL_ROW_GROUPS)
    ngram_counts = union_all(levels).select("depth", *state_counts.columns)
    return SuffixTree(
        states,
        ngram_counts.unionByName(state_counts, allowMissingColumns=True),
        root.uses,
    )


def score_texts(
    docs: DataFrame, model: SuffixTree, max_broadcast: int = MAX_BROADCAST_WEIGHTS
) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `n_known` and whole-text log10 probabilities.

    `score` uses the full tree and `base_score` only the root. `max_broadcast` does not affect
    the results.
    """
    spark = docs.sparkSession
    head, tail = split_head_and_tail(model.counts.drop("depth"), max_broadcast)
    broadcast_head = spark.sparkContext.broadcast(head)
    oov_log_prob = model.states.where("depth = 0").first().backoff
    state_filter, max_depth = _build_state_filter(model.states)
    if not tail.size:
        scores = over_texts(
            lambda texts: _score_batch(
                texts, state_filter, max_depth, oov_log_prob, broadcast_head.value
            ),
            _SCORE_SCHEMA,
            sanitised_text(),
        )
        return docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )

    def iter_lookup_keys(block: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
        tokens = Tokens.of_block(block)
        yield tokens.vocabulary
        for level in tokens.walk(state_filter, max_depth):
            contexts, _ = tokens.numbered_contexts(level)
            yield from (level.grams(), contexts, ~contexts)

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        paths = _TokenPaths(Tokens.of_block(block), state_filter, max_depth)
        scores = paths.scores(
            lookup_block_counts(paths.keys, broadcast_head.value, block_counts),
            oov_log_prob,
        )
        return pa.Table.from_struct_array(scores).add_column(
            0, "doc_id", block["doc_id"][0].values
        )

    scratch = Scratch(spark, "scores")
    blocks = save_token_blocks(
        docs.select("doc_id", sanitised_text().alias("text")), scratch
    )
    num_tokens = blocks.agg(F.sum("size")).first()[0] or 0
    # Each token requests about one key, and a key takes eight bytes on each side of the lookup.
    num_parts = _num_parts(8 * (num_tokens + tail.size))
    fetch_part = partial(
        fetch_counts,
        blocks,
        iter_lookup_keys,
        broadcast_head,
        tail,
        max(num_tokens, tail.size),
    )
    with releasing_shuffles(spark):
        fetched_counts = union_all(
            [scratch.save(fetch_part(part, num_parts)) for part in range(num_parts)]
        )
    schema = StructType(
        [*docs.select("doc_id").schema, *StructType.fromDDL(_SCORE_SCHEMA)]
    )
    cogrouped = blocks.groupBy("block").cogroup(fetched_counts.groupBy("block"))
    return cogrouped.applyInArrow(score_block, schema)


def _build_state_filter(states: DataFrame) -> tuple[BloomFilter, int]:
    """Return the state Bloom filter and maximum depth that tasks need to traverse the tree."""
    return build_bloom_filter(states, "context"), states.agg(F.max("depth")).first()[0]


def _num_parts(size: int) -> int:
    return min(max(size // MIN_PART_BYTES, 1), MAX_PARTS)


def _state_counts(totals: DataFrame) -> DataFrame:
    """Return count(s) + T for each non-root state, keyed by the bitwise complement of its hash.

    Unlike T alone, this sum grows with the state's frequency. count(s) equals the count of the
    transition with the same words, so it is only stored separately for start-of-text states.
    """
    states = totals.where("depth > 0")
    start_states = states.where(F.col("context") == START + F.col("depth")).select(
        "context", "uses"
    )
    return states.selectExpr("~context AS key", "uses + words AS count").union(
        start_states
    )


def _score_batch(
    texts: pa.Array,
    state_filter: BloomFilter,
    max_depth: int,
    oov_log_prob: float,
    counts: pd.Series,
) -> pa.StructArray:
    """Score texts one slice at a time to limit memory, as each token has a key at every depth."""
    token_slices = map(Tokens, slice_by_bytes(texts))
    return pa.concat_arrays(
        [
            _score_slice(tokens, state_filter, max_depth, oov_log_prob, counts)
            for tokens in token_slices
        ]
    )


def _score_slice(
    tokens: Tokens,
    state_filter: BloomFilter,
    max_depth: int,
    oov_log_prob: float,
    counts: pd.Series,
) -> pa.StructArray:
    paths = _TokenPaths(tokens, state_filter, max_depth)
    return paths.scores(lookup_counts(paths.keys, counts), oov_log_prob)


class _TokenPaths:
    """Tree paths for a batch of tokens, with their distinct lookup `keys` in ascending order."""

    def __init__(self, tokens: Tokens, state_filter: BloomFilter, max_depth: int):
        self._at_root = tokens.codes
        self._sizes = tokens.sizes
        self._steps = []
        key_arrays = [tokens.vocabulary]
        for level in tokens.walk(state_filter, max_depth):
            ngrams, ngram_codes = factorize_keys(level.grams())
            contexts, context_codes = tokens.numbered_contexts(level)
            self._steps.append((level.at, ngram_codes, context_codes))
            key_arrays += [ngrams, contexts, ~contexts]
        self.keys, key_indices = factorize_keys(np.concatenate(key_arrays))
        self._places = np.split(
            key_indices, sizes_to_offsets([len(keys) for keys in key_arrays])[1:-1]
        )

    def scores(self, counts: np.ndarray, oov_log_prob: float) -> pa.StructArray:
        """Score each text from per-key counts, smoothing token probabilities from the root down."""
        count_arrays = (counts.take(key_indices) for key_indices in self._places)
        unigram_counts = next(count_arrays).take(self._at_root)
        starts = sizes_to_offsets(self._sizes)[:-1]
        probs = (unigram_counts + 1) * 10**oov_log_prob
        base_scores = np.add.reduceat(np.log10(probs), starts)
        for positions, ngram_codes, context_codes in self._steps:
            ngram_counts, context_counts, denominator = (
                next(count_arrays).take(codes)
                for codes in (ngram_codes, context_codes, context_codes)
            )
            # Bloom filter false positives are not states, so they keep the parent's probability.
            parent_probs = probs[positions]
            probs[positions] = np.divide(
                ngram_counts + (denominator - context_counts) * parent_probs,
                denominator,
                out=parent_probs,
                where=denominator > 0,
            )
        return to_struct_array(
            n_tokens=self._sizes,
            n_known=np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            base_score=base_scores,
            score=np.add.reduceat(np.log10(probs), starts),
        )


def query_suffix_tree_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a suffix tree trained on six of seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(7, 2)
    model = fit_suffix_tree(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
