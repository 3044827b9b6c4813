"""Select the states of a probabilistic suffix tree: the contexts that help predict the next word.

As in Ron, Singer and Tishby, "The Power of Amnesia" (1996), a context is retained only if its
next-word distribution diverges from that of its parent, the same context without its oldest word.
Every context with a continuation that occurs at least `min_count` times is tested, regardless of
corpus size, so the counts and the states are stored as DataFrames.

An n-gram is a context plus the next word. N-grams are counted level by level, each exactly once. A
context has the same words as an n-gram of the previous level, so each level prunes the next.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from frostlane.llm.batches import (
    BATCH_BYTES,
    limit_batch_bytes,
    to_list_array,
    sizes_to_offsets,
    slice_by_bytes,
    to_struct_array,
)
from frostlane.llm.buckets import (
    assign_buckets,
    argsort_by_bucket,
    pack_keys,
    unpack_keys,
    factorize_keys,
    pack,
    run_starts,
    unpack_column,
)
from frostlane.llm.count_lookup import PACKED_COUNTS_SCHEMA, to_counts_batch
from frostlane.llm.sieve import BloomFilter, build_bloom_filter
from frostlane.llm.words import GOLDEN_RATIO, Hashes, splitmix64, word_hashes
from frostlane.operators.tally import union_all
from frostlane.sources.scratch import Scratch

# Reserved hashes for the empty context and the end-of-text token. The start-of-text context at
# depth d is START + d.
ROOT, END, START = 0, 1, 2

# Hashing allocates many temporary arrays. At this many elements, they fit in the CPU cache.
_CHUNK_SIZE = 1 << 14

# A hot context that exceeds one shard's share of a bucket is split into several shards. MAX_SHARDS
# caps the shards per corpus, which also bounds the number of hot contexts to broadcast.
SHARDS_PER_BUCKET = 8
MAX_SHARDS = 1 << 22

# The high bits of a hash, which select the bucket. The low bits are free for a secondary sort key.
_ROUTING_MASK = -1 << 38

_SHUFFLE_SCHEMA = "bucket long, size long, words binary, keys binary, grams long, shorter binary, counts binary"
_LEVEL_SCHEMA = (
    f"{PACKED_COUNTS_SCHEMA}, "
    "frequent array<struct<gram: long, context: long, shorter: long, count: long>>, "
    "contexts array<struct<context: long, uses: long, words: long>>"
)

# A Parquet reader holds a whole row group in memory, so flush after a few blocks, not a hundred.
SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class ContextTreeConfig:
    """Thresholds for selecting contexts of at most `max_depth` words as states.

    A continuation is tested individually if it occurs at least `min_count` times; the others are
    pooled. The context's divergence from its parent, in nats, must reach `min_divergence` and
    justify its extra parameters under the Bayesian information criterion.
    """

    max_depth: int = 4
    min_count: int = 8
    min_divergence: float = 0.1


class Level(NamedTuple):
    """Token positions in a batch, their contexts of `depth` words, and their lower-order n-grams.

    The lower-order n-gram, `shorter`, identifies the next word. At the root it is the word itself.
    """

    depth: int
    at: np.ndarray
    contexts: np.ndarray
    shorter: np.ndarray

    def grams(self) -> np.ndarray:
        """Return the n-gram hash of each context and its next word."""
        return _hash_ngrams(self.depth, self.contexts, self.shorter)

    def only(self, selection: np.ndarray) -> "Level":
        """Return the positions selected by a boolean mask or an index array."""
        return Level(self.depth, *(array[selection] for array in self[1:]))


class EncodedTokens(NamedTuple):
    """Dictionary-encoded token hashes; text i has `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class Tokens:
    """The tokens of a batch of texts, each text terminated by END, with their context hashes.

    A context has the same hash as the n-gram of the same words.
    """

    def __init__(self, texts: pa.Array | EncodedTokens):
        self.vocabulary, self.codes, offsets = (
            texts if isinstance(texts, EncodedTokens) else _encode_texts(texts)
        )
        self.starts = offsets[:-1]
        self.sizes = np.diff(offsets)

    @classmethod
    def of_block(cls, block: pa.RecordBatch | pa.Table) -> "Tokens":
        """Deserialize the tokens of one row written by `save_token_blocks`."""
        repeated, singletons, offsets = (
            np.frombuffer(block[name][0].as_py(), np.int64)
            for name in ("repeated", "singles", "offsets")
        )
        codes = unpack_column(block, "codes")
        codes -= 1
        codes[np.flatnonzero(codes < 0)] = len(repeated) + np.arange(len(singletons))
        return cls(EncodedTokens(np.append(repeated, singletons), codes, offsets))

    def root(self) -> Level:
        """Return the root level: all positions, each with the empty context."""
        empty_contexts = np.broadcast_to(np.int64(ROOT), len(self.codes))
        return Level(
            0,
            np.arange(len(self.codes)),
            empty_contexts,
            self.vocabulary.take(self.codes),
        )

    def deepen(self, level: Level) -> Level:
        """Extend every context by one word. `level` must contain all positions."""
        depth, ngrams = level.depth + 1, level.grams()
        contexts = np.roll(ngrams, 1)
        contexts[self.starts] = START + depth
        return Level(depth, level.at, contexts, ngrams)

    def walk(self, may_be_state: BloomFilter, max_depth: int) -> Iterator[Level]:
        """Yield, for each depth below the root, the positions whose context may be in the tree."""
        level = self.root()
        positions = level.at
        for _ in range(max_depth):
            level = self.deepen(level)
            positions = positions.compress(
                _apply_in_chunks(may_be_state, level.contexts[positions])
            )
            yield level.only(positions)

    def numbered_contexts(self, level: Level) -> tuple[np.ndarray, np.ndarray]:
        """Return a level's distinct contexts and each position's index into them."""
        if level.depth != 1:
            return factorize_keys(level.contexts)
        # Single-word contexts are already dictionary-encoded, which avoids a sort.
        codes = np.roll(self.codes, 1)
        codes[self.starts] = len(self.vocabulary)
        codes = codes[level.at]
        is_used = np.zeros(len(self.vocabulary) + 1, bool)
        is_used[codes] = True
        code_to_index = is_used.cumsum(dtype=np.int32) - 1
        return (
            np.append(self.vocabulary, START + 1).compress(is_used),
            code_to_index[codes],
        )


def save_token_blocks(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Tokenize the non-null `text` column of `docs` once and persist it for later passes.

    Each row holds one batch: its `block` ID and its counts of `texts`, `bytes` and tokens (`size`).
    Any other column of `docs` becomes an array with one value per text. Only words repeated within
    the batch get a code, which keeps codes small; code 0 refers to the next entry of `singles`.
    """
    passthrough_schema = docs.drop("text").schema
    schema = StructType.fromDDL(
        "block long, texts long, bytes long, size long, repeated binary, singles binary, "
        "codes binary, offsets binary"
    )
    for field in passthrough_schema:
        schema.add(field.name, ArrayType(field.dataType))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vocabulary, codes, offsets = _encode_texts(batch["text"])
            is_repeated = np.bincount(codes) > 1
            columns = {
                "block": batch["block"][:1],
                "texts": [len(batch)],
                "bytes": [batch["text"].nbytes],
                "size": [len(codes)],
                "repeated": [vocabulary[is_repeated].tobytes()],
                "singles": [vocabulary[~is_repeated].tobytes()],
                "codes": pack(
                    (is_repeated.cumsum() * is_repeated)[codes], offsets[[0, -1]]
                ),
                "offsets": [offsets.tobytes()],
            }
            for name in passthrough_schema.names:
                columns[name] = pa.ListArray.from_arrays([0, len(batch)], batch[name])
            yield pa.record_batch(columns)

    limit_batch_bytes(docs.sparkSession)
    docs_with_ids = docs.withColumn("block", F.monotonically_increasing_id())
    return scratch.save(
        docs_with_ids.mapInArrow(tokenize_batches, schema), **SMALL_ROW_GROUPS
    )


class NgramCounter:
    """Compute exact n-gram counts over all `texts`.

    Shuffling one row per n-gram would move many times the corpus size. Instead there are as many
    buckets as batches, and each batch emits one packed row per bucket. N-grams are partitioned by
    context, so a row stores each context once and a bucket can tell whether a context has a
    frequent continuation. Hot contexts are sharded by the next word to avoid skew.
    """

    def __init__(self, texts: DataFrame, scratch: Scratch):
        self._blocks = save_token_blocks(texts, scratch)
        totals = self._blocks.agg(F.sum("bytes"), F.sum("size"), F.sum("texts")).first()
        self.size, self._tokens, self._texts = (total or 0 for total in totals)
        self._buckets = self.size // BATCH_BYTES + 1

    def count_levels(
        self, config: ContextTreeConfig, num_parts: int, scratch: Scratch
    ) -> list[DataFrame]:
        """Return one DataFrame per `depth`, starting at the root, with one row per bucket.

        Each row holds the packed counts of all n-grams of its `contexts` and also lists the
        `frequent` ones. A context is pruned if the bucket can tell that none of its n-grams is
        frequent. Its `uses` and distinct next `words` are additive across its shards. Each shuffle
        handles at most about 1 / `num_parts` of the tokens.
        """
        broadcast = self._blocks.sparkSession.sparkContext.broadcast
        shard_size = (
            self._tokens // min(SHARDS_PER_BUCKET * self._buckets, MAX_SHARDS) + 1
        )

        def save_level(
            depth: int,
            bloom_filter: BloomFilter | None,
            hot_counts: pd.Series,
            num_parts: int,
        ) -> DataFrame:
            shard_counts = broadcast(hot_counts // shard_size + 1)
            part_dfs = (
                self._count(
                    depth, bloom_filter, shard_counts, config.min_count, part, num_parts
                )
                for part in range(num_parts)
            )
            level_df = union_all(
                scratch.save(df, **SMALL_ROW_GROUPS) for df in part_dfs
            )
            return level_df.withColumn("depth", F.lit(depth).cast("long"))

        levels = [save_level(0, None, pd.Series({ROOT: self._tokens}), 1)]
        for depth in range(1, config.max_depth + 1):
            frequent_df = _explode_structs(levels[-1], "frequent")
            num_positions = frequent_df.agg(F.sum("count")).first()[0]
            if not num_positions:
                break
            hot_ngrams = (
                frequent_df.where(F.col("count") >= shard_size)
                .select("gram", "count")
                .toArrow()
            )
            counts = pd.Series(
                np.append(hot_ngrams["count"], self._texts),
                np.append(hot_ngrams["gram"], START + depth),
            )
            required_parts = -(-num_parts * num_positions // self._tokens)
            levels.append(
                save_level(
                    depth,
                    build_bloom_filter(frequent_df, "gram"),
                    counts[counts >= shard_size],
                    required_parts,
                )
            )
        return levels

    def _count(
        self,
        depth: int,
        bloom_filter: BloomFilter | None,
        shard_counts: Broadcast,
        min_count: int,
        part: int,
        num_parts: int,
    ) -> DataFrame:
        num_buckets = -(-self._buckets // num_parts) * num_parts

        def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                contexts, shorter = _candidate_ngrams(
                    Tokens.of_block(block), depth, bloom_filter
                )
                shard_hashes = _routing_hashes(contexts, shorter, shard_counts.value)
                if num_parts > 1:
                    indices = np.flatnonzero(
                        assign_buckets(shard_hashes, num_parts) == part
                    )
                    contexts = contexts[indices]
                    shorter = shorter[indices]
                    shard_hashes = shard_hashes[indices]
                if len(shard_hashes):
                    yield _pack_ngrams(contexts, shorter, shard_hashes, num_buckets)

        def aggregate(rows: pa.Table) -> pa.Table:
            return _aggregate_bucket(rows, depth, shard_counts.value, min_count)

        return (
            self._blocks.mapInArrow(emit_ngrams, _SHUFFLE_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(aggregate, _LEVEL_SCHEMA)
        )


def select_states(
    levels: list[DataFrame], config: ContextTreeConfig, scratch: Scratch
) -> DataFrame:
    """Return the tree's states: the divergent contexts and all their ancestors.

    Each row has the `context` hash, `depth`, occurrences (`uses`) and distinct next `words` count.
    """
    totals = (
        _explode_structs(levels[0], "contexts")
        .agg(F.sum("uses"), F.sum("words"))
        .first()
    )
    num_tokens, vocabulary_size = (total or 0 for total in totals)
    states = []
    for depth in reversed(range(1, len(levels))):
        level_df = _test_divergence(
            levels[depth], levels[depth - 1], config, num_tokens
        )
        is_retained = F.col("divergent")
        if states:
            parents_df = (
                states[-1]
                .selectExpr("parent AS context", "true AS has_child")
                .distinct()
            )
            level_df, is_retained = level_df.join(
                parents_df, "context", "left"
            ), is_retained | F.col("has_child")
        columns = "context", "parent", f"{depth}L AS depth", "uses", "words"
        states.append(scratch.save(level_df.where(is_retained).selectExpr(*columns)))
    root_df = levels[0].sparkSession.sql(
        f"SELECT {ROOT}L AS context, 0L AS depth, {num_tokens}L AS uses, {vocabulary_size}L AS words"
    )
    return union_all([root_df, *(level_df.drop("parent") for level_df in states)])


def _hash_with_end_tokens(texts: pa.Array) -> Hashes:
    return word_hashes(texts).padded(np.ones(len(texts), np.int64), END)


def _encode_texts(texts: pa.Array) -> EncodedTokens:
    hashed_chunks = [_hash_with_end_tokens(chunk) for chunk in slice_by_bytes(texts)]
    codes, vocabulary = pd.factorize(
        np.concatenate([chunk.values for chunk in hashed_chunks])
    )
    offsets = sizes_to_offsets(
        np.concatenate([chunk.sizes() for chunk in hashed_chunks])
    )
    return EncodedTokens(vocabulary.view(np.int64), codes, offsets)


def _apply_in_chunks(
    function: Callable[..., np.ndarray], *arrays: np.ndarray
) -> np.ndarray:
    chunks = (
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, len(arrays[0]) + 1, _CHUNK_SIZE)
    )
    return np.concatenate(
        [function(*(array[chunk] for array in arrays)) for chunk in chunks]
    )


def _combine_hashes(contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return splitmix64(
        ~contexts.view(np.uint64) * GOLDEN_RATIO + shorter.view(np.uint64)
    ).view(np.int64)


def _hash_ngrams(depth: int, contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return _apply_in_chunks(_combine_hashes, contexts, shorter) if depth else shorter


def _explode_structs(level_df: DataFrame, column: str) -> DataFrame:
    return level_df.select(F.inline(column))


def _candidate_ngrams(
    tokens: Tokens, depth: int, may_be_frequent: BloomFilter | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and lower-order n-gram of each position whose context may be frequent."""
    level = tokens.root()
    if not depth:
        return level.contexts, level.shorter
    for _ in range(depth):
        level = tokens.deepen(level)
    is_candidate = _apply_in_chunks(may_be_frequent, level.contexts)
    # The start-of-text context has no matching n-gram in the Bloom filter, so always keep it.
    is_candidate[tokens.starts] = True
    indices = np.flatnonzero(is_candidate)
    return level.contexts[indices], level.shorter[indices]


def _routing_hashes(
    contexts: np.ndarray, shorter: np.ndarray, shard_counts: pd.Series
) -> np.ndarray:
    """Return each n-gram's shard hash. Contexts missing from `shard_counts` have one shard."""
    num_shards = np.append(shard_counts.to_numpy(), 1).astype(np.uint64)

    def hash_shards(contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        shard_ids = (
            shorter.view(np.uint64)
            % num_shards[shard_counts.index.get_indexer(contexts)]
        )
        return (contexts + (shard_ids * GOLDEN_RATIO).view(np.int64)) & _ROUTING_MASK

    return _apply_in_chunks(hash_shards, contexts, shorter)


def _pack_ngrams(
    contexts: np.ndarray,
    shorter: np.ndarray,
    shard_hashes: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack one row per bucket: contexts as `keys`, how many `words` follow each, and the n-grams.

    A context or n-gram may occasionally appear twice in one row; bucket aggregation merges them.
    """
    order = argsort_by_bucket(shard_hashes | shorter & ~_ROUTING_MASK)
    contexts = contexts[order]
    shorter = shorter[order]
    ngram_starts = run_starts(contexts, shorter)
    contexts = contexts[ngram_starts]
    shard_hashes = shard_hashes[order[ngram_starts]]
    context_starts = run_starts(contexts, shard_hashes)
    bounds = np.append(context_starts, len(ngram_starts))
    rows = pack_keys(
        contexts[context_starts],
        assign_buckets(shard_hashes[context_starts], num_buckets),
        words=np.diff(bounds),
    )
    offsets = bounds[sizes_to_offsets(rows["size"].to_numpy())]
    return (
        rows.append_column("grams", pa.array(np.diff(offsets)))
        .append_column("shorter", pack(shorter[ngram_starts], offsets))
        .append_column(
            "counts", pack(np.diff(ngram_starts, append=len(order)), offsets)
        )
    )


def _aggregate_bucket(
    rows: pa.Table, depth: int, shard_counts: pd.Series, min_count: int
) -> pa.Table:
    """Aggregate a bucket into one row of a level, or no rows if every context is pruned."""
    contexts, context_ids = factorize_keys(unpack_keys(rows))
    context_ids = np.repeat(context_ids, unpack_column(rows, "words"))
    shorter = unpack_column(rows, "shorter", "grams")
    ngrams, ngram_ids = factorize_keys(
        _hash_ngrams(depth, contexts[context_ids], shorter)
    )
    counts = np.bincount(ngram_ids, unpack_column(rows, "counts", "grams")).astype(
        np.int64
    )
    source_indices = np.empty(len(ngrams), np.int64)
    source_indices[ngram_ids] = np.arange(len(ngram_ids))
    context_ids = context_ids[source_indices]
    frequent_ids = np.flatnonzero(counts >= min_count)
    # Always keep sharded contexts: a frequent continuation may be in another shard.
    is_retained = shard_counts.index.get_indexer(contexts) >= 0
    is_retained[context_ids[frequent_ids]] = True
    list_columns = {
        "frequent": to_struct_array(
            gram=ngrams[frequent_ids],
            context=contexts[context_ids[frequent_ids]],
            shorter=shorter[source_indices[frequent_ids]],
            count=counts[frequent_ids],
        ),
        "contexts": to_struct_array(
            context=contexts[is_retained],
            uses=np.bincount(context_ids, counts)[is_retained].astype(np.int64),
            words=np.bincount(context_ids)[is_retained],
        ),
    }
    indices = np.flatnonzero(is_retained[context_ids])
    row = pa.table(to_counts_batch(ngrams[indices], counts[indices]))
    for name, values in list_columns.items():
        row = row.append_column(
            name, to_list_array(np.zeros(len(values)), len(row), values)
        )
    return row


def _test_divergence(
    level_df: DataFrame,
    parent_level_df: DataFrame,
    config: ContextTreeConfig,
    num_tokens: int,
) -> DataFrame:
    """Test each context's KL divergence from its parent, pooling infrequent continuations.

    A word frequent after a context is also frequent after its parent, so the joins drop no rows.
    """
    parent_ngrams_df = _explode_structs(parent_level_df, "frequent").selectExpr(
        "gram AS shorter", "context AS parent", "count AS above"
    )
    grouped_parents = _explode_structs(parent_level_df, "contexts").groupBy(
        F.col("context").alias("parent")
    )
    stats_df = (
        _explode_structs(level_df, "frequent")
        .join(parent_ngrams_df, "shorter")
        .unionByName(_explode_structs(level_df, "contexts"), allowMissingColumns=True)
        .groupBy("context")
        .agg(
            F.expr("max(parent) AS parent"),
            F.expr("count(count) AS tested"),
            F.expr("sum(uses) - sum(count) AS rest"),
            F.expr("sum(uses) AS uses"),
            F.expr("sum(words) AS words"),
            F.expr("sum(above) AS tested_above"),
            F.expr("sum(count * ln(count / above)) AS gain"),
        )
        .where("tested > 0")
        .join(grouped_parents.agg(F.sum("uses").alias("uses_above")), "parent")
    )
    gain = F.expr(
        "gain - uses * ln(uses / uses_above)"
        " + if(rest > 0, rest * ln(rest / (uses_above - tested_above)), 0)"
    )
    passes_bic = gain >= F.col("tested") * F.log(F.lit(num_tokens)) / 2
    return stats_df.withColumn(
        "divergent", passes_bic & (gain / F.col("uses") >= config.min_divergence)
    )
