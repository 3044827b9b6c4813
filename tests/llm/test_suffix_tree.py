"""Tests for the distributed suffix tree against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from frostlane.llm import suffix_tree
from frostlane.llm.buckets import factorize_keys
from frostlane.llm.contexts import Tokens, ContextTreeConfig
from tests.llm.memory import measure_peak_memory
from tests.llm.texts import EDGE_CASE_ROWS, split_words
from tests.support import values


def tokenize(text: str | None) -> list:
    return [*[word.encode().lower() for word in split_words(text)], "end"]


def get_token_contexts(text: str | None, depth: int) -> list[tuple]:
    """Return each token with its preceding contexts, shortest first."""
    padded = ["start"] * depth + tokenize(text)
    return [
        (
            padded[index],
            [tuple(padded[index - length : index]) for length in range(depth + 1)],
        )
        for index in range(depth, len(padded))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str], config: ContextTreeConfig):
        self.shape = config
        self.after = defaultdict(Counter)
        for text in texts:
            for token, contexts in get_token_contexts(text, config.max_depth):
                for context in contexts:
                    self.after[context][token] += 1
        self.total = self.after[()].total()
        retained = [
            context for context in self.after if context and self.diverges(context)
        ]
        self.states = {
            (),
            *[context[start:] for context in retained for start in range(len(context))],
        }

    def diverges(self, context: tuple) -> bool:
        counts = self.after[context]
        parent_counts = self.after[context[1:]]
        frequent_tokens = [
            token for token, count in counts.items() if count >= self.shape.min_count
        ]
        if not frequent_tokens:
            return False
        count_pairs = [
            (counts[token], parent_counts[token]) for token in frequent_tokens
        ]
        count_pairs.append(
            tuple(
                counter.total() - sum(counter[t] for t in frequent_tokens)
                for counter in (counts, parent_counts)
            )
        )
        gain = sum(
            p * math.log(p / counts.total() * parent_counts.total() / q)
            for p, q in count_pairs
            if p
        )
        passes_bic = gain >= len(frequent_tokens) * math.log(self.total) / 2
        return passes_bic and gain / counts.total() >= self.shape.min_divergence

    def score(self, text: str | None) -> tuple:
        root_counts = self.after[()]
        base_score = 0.0
        tree_score = 0.0
        for token, contexts in get_token_contexts(text, self.shape.max_depth):
            probability = (root_counts[token] + 1) / (self.total + len(root_counts) + 1)
            base_score += math.log10(probability)
            for counts in [
                self.after[context]
                for context in contexts[1:]
                if context in self.states
            ]:
                probability = (counts[token] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            tree_score += math.log10(probability)
        return (
            len(tokenize(text)),
            sum(token in root_counts for token in tokenize(text)),
            base_score,
            tree_score,
        )


def babble(seed: int) -> str:
    """Generate text mixing independent words with phrases that need a three-word context."""
    rng = random.Random(seed)
    phrases = [
        "red A b one",
        "blue a B two",
        "Éé éé",
        f"rare{rng.randrange(500)}",
        *"pqrstuvw",
    ]
    return "dear " + " ".join(rng.choices(phrases, k=rng.randrange(60)))


@pytest.mark.parametrize("max_broadcast", [0, 25, 10_000])
def test_states_and_scores_match_reference_tree(corpus, max_broadcast):
    config = ContextTreeConfig()
    texts = [babble(seed) for seed in range(400)]
    reference = ReferenceSuffixTree(texts[:300], config)
    train_df = corpus(texts[:300]).repartition(1 + max_broadcast % 7)
    model = suffix_tree.fit_suffix_tree(train_df, config)
    assert (b"red", b"a", b"b") in reference.states and (
        b"p",
        b"q",
    ) not in reference.states
    assert Counter(values(model.states, "depth")) == Counter(map(len, reference.states))
    scores_df = suffix_tree.score_texts(corpus(texts), model, max_broadcast).orderBy(
        "doc_id"
    )
    assert values(scores_df.drop("doc_id")) == [
        pytest.approx(reference.score(text)) for text in texts
    ]


def test_learns_context_at_min_count_despite_low_relative_frequency(corpus):
    # Synthetic texts: one bigram occurs exactly `min_count` times among a million tokens.
    texts = ["filler " * 10_000] * 100 + ["rare pair"] * 8 + ["rarer couple"] * 7
    config = ContextTreeConfig(max_depth=1)
    eval_texts = ["rare pair", "rarer couple", "rare filler"]
    reference = ReferenceSuffixTree(texts, config)
    assert (b"rare",) in reference.states and (b"rarer",) not in reference.states
    model = suffix_tree.fit_suffix_tree(corpus(texts).repartition(5), config)
    scores_df = suffix_tree.score_texts(corpus(eval_texts), model).orderBy("doc_id")
    assert values(scores_df.drop("doc_id")) == [
        pytest.approx(reference.score(text)) for text in eval_texts
    ]


def test_scores_unchanged_with_saturated_sieve_and_many_buckets_and_parts(
    corpus, monkeypatch
):
    monkeypatch.setattr("frostlane.llm.sieve.MAX_SIEVE_CELLS", 1)
    monkeypatch.setattr("frostlane.llm.contexts.BATCH_BYTES", 5000)
    monkeypatch.setattr(suffix_tree, "MIN_PART_BYTES", 1000)
    texts = [babble(seed) for seed in range(400)]
    reference = ReferenceSuffixTree(texts[:300], ContextTreeConfig())
    model = suffix_tree.fit_suffix_tree(corpus(texts[:300]))
    assert Counter(values(model.states, "depth")) == Counter(map(len, reference.states))
    scores_df = suffix_tree.score_texts(corpus(texts), model, 25).orderBy("doc_id")
    assert values(scores_df.drop("doc_id")) == [
        pytest.approx(reference.score(text)) for text in texts
    ]


@pytest.fixture
def dealt(spark, monkeypatch) -> list[pa.Table]:
    """Patch `groupBy` to capture the input rows of each subsequent shuffle into buckets."""
    dataframe_cls, shuffles = type(spark.range(0)), []
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(df, *columns):
        if "bucket" in df.columns:
            shuffles.append(df.toArrow())
        return original_group_by(df, *columns)

    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    return shuffles


def test_fit_shuffles_about_one_hash_per_ngram(corpus, dealt):
    # Synthetic texts: each of 100 words is followed often by itself and once by every other word.
    texts = [f"w{first} w{second}" for first in range(100) for second in range(100)]
    texts += [f"w{word} " * 100 for word in range(100)]
    config = ContextTreeConfig(max_depth=1)
    reference = ReferenceSuffixTree(texts, config)
    ngram_count = sum(len(reference.after[state]) for state in reference.states)
    suffix_tree.fit_suffix_tree(corpus(texts).coalesce(1), config)
    assert (
        8 * ngram_count
        < sum(shuffle_input.nbytes for shuffle_input in dealt)
        < 12 * ngram_count
    )


def test_hot_context_does_not_cause_bucket_skew(corpus, dealt, monkeypatch):
    monkeypatch.setattr("frostlane.llm.contexts.BATCH_BYTES", 5000)
    # Synthetic texts: "the" precedes half of all words, but only one of those words is frequent.
    texts = [
        " ".join(f"the w{text_index}x{word_index}" for word_index in range(50))
        for text_index in range(100)
    ]
    texts += ["the end"] * 5000
    config = ContextTreeConfig(max_depth=1)
    reference = ReferenceSuffixTree(texts, config)
    model = suffix_tree.fit_suffix_tree(corpus(texts), config)
    for shuffle_input in dealt:
        bucket_sizes = shuffle_input.to_pandas().groupby("bucket")["grams"].sum()
        assert bucket_sizes.max() < bucket_sizes.sum() / 8
    assert (b"the",) in reference.states and len(dealt) == 2
    expected_counts = [
        (len(state), n)
        for state in reference.states
        for n in reference.after[state].values()
    ]
    assert Counter(values(model.transitions, "depth", "count")) == Counter(
        expected_counts
    )
    scores_df = suffix_tree.score_texts(corpus(texts[98:102]), model).orderBy("doc_id")
    assert values(scores_df.drop("doc_id")) == [
        pytest.approx(reference.score(t)) for t in texts[98:102]
    ]


def test_batch_scoring_uses_bounded_memory_and_matches_unsliced_scores():
    texts = pa.array(
        [babble(seed) * 20 for seed in range(900)] + ["", "long " * 110_000]
    )
    ngram_lookup = pd.Series(0.25, np.unique(Tokens(texts[:3]).root().grams()))
    model_args = (lambda contexts: contexts % 4 > 0), 4, -3.0, ngram_lookup
    scores, peak_bytes = measure_peak_memory(
        lambda: suffix_tree._score_batch(texts, *model_args)
    )
    assert peak_bytes < 25 * texts.nbytes
    assert scores.equals(suffix_tree._score_slice(Tokens(texts), *model_args))


def test_scored_batch_has_no_per_token_data_even_with_missing_counts():
    texts = pa.array([babble(seed) * 20 for seed in range(200)])
    ngram_lookup = pd.Series(2, np.unique(Tokens(texts[:1]).root().grams()))
    scores = suffix_tree._score_batch(
        texts, lambda contexts: contexts % 4 > 0, 4, -3.0, ngram_lookup
    )
    assert scores.nbytes < 64 * len(texts)


def test_looks_up_counts_for_edge_case_rows_across_buckets_and_parts(
    odd, corpus, monkeypatch
):
    monkeypatch.setattr("frostlane.llm.count_lookup.BUCKET_KEYS", 200)
    monkeypatch.setattr(suffix_tree, "MIN_PART_BYTES", 1000)
    config = ContextTreeConfig(max_depth=1)
    texts = [text for _, text in EDGE_CASE_ROWS]
    train_texts = [*texts[::2], *map(babble, range(100))]
    reference = ReferenceSuffixTree(train_texts, config)
    model = suffix_tree.fit_suffix_tree(corpus(train_texts), config)
    scores_df = suffix_tree.score_texts(odd, model, 3)
    assert Counter(values(scores_df, "doc_id")) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    expected = sorted(map(reference.score, texts))
    assert sorted(values(scores_df.drop("doc_id"))) == list(
        map(pytest.approx, expected)
    )
    assert suffix_tree.score_texts(corpus([]), model, 3).isEmpty()


def test_factorize_keys_distinguishes_hashes_differing_only_in_low_bits():
    keys, codes = factorize_keys(np.array([5, 4, 5, -9, 6, 4]))
    assert (keys.tolist(), codes.tolist()) == ([-9, 4, 5, 6], [2, 1, 2, 0, 3, 1])


def test_fits_and_scores_edge_case_rows(odd):
    reference = ReferenceSuffixTree(
        [text for _, text in EDGE_CASE_ROWS], ContextTreeConfig()
    )
    scores_df = suffix_tree.score_texts(odd, suffix_tree.fit_suffix_tree(odd)).drop(
        "doc_id"
    )
    expected = sorted(reference.score(text) for _, text in EDGE_CASE_ROWS)
    assert sorted(values(scores_df)) == list(map(pytest.approx, expected))


def test_model_fit_on_empty_corpus_scores_zero(corpus):
    model = suffix_tree.fit_suffix_tree(corpus([]))
    assert values(suffix_tree.score_texts(corpus(["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert suffix_tree.score_texts(corpus([]), model).isEmpty()


def test_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample, documents
):
    texts = dict(values(documents, "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    baseline = ReferenceSuffixTree(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids],
        ContextTreeConfig(max_depth=0),
    )
    rows = suffix_tree.query_suffix_tree_scores(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            baseline.total,
        )
        actual = row.n_tokens, row.n_known, row.base_score
        assert actual == pytest.approx(baseline.score(texts[row.doc_id])[:3])
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
