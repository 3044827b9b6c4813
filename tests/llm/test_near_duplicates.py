"""Test near-duplicate classes against a brute-force pairwise comparison of TF-IDF vectors."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from frostlane.llm import near_duplicates
from frostlane.llm.near_duplicates import NearDuplicateConfig
from frostlane.llm.tfidf import TfidfConfig
from frostlane.llm.weighted_minhash import compute_minhash_signature, weighted_jaccard
from tests.llm.texts import (
    replace_random_words,
    generate_text,
    build_ngrams,
    split_words,
)
from tests.support import collect_multiset, values


def brute_force_classes(texts: list[str]) -> list[int]:
    term_counts = {
        text: Counter(build_ngrams(split_words(text.lower()), 5)) for text in texts
    }
    doc_freq = Counter(shingle for counts in term_counts.values() for shingle in counts)
    idf = {
        key: math.sqrt(1 + math.log(len(term_counts) / n))
        for key, n in doc_freq.items()
    }
    vectors = {
        text: Counter({key: (1 + math.log(n)) * idf[key] for key, n in counts.items()})
        for text, counts in term_counts.items()
    }
    labels = {text: texts.index(text) for text in texts}
    for a, b in combinations(vectors, 2):
        if labels[a] != labels[b] and not vectors[a].keys().isdisjoint(vectors[b]):
            if (vectors[a] & vectors[b]).total() >= 0.8 * (
                vectors[a] | vectors[b]
            ).total():
                low, high = sorted([labels[a], labels[b]])
                labels = {
                    text: low if old == high else old for text, old in labels.items()
                }
    return [labels[text] for text in texts]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_matches_weighted_jaccard(spread):
    rng = np.random.default_rng(6)
    keys = np.sort(rng.integers(2**64, size=400, dtype=np.uint64))
    weights_a, weights_b = rng.lognormal(0, spread, (2, 400)).astype(np.float32)
    a = (keys[:370], weights_a[:370])
    b = (keys[30:], weights_b[30:])
    weights_a[370:] = weights_b[:30] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert weighted_jaccard(*a, *b) == pytest.approx(similarity, rel=1e-5)
    collisions = compute_minhash_signature(*a, 5000) == compute_minhash_signature(
        *b, 5000
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)
    assert collisions.reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        similarity**5, abs=0.05
    )


@pytest.mark.parametrize("fan_out", [TfidfConfig.fan_out, 3])
def test_classes_match_brute_force_with_skew_chains_and_near_misses(corpus, fan_out):
    hot_text = generate_text("popular", 80)
    template = generate_text("template", 200)
    long_text = generate_text("chain", 700)
    texts = (
        [generate_text(n, 50) for n in range(30)] + [hot_text] * 80 + [hot_text.upper()]
    )
    texts += [replace_random_words(template, 1 + n % 4, n) for n in range(70)]
    texts += [
        " ".join(long_text.split()[n * 17 : n * 17 + 200]) for n in range(28) if n != 11
    ]
    texts += [
        replace_random_words(texts[112], 1, "child"),
        replace_random_words(texts[114], 1, "child"),
        f"{hot_text} " * 3,
    ]
    weighting = TfidfConfig(block_bytes=30_000, fan_out=fan_out)
    config = NearDuplicateConfig(tile_bytes=8000, weighting=weighting)
    classes = near_duplicates.find_duplicate_classes(corpus(texts), config).orderBy(
        "doc_id"
    )
    expected = brute_force_classes(texts)
    sizes = Counter(expected)
    assert values(classes) == [
        (n, class_id, sizes[class_id], n == class_id)
        for n, class_id in enumerate(expected)
    ]
    assert sizes[30] == 81 and sizes[181] == 11 and 10 < sizes[111] < 70


def test_comparison_count_is_linear_for_large_near_duplicate_group(corpus, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs, vectors):
        pair_counts.append(pairs.count())
        return original_verify(pairs, vectors)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    docs = corpus(f"{generate_text('template', 150)} {n}" for n in range(1500))
    assert values(near_duplicates.drop_near_duplicates(docs), "doc_id") == [0]
    assert sum(pair_counts) <= 3 * 1500


def test_keeps_one_unchanged_row_per_class_for_edge_cases(odd):
    deduplicated = near_duplicates.drop_near_duplicates(odd)
    assert deduplicated.columns == odd.columns
    assert collect_multiset(deduplicated) == {
        row: 1 for row in collect_multiset(odd) if row[0] not in (2, 3)
    }


def test_class_id_is_null_only_when_all_doc_ids_are_null(table):
    docs = table(
        "doc_id long, text string",
        [(None, "a b"), (9, "A  b"), (None, "a"), (None, "a")],
    )
    classes = near_duplicates.find_duplicate_classes(docs)
    assert collect_multiset(classes).keys() == {
        (None, 9, 2, False),
        (9, 9, 2, True),
        (None, None, 2, True),
        (None, None, 2, False),
    }


def test_empty_input_has_no_classes(corpus):
    assert near_duplicates.find_duplicate_classes(corpus([])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    ids, texts = zip(
        *values(spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id", "text")
    )
    expected = {
        doc_id: ids[first_index]
        for doc_id, first_index in zip(ids, brute_force_classes(list(texts)))
    }
    classes = near_duplicates.query_near_duplicates(spark, corpus_dir)
    assert dict(values(classes, "doc_id", "class_id")) == expected
