"""Tests for URL parsing, rules, features and boosted trees. All URLs are synthetic."""

import math
import random
from collections import Counter
from itertools import islice, permutations

import numpy as np
import pytest

from frostlane.llm import urls
from frostlane.llm.boosting import BoostedTrees, Booster
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support import collect_multiset, values

PAGES_SCHEMA = "page_id long, url string"
BLOCK_ALL = urls.UrlModel(BoostedTrees((5.0,)))


def test_applies_longest_matching_rule_and_falls_back_to_model(table):
    cases = {
        "http://A.Example.NET/en/x?q=/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "block"),
        "x://example.com/de/#://y": ("example.com", "/de/", "example.com/de/", "block"),
        "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://É.example.org:80/fr/": ("É.example.org:80", "/fr/", None, "block"),
        "example.org/fr/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    classified_df = urls.classify_urls(
        table(PAGES_SCHEMA, enumerate(cases)), BLOCK_ALL, urls.SITE_RULES
    )
    assert values(
        classified_df.orderBy("page_id"), "host", "path", "rule", "verdict"
    ) == [*cases.values()]


def test_extracts_url_features(table):
    url = "https://a-1.example.org/x/y2.html?a=1&b=%20#c?d"
    features = (
        urls.extract_url_features(table(PAGES_SCHEMA, [(1, url)]), "page_id")
        .first()
        .asDict()
    )
    char_frequencies = [count / len(url) for count in Counter(url).values()]
    expected = {
        "url_length": 47,
        "host_depth": 3,
        "path_depth": 2,
        "digit_ratio": 5 / 47,
        "parameters": 2,
        "escapes": 1,
        "suffix_length": 3,
        "file_suffix_length": 4,
        "url_entropy": -sum(p * math.log2(p) for p in char_frequencies),
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_boosting_learns_nonlinear_feature_interaction(table):
    points = np.random.default_rng(4).uniform(-1, 1, (3000, 2))
    in_disc = (points**2).sum(axis=1) < 0.6
    model = Booster().fit(["x", "y"], points[:2000], in_disc[:2000].astype(float))
    predictions_df = table("x double, y double", points[2000:].tolist()).select(
        model.probability()
    )
    assert ((np.array(values(predictions_df)) > 0.5) == in_disc[2000:]).mean() >= 0.96


def test_model_generalizes_to_unseen_urls_and_is_independent_of_partitioning(table):
    rng = random.Random(5)

    def make_example(n: int) -> tuple:
        name = generate_text(n, 1)
        path = generate_text((n, "path"), rng.randint(1, 3)).replace(" ", "/")
        query = "&".join(
            f"{key}={rng.randrange(999)}" for key in "abcde"[: rng.randint(3, 5)]
        )
        variants = [f"{name}.example/{path}?p=2", f"{name}.example/{path}/{n}"]
        variants += [
            f"{rng.getrandbits(48):x}.example/{path}",
            f"{name}.example/{path}?{query}",
        ]
        return n, f"https://{variants[n % 4]}", n % 4 >= 2

    pages_df = table(
        f"{PAGES_SCHEMA}, blocked boolean",
        [*map(make_example, range(900)), (0, None, None)],
    )
    train_df = pages_df.where("page_id < 600")
    model = urls.train_url_model(train_df, max_urls=500)
    assert model == urls.train_url_model(train_df.repartition(5), max_urls=500)
    verdicts = values(
        urls.classify_urls(pages_df.where("page_id >= 600"), model),
        "page_id",
        "verdict",
    )
    assert sum((verdict == "block") == (n % 4 >= 2) for n, verdict in verdicts) >= 294


def test_classifies_suffixes_by_label_statistics_not_spelling(table):
    rows = [
        (n, f"http://{generate_text(n, 1)}.{'xq' if n % 2 else 'qx'}/", n % 2 == 1)
        for n in range(200)
    ]
    pages_df = table(f"{PAGES_SCHEMA}, blocked boolean", rows)
    model = urls.train_url_model(pages_df.where("page_id < 160"))
    statistics = [tuple(entry.values()) for entry in model.suffixes]
    assert statistics == [("qx", 0.5, -0.4), ("xq", 0.5, 0.4)]
    classified_df = urls.classify_urls(pages_df.where("page_id >= 160"), model).orderBy(
        "page_id"
    )
    assert values(classified_df, "verdict") == ["allow", "block"] * 20


def test_classifies_rare_suffixes_by_label_statistics(table):
    # The synthetic suffixes are anagrams, so only their label statistics distinguish them.
    suffixes = ["".join(letters) for letters in islice(permutations("bcdfghk"), 1200)]
    rows = [(n, f"http://site.{suffixes[n % 1200]}/", n % 2 == 1) for n in range(2400)]
    pages_df = table(
        f"{PAGES_SCHEMA}, blocked boolean",
        rows + [(2400, "http://site.com/", False)] * 50,
    )
    classified_df = urls.classify_urls(
        pages_df, urls.train_url_model(pages_df)
    ).orderBy("page_id")
    assert (
        values(classified_df, "verdict") == ["allow", "block"] * 1200 + ["allow"] * 50
    )


def test_model_without_positive_labels_allows_all_edge_case_rows(odd):
    pages_df = odd.withColumnsRenamed({"doc_id": "page_id", "text": "url"})
    for train_df in (pages_df, pages_df.limit(0)):
        model = urls.train_url_model(urls.label_by_terms(train_df))
        assert collect_multiset(urls.classify_urls(pages_df, model), "verdict") == {
            "allow": len(EDGE_CASE_ROWS)
        }
    assert urls.classify_urls(pages_df.limit(0), model).isEmpty()


def test_query_classifies_urls_without_python_udfs_or_shuffles(spark, sample, capsys):
    classified_df = urls.query_url_filter(spark, sample)
    classified_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    predictions = values(classified_df.where("rule IS NULL"), "host", "verdict")
    has_abuse_term = [
        any(term in host for term in urls.ABUSE_TERMS) for host, _ in predictions
    ]
    assert (
        any(has_abuse_term)
        and [verdict == "block" for _, verdict in predictions] == has_abuse_term
    )
