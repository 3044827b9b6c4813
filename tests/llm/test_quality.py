"""Tests for quality metrics against a pure Python reference, and for policies and ablations."""

import random
from collections import Counter

from frostlane.llm import quality
from frostlane.llm.quality import RULES, QualityPolicy
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, build_ngrams, split_words
from tests.support import collect_multiset, values

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 40)} {generate_text(3, 10)} {generate_text(3, 10)}",
    "many_symbols": generate_text(4, 50).replace(" ", "# "),
    "repeated_lines": generate_text(5, 200) + "\nmenu" * 5,
    "short_words": " ".join(word[0] for word in generate_text(6, 60).split()),
    "long_words": " ".join(generate_text(n, 4).replace(" ", "") for n in range(30)),
    "mostly_capitals": generate_text(7, 50).upper(),
    "few_letters": " ".join(str(n * 7919) for n in range(50)),
    "few_distinct_words": "again " * 50,
    "broken_characters": generate_text(8, 50).replace("a", "\ufffd"),
}


def measured(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(build_ngrams(words, 8))
    starts = [
        start
        for start, ngram in enumerate(build_ngrams(words, 8))
        if ngram_counts[ngram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(corpus):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "b\r\n",
        "\n",
        " \n",
        "é🙂\t",
        "<#>",
        "\u00a0",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 10)], k=n)) for n in range(150)
    ]
    texts += ["a " * 8, "a " * 9, "ab c d e f g h i a bc d e f g h i"]
    metrics_df = quality.build_quality_metrics(corpus(texts)).orderBy("doc_id")
    assert values(metrics_df, *BASE_METRIC_COLUMNS) == list(map(measured, texts))


def test_edge_case_rows_are_measured_and_filtered_with_schema_preserved(odd):
    expected = Counter((doc_id, *measured(text)) for doc_id, text in EDGE_CASE_ROWS)
    assert (
        collect_multiset(
            quality.build_quality_metrics(odd), "doc_id", *BASE_METRIC_COLUMNS
        )
        == expected
    )
    filtered_df = quality.filter_by_policy(odd)
    assert filtered_df.schema == odd.schema and collect_multiset(
        filtered_df, "doc_id"
    ) == {5: 3, None: 1, 2**63 - 1: 1}


def test_each_rule_sets_its_failure_bit_and_clean_text_sets_none(corpus):
    metrics_df = quality.build_quality_metrics(
        corpus([generate_text(0, 20), *LOW_QUALITY_TEXTS.values()])
    )
    clean_mask, *failure_masks = values(metrics_df.orderBy("doc_id"), "failures")
    assert clean_mask == 0 and LOW_QUALITY_TEXTS.keys() == RULES.keys()
    assert [
        name
        for name, mask in zip(LOW_QUALITY_TEXTS, failure_masks)
        if not mask >> RULES[name].bit & 1
    ] == []


def test_ablations_match_policy_with_rule_removed(table):
    policy = QualityPolicy(
        9, fatal=("too_few_words",), minor=("repeated_passages", "many_symbols")
    )
    failure_masks = [0b000, 0b001, 0b001, 0b010, 0b011, 0b110, 0b111]
    metrics_df = table(
        "failures long, n_words long", [(mask, 10) for mask in failure_masks]
    )
    assert collect_multiset(
        quality.apply_policy(metrics_df, policy).where("kept"), "failures"
    ) == {0: 1, 0b010: 1}
    report_df = (
        quality.ablations(metrics_df, [policy])
        .where("failing > 0")
        .drop("policy_version")
    )
    assert sorted(values(report_df)) == [
        ("many_symbols", 2, 1, 10, 0b011, 0b010),
        ("repeated_passages", 4, 1, 10, 0b101, 0),
        ("too_few_words", 4, 3, 30, 0b110, 0),
    ]


def test_empty_input_produces_no_metrics_or_ablations(corpus):
    metrics_df = quality.build_quality_metrics(corpus([]))
    assert metrics_df.isEmpty() and quality.ablations(metrics_df).isEmpty()


def test_policy_agrees_with_quality_labels(spark, sample, documents):
    result_df = quality.query_quality_rules(spark, sample)
    assert result_df.count() == documents.count()
    base_rule = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
    assert result_df.where(
        f"base_failed <> ({base_rule}) OR base_failed AND kept"
    ).isEmpty()
    labelled_df = result_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        labelled_df.where("NOT base_failed"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    )


def test_plans_have_no_python_udfs_or_shuffles(documents, capsys):
    quality.filter_by_policy(documents).explain()
    quality.apply_policy(quality.build_quality_metrics(documents)).explain()
    plans = capsys.readouterr().out
    assert not any(node in plans for node in ("Python", "Arrow", "Exchange"))
