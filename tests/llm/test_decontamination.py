"""Test containment search against a brute-force comparison of all document-item pairs."""

import re

import pytest

from frostlane.llm import decontamination
from frostlane.llm.decontamination import ContainmentSearch
from frostlane.sources.files import Location
from frostlane.sources.scratch import get_checkpoint_dir
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    build_ngrams,
)
from tests.support import collect_multiset, values

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(
    docs: list[tuple], items: list[tuple], threshold: float = 0.5
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        return set(build_ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 5))

    shingled_items = [(item_id, build_shingles(text)) for item_id, text in items]
    return sorted(
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in [
            (doc_id, build_shingles(text)) for doc_id, text in docs
        ]
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
    )


@pytest.mark.parametrize("block_bytes", [10_000, 1 << 20])
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_exact_edited_and_split_items_of_all_sizes(
    table, corpus, block_bytes, threshold
):
    sizes = [5, 6, 9, 12, 13, 20, 21, 36, 37, 70, 300, 900] * 2
    items = [(n, generate_text(("item", n), size)) for n, size in enumerate(sizes)]
    texts = []
    for n, item in items:
        words, filler = item.split(), generate_text(n, 1500)
        halves = " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])
        texts += [
            item,
            f"{filler} “{item.upper()}!” {filler}",
            f"{halves[1]} {filler} {halves[0]}",
        ]
        texts += [
            f"{generate_text(n, n)} {replace_random_words(item, edits, n)} {filler}"
            for edits in (1, 3)
        ]
        texts += [
            " ".join(words[: round(len(words) * fraction)])
            for fraction in (0.75, 0.85, 0.9)
        ]
    search = ContainmentSearch(threshold=threshold, block_bytes=block_bytes)
    result = decontamination.find_contamination(
        corpus(texts), table(ITEMS_SCHEMA, items), search
    )
    expected = brute_force_overlaps(list(enumerate(texts)), items, threshold)
    assert sorted(values(result.selectExpr("doc_id", "inline(matches)"))) == expected
    assert min(overlap for _, _, overlap in expected) == threshold and len(
        expected
    ) < len(texts)


def test_drops_documents_with_edited_short_items_or_long_excerpts(table, corpus):
    # Synthetic items, deliberately modified by replacing one inner word or truncating the end.
    items = [generate_text(("item", size), size).split() for size in (14, 20, 28, 59)]
    variants = [[*words[:7], "changed", *words[8:]] for words in items[:3]] + [
        items[3][:47]
    ]
    docs = corpus(
        [
            generate_text("clean", 80),
            *(f"{generate_text(1, 40)} {' '.join(variant)}" for variant in variants),
        ]
    )
    benchmark = table(ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    assert values(decontamination.decontaminate(docs, benchmark), "doc_id") == [0]


def test_shared_prefix_alone_is_not_contamination(table, corpus):
    prefix = "which of the following is the best answer"
    items = table(
        ITEMS_SCHEMA, [(n, f"{prefix} {generate_text(n, 6)}") for n in range(200)]
    )
    docs = corpus(
        [f"{generate_text('a', 50)} {prefix}", f"{prefix} {generate_text(7, 6)}"]
    )
    assert values(decontamination.decontaminate(docs, items), "doc_id") == [0]


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_handles_edge_case_documents_and_items(odd, table, block_bytes):
    leaked = generate_text("repeated", 60).split(" ", 40)[-1]
    items = table(
        ITEMS_SCHEMA,
        [(1, None), (2, ""), (3, "one"), (None, leaked), *[(4, leaked)] * 2],
    )
    search = ContainmentSearch(block_bytes=block_bytes)
    result = decontamination.find_contamination(odd, items, search)
    match_counts = collect_multiset(result.selectExpr("doc_id", "size(matches)"))
    assert match_counts.total() == len(EDGE_CASE_ROWS) and match_counts[5, 2] == 2
    clean_docs = decontamination.decontaminate(odd, items, search)
    assert clean_docs.columns == odd.columns
    assert collect_multiset(clean_docs) == {
        row: count for row, count in collect_multiset(odd).items() if count == 1
    }


def test_multi_block_benchmark_does_not_checkpoint_corpus(spark, table, corpus):
    texts = [generate_text(n, 2000) for n in range(100)]
    items = table(ITEMS_SCHEMA, [(n, texts[n][:200]) for n in range(12)])
    checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
    search = ContainmentSearch(block_bytes=3000)
    size_before = checkpoint_dir.size()
    clean_docs = decontamination.decontaminate(corpus(texts), items, search)
    assert sorted(values(clean_docs, "doc_id")) == list(range(12, 100))
    assert 0 < checkpoint_dir.size() - size_before < sum(map(len, texts)) / 50


def test_exposure_counts_documents_per_item_and_flags_unsearchable_items(table, corpus):
    leaked = generate_text("leaked", 20)
    unleaked = generate_text("safe", 20)
    items = table(
        ITEMS_SCHEMA,
        [(1, leaked), (1, leaked), (2, unleaked), (3, "too short"), (None, leaked)],
    )
    docs = corpus(["too short", f"{generate_text(1, 50)} {leaked}", leaked])
    assert collect_multiset(decontamination.benchmark_exposure(docs, items)).keys() == {
        (1, True, 2, 1),
        (2, True, 0, None),
        (3, False, 0, None),
        (None, True, 2, 1),
    }


def test_handles_empty_corpus_or_benchmark(odd, table):
    assert collect_multiset(
        decontamination.decontaminate(odd, table(ITEMS_SCHEMA, []))
    ) == collect_multiset(odd)
    assert decontamination.decontaminate(
        odd.limit(0), table(ITEMS_SCHEMA, [(1, generate_text(1, 9))])
    ).isEmpty()


def test_query_matches_brute_force(spark, sample, documents):
    items = values(spark.read.parquet(f"{sample}/benchmark.parquet"))
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force_overlaps(
            values(documents, "doc_id", "text"), items
        )
    }
    flags = values(
        decontamination.query_decontamination(spark, sample), "doc_id", "contaminated"
    )
    assert contaminated_ids and dict(flags) == {
        doc_id: doc_id in contaminated_ids for doc_id in values(documents, "doc_id")
    }
