"""Tests for the output of each corpus pipeline stage. The texts and API key are synthetic."""

import pytest

import corpus_pipeline
from frostlane.sources.scratch import Scratch
from tests.llm.texts import replace_random_words, generate_text
from tests.support import collect_multiset, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 25)


@pytest.fixture
def folder(table, tmp_path) -> str:
    benchmark_df = table("item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_filters_or_redacts_only_targeted_documents(spark, table, folder):
    texts = [
        generate_text(0, 300),
        generate_text(1, 300).upper(),
        generate_text(1, 300),
        generate_text(0, 300),
        replace_random_words(generate_text(0, 300), 2, "near"),
        f"{generate_text(5, 300)} {QUESTION}",
        f"{generate_text(6, 300)} api_key = Zq81hTx40Lm",
    ]
    docs_df = table(
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
    )
    expected_dtypes = docs_df.dtypes
    scratch = Scratch(spark, "test")
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch.save(stage(spark, docs_df, folder))
        doc_ids_by_stage[name] = sorted(values(docs_df, "doc_id"))
        assert docs_df.dtypes == expected_dtypes
    assert doc_ids_by_stage == {
        "quality_rules": [0, 2, 3, 4, 5, 6],
        "near_dedup": [0, 2, 5, 6],
        "decontamination": [0, 2, 6],
        "secret_scan": [0, 2, 6],
    }
    expected_texts = [texts[0], texts[2], f"{generate_text(6, 300)} api_key = [SECRET]"]
    assert values(docs_df.orderBy("doc_id"), "text", "n_chars") == list(
        zip(expected_texts, map(len, expected_texts))
    )


def test_empty_corpus_produces_no_pieces(spark, odd, folder):
    odd.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_main_packs_edge_case_rows_that_pass_filters(spark, odd, folder):
    odd.write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    piece_counts = collect_multiset(
        spark.read.parquet(f"{folder}/sequences").selectExpr("explode(doc_ids)")
    )
    assert piece_counts.pop(2**63 - 1) > 1 and piece_counts == {5: 2, None: 1}
