"""Test language identification on held-out documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from frostlane.llm import language
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import collect_multiset, values


@pytest.fixture(scope="module")
def model(documents):
    return language.train_language_model(documents.where("doc_id < 700"))


def test_predicts_language_of_held_out_documents(spark, sample, documents):
    rows = language.query_language_id(spark, sample).join(documents, "doc_id").collect()
    assert len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_mixed_text_is_fully_segmented_and_gets_majority_language(
    model, documents, corpus
):
    held_out = documents.where("doc_id >= 700").orderBy("doc_id")
    german, french = (
        " ".join(values(held_out.where(f"lang = '{x}'"), "text")) for x in ("de", "fr")
    )
    docs = corpus([german[:5000] + french[:15_000]])
    [(predicted, score)] = values(
        language.identify_languages(docs, model), "lang_pred", "score"
    )
    assert (predicted, score) == ("fr", pytest.approx(0.75, abs=0.08))
    [segments] = values(language.language_segments(docs, model), "segments")
    labels = [
        segment["lang"]
        for segment in segments
        for _ in range(segment["start"], segment["end"])
    ]
    assert len(labels) == 20_000
    assert labels[:5000].count("de") > 4500 and labels[5000:].count("fr") > 13_500


def test_texts_without_letters_are_undetermined(model, odd, corpus):
    predictions = language.identify_languages(odd, model)
    assert (
        predictions.count()
        == language.language_segments(odd, model).count()
        == len(EDGE_CASE_ROWS)
    )
    undetermined = values(predictions.where("lang_pred = 'und'"), "doc_id", "score")
    assert sorted(undetermined) == [(1, 0), (2, 0), (3, 0)]
    assert values(language.identify_languages(corpus(["12 🙂 ?"]), model)) == [
        (0, "und", 0)
    ]
    assert language.identify_languages(corpus([]), model).isEmpty()


def test_model_trained_without_labels_predicts_undetermined(odd):
    predictions = language.identify_languages(odd, language.train_language_model(odd))
    assert collect_multiset(predictions, "lang_pred", "score") == {
        ("und", 0): len(EDGE_CASE_ROWS)
    }


def test_training_sample_is_capped_per_language_and_ignores_duplicates_and_partitioning(
    documents,
):
    imbalanced = documents.withColumn("lang", F.expr("if(doc_id = 5, 'rare', lang)"))
    sample = language._training_sample(imbalanced, 20)
    assert sorted(sample["lang"].value_counts().field("counts").to_pylist()) == [
        1,
        20,
        20,
        20,
        20,
    ]
    assert sample == language._training_sample(
        imbalanced.union(imbalanced).repartition(5), 20
    )
