"""Test that saving and loading a model preserves its output. Texts and addresses are synthetic."""

import json

import pytest

from frostlane.errors import StoreError
from frostlane.llm import language, pii, suffix_tree, urls
from frostlane.llm.boosting import BoostedTrees
from frostlane.llm.models import METADATA_FILE, load_model, save_model
from frostlane.llm.recurrent import TrainingConfig
from frostlane.llm.tagger import train_tagger
from tests.llm.texts import generate_text
from tests.support import collect_multiset, values

ALLOW_ALL = urls.UrlModel(BoostedTrees((-5.0,)))


@pytest.fixture
def reloaded(spark, tmp_path):
    def round_trip(model):
        save_model(spark, model, str(tmp_path / "model"))
        return load_model(spark, str(tmp_path / "model"))

    return round_trip


def test_reloaded_tagger_finds_same_spans(corpus, reloaded):
    labelled = pii.bootstrap_labels(corpus(generate_text(n, 200) for n in range(60)))
    tagger = train_tagger(
        labelled, training=TrainingConfig(steps=120, hidden=12, learning_rate=0.03)
    )
    texts = values(labelled, "text")
    assert any(tagger.find(texts)) and reloaded(tagger).find(texts) == tagger.find(
        texts
    )


def test_reloaded_language_model_returns_same_scores(documents, reloaded):
    model = language.train_language_model(documents, 20, TrainingConfig(steps=20))
    before, after = (
        language.identify_languages(documents, m) for m in (model, reloaded(model))
    )
    assert collect_multiset(after) == collect_multiset(before)


def test_reloaded_url_model_equals_original(spark, sample, reloaded):
    model = urls.train_url_model(
        urls.label_by_terms(spark.read.parquet(f"{sample}/pages.parquet"))
    )
    assert model.suffixes and reloaded(model) == model


def test_rare_suffixes_are_saved_with_model(table, reloaded, tmp_path):
    rare_suffixes = table(
        "suffix string, share double, excess double", [("xq", 0.0001, 0.3)]
    )
    loaded = reloaded(urls.UrlModel(ALLOW_ALL.trees, (), rare_suffixes)).rare_suffixes
    assert collect_multiset(loaded) == collect_multiset(rare_suffixes) and all(
        str(tmp_path) in path for path in loaded.inputFiles()
    )


@pytest.mark.parametrize("texts", [["a b c x b d"] * 60, []])
def test_reloaded_suffix_tree_scores_from_model_directory(
    corpus, reloaded, tmp_path, texts
):
    model = suffix_tree.fit_suffix_tree(corpus(texts))
    loaded = reloaded(model)
    docs = corpus(["a b c", "x b c new", None])
    assert collect_multiset(loaded.states) == collect_multiset(model.states) and (
        model.states.count() > 1
    ) == bool(texts)
    assert all(str(tmp_path) in path for path in loaded.states.inputFiles())
    assert all(str(tmp_path) in path for path in loaded.transitions.inputFiles())
    assert collect_multiset(suffix_tree.score_texts(docs, loaded)) == collect_multiset(
        suffix_tree.score_texts(docs, model)
    )


def test_rejects_suffix_tree_without_packed_counts(spark, tmp_path):
    metadata = {"format": 1, "kind": "suffix-tree", "states": "a", "transitions": "b"}
    (tmp_path / METADATA_FILE).write_text(json.dumps(metadata))
    with pytest.raises(StoreError, match="train it again"):
        load_model(spark, str(tmp_path))


def test_rejects_incomplete_model_overwrite_and_unsupported_format(spark, tmp_path):
    with pytest.raises(StoreError, match="no finished model"):
        load_model(spark, str(tmp_path))
    save_model(spark, ALLOW_ALL, str(tmp_path / "once"))
    with pytest.raises(StoreError, match="already holds"):
        save_model(spark, ALLOW_ALL, str(tmp_path / "once"))
    (tmp_path / METADATA_FILE).write_text(json.dumps({"format": 0, "kind": "urls"}))
    with pytest.raises(StoreError, match="train it again"):
        load_model(spark, str(tmp_path))
