"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte. These are averaged over the document,
so a quoted line in another language affects the score only in proportion to its length. Training
uses a bounded sample of labelled texts; inference is a single scan with no shuffle.

Predictions depend only on the lowercased text. Text that is null or has no letters is labelled
`und` with score 0, as is all text if there was no labelled training data. Ties go to the language
that sorts first. Every input row produces one output row, including duplicate rows and null ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostlane.errors import FrostlaneError
from frostlane.llm.batches import over_texts, to_bytes_and_offsets
from frostlane.llm.corpus import in_fold, read_table, sanitised_text, uniform
from frostlane.llm.recurrent import (
    Gru,
    BidirectionalRnn,
    TrainingConfig,
    one_hot,
    softmax,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 250
MAX_TEXTS_PER_LANGUAGE = 1000
EXCERPT_CHARS = 512
WINDOW_CORE, WINDOW_MARGIN = 192, 16

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose output classes correspond to `languages`, in order."""

    languages: tuple[str, ...]
    network: BidirectionalRnn

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool the per-byte probabilities of each text, returning zeros for empty text."""
        symbols, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
        sums = np.zeros((len(texts), len(self.languages)))
        for windows in self.network.scan(symbols, offsets, WINDOW_CORE, WINDOW_MARGIN):
            masked_probs = softmax(windows.scores) * windows.inside[:, None]
            np.add.at(sums, windows.text, masked_probs.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def segments(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Split each text into same-language spans, labelling each character by its first byte."""
        symbols, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
        labels = np.zeros(len(symbols), np.int16)
        for windows in self.network.scan(symbols, offsets, WINDOW_CORE, WINDOW_MARGIN):
            labels[windows.positions[windows.inside]] = windows.scores.argmax(1)[
                windows.inside
            ]
        spans = []
        for byte_start, byte_end in zip(offsets, offsets[1:]):
            char_labels = labels[byte_start:byte_end][
                symbols[byte_start:byte_end] >> 6 != 0b10
            ]
            boundaries = np.flatnonzero(
                np.diff(char_labels, prepend=-1, append=-1)
            ).tolist()
            runs = zip(boundaries, boundaries[1:])
            spans.append(
                [
                    (self.languages[char_labels[start]], start, end)
                    for start, end in runs
                ]
            )
        return spans


def train_language_model(
    labelled: DataFrame,
    max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
    config: TrainingConfig = TrainingConfig(steps=250),
) -> LanguageModel:
    """Train on a bounded sample of `labelled(text, lang)`, using one excerpt per distinct text.

    Rows with a null language or no letters are excluded.
    """
    sample = _training_sample(labelled, max_texts_per_language)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    network = BidirectionalRnn(Gru, max(len(languages), 1), config)
    if not len(languages):
        return LanguageModel((UNDETERMINED,), network)
    # Pad the excerpts with spaces so that the network learns what text boundaries look like.
    excerpts = enumerate(sample["excerpt"].to_pylist())
    padded = [excerpt + " " * (1 + i % WINDOW_MARGIN) for i, excerpt in excerpts]
    symbols, offsets = to_bytes_and_offsets(pc.utf8_lower(pa.array(padded)))

    def cross_entropy_grad(logits: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        return [softmax(logits) - one_hot(targets, len(languages))]

    network.fit(
        symbols,
        labels.astype(np.uint8).repeat(np.diff(offsets)),
        cross_entropy_grad,
        config,
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's `doc_id`, predicted language `lang_pred` and probability `score`."""

    def predict(texts: pa.Array) -> list[tuple]:
        return [
            (model.languages[probs.argmax()], probs.max())
            for probs in model.pooled(texts)
        ]

    prediction = over_texts(predict, "lang string, score double", sanitised_text())
    scored = docs.select("doc_id", F.when(_has_letter(), prediction).alias("best"))
    return scored.select(
        "doc_id",
        F.coalesce("best.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.when(F.col("best.lang") != UNDETERMINED, F.round("best.score", 6))
        .otherwise(0.0)
        .alias("score"),
    )


def language_segments(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and `segments(lang, start, end)` covering each document, in code points."""
    schema = "array<struct<lang: string, start: long, end: long>>"
    return docs.select(
        "doc_id", over_texts(model.segments, schema, sanitised_text()).alias("segments")
    )


def _has_letter() -> Column:
    return sanitised_text().rlike(_LETTER)


def _training_sample(labelled: DataFrame, limit: int) -> pa.Table:
    """Sample up to `limit` texts per language by hash, prefiltering to about twice that many."""
    max_offset = F.greatest(F.length(sanitised_text()) - EXCERPT_CHARS, F.lit(0))
    start = 1 + F.pmod(F.hash("text"), max_offset + 1)
    rows = labelled.where(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        uniform("text").alias("draw"),
        F.substring(sanitised_text(), start, EXCERPT_CHARS).alias("excerpt"),
    )
    counts = (
        rows.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .head(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise FrostlaneError(
            f"one model can tell at most {MAX_LANGUAGES} languages apart"
        )
    fractions = [
        F.lit(x) for lang, count in counts for x in (lang, (2 * limit + 64) / count)
    ]
    fraction = F.create_map(*fractions).cast("map<string, double>")[F.col("lang")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = rows.where(F.col("draw") < fraction).distinct().withColumn("rank", rank)
    sample = ranked.where(F.col("rank") <= limit).toArrow()
    return sample.sort_by([("rank", "ascending"), ("lang", "ascending")])


def query_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(4, 2)
    predicted = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
