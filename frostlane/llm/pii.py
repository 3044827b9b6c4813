"""PII detection and redaction using validated regex patterns and a BiLSTM-CRF tagger.

The tagger processes every character of every text. It adds PII that the patterns cannot validate,
such as local phone numbers, obfuscated addresses and card numbers with a mistyped digit. Pattern
spans take precedence over overlapping tagger spans. Inference is a single scan with no shuffle.

A null text has no spans and stays null when redacted. Every input row produces one output row,
including duplicate rows and null ids. Columns other than `doc_id` and `text` are never read.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.llm.batches import over_texts, slice_by_bytes, find_with_prefilter
from frostlane.llm.corpus import (
    bounded_sample,
    count_spans_of_kind,
    read_table,
    format_spans,
    sanitised_text,
)
from frostlane.llm.pii_patterns import BASE_KINDS, base_spans, make_labelled_example
from frostlane.llm.redaction import redact_spans
from frostlane.llm.tagger import SPANS_SCHEMA, Span, Tagger, train_tagger

MAX_LABELLED_DOCUMENTS = 1000
INSERTION_RATE = 0.08


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each document's `doc_id`, pattern-matched `base` spans, and all detected `spans`.

    A span is `(kind, start, end)` in code points, end exclusive. Spans are ordered by kind (email,
    ip, card, phone, then the tagger's other kinds by name) and then by start.
    """
    return docs.select("doc_id", _pii_spans_column(tagger).alias("found")).select(
        "doc_id", "found.*"
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`, keeping all rows and columns."""
    redacted = redact_spans(sanitised_text(), _pii_spans_column(tagger).spans)
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def bootstrap_labels(
    docs: DataFrame,
    max_documents: int = MAX_LABELLED_DOCUMENTS,
    rate: float = INSERTION_RATE,
) -> DataFrame:
    """Generate `(text, spans)` training examples from at most `max_documents` unlabelled texts."""
    sample = bounded_sample(
        docs.select(sanitised_text().alias("text")), max_documents, "text"
    )
    examples = over_texts(
        lambda texts: [make_labelled_example(text, rate) for text in texts.to_pylist()],
        f"text string, spans {SPANS_SCHEMA}",
        F.col("text"),
    )
    return sample.select(examples.alias("example")).select("example.*")


def _pii_spans_column(tagger: Tagger) -> Column:
    kinds = [*BASE_KINDS, *tagger.kinds]

    def detect_spans(texts: pa.Array) -> list[tuple]:
        pattern_spans = find_with_prefilter(texts, "[0-9@]", base_spans)
        tagger_spans = [
            spans
            for chunk in slice_by_bytes(texts)
            for spans in tagger.find(chunk.to_pylist())
        ]
        return [
            (base, _merge_spans(base, tagged, kinds))
            for base, tagged in zip(pattern_spans, tagger_spans)
        ]

    return over_texts(
        detect_spans, f"base {SPANS_SCHEMA}, spans {SPANS_SCHEMA}", sanitised_text()
    )


def _merge_spans(base: list[Span], tagged: list[Span], kinds: list[str]) -> list[Span]:
    covered = bytearray(max((end for _, _, end in base), default=0))
    for _, start, end in base:
        covered[start:end] = b"\1" * (end - start)
    added = [
        (kind, start, end) for kind, start, end in tagged if 1 not in covered[start:end]
    ]
    return sorted(base + added, key=lambda span: (kinds.index(span[0]), span[1]))


def query_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, plus all detected spans."""
    docs = read_table(spark, sf_dir, "documents")
    base = F.col("base")
    return find_pii(docs, train_tagger(bootstrap_labels(docs))).select(
        "doc_id",
        *[count_spans_of_kind(base, kind) for kind in BASE_KINDS],
        F.sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base)).cast("long").alias("n_added"),
    )
