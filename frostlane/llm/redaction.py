"""Span-based text redaction."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span `(kind, start, end)` with `[KIND]`. Offsets are in code points.

    Overlapping spans are merged into one placeholder with the kind of the first span.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return F.arrow_udf(redact_batch, "string")(text, spans)


def _redact_text(text: str, spans: Iterable[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
