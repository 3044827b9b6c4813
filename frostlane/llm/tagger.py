"""A character-level BiLSTM-CRF tagger trained on labelled spans.

The network scores text in overlapping windows, and each character takes its emission scores from
the window whose core contains it. Viterbi decoding then finds a single tag sequence for the whole
text, so a span may cross any number of windows. Most characters are provably outside any span in
that sequence, so only short segments need to be decoded.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostlane.llm import crf
from frostlane.llm.batches import limit_batch_bytes, sizes_to_offsets
from frostlane.llm.corpus import bounded_sample, sanitised_text
from frostlane.llm.recurrent import Lstm, BidirectionalRnn, TrainingConfig
from frostlane.sources.scratch import Scratch

Span = tuple[str, int, int]
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

DEFAULT_TRAINING_CONFIG = TrainingConfig(steps=800, learning_rate=0.03)
MAX_TRAINING_EXCERPTS = 12_000
EXCERPT_CHARS = 200
WINDOW_CORE, WINDOW_MARGIN = 192, 28


def _encode_char(character: str) -> int:
    """Map all digits to one symbol, other ASCII to itself, and the rest to its Unicode category."""
    category = unicodedata.category(character)
    if category == "Nd":
        return ord("0")
    return ord(character) if character.isascii() else 128 + "LMNPSZC".index(category[0])


_SYMBOL_LOOKUP = np.array(
    [_encode_char(chr(code)) for code in range(0x10000)], np.uint8
)


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


@dataclass(frozen=True)
class Tagger:
    """A BIO span tagger, where `kinds[k]` has begin tag 2k + 1 and inside tag 2k + 2."""

    kinds: tuple[str, ...]
    min_lengths: tuple[int, ...]
    network: BidirectionalRnn
    transitions: np.ndarray

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return the predicted spans of each text, in order.

        Spans shorter than the shortest training span of their kind are dropped.
        """
        spans = [[] for _ in texts]
        offsets = sizes_to_offsets([len(text) for text in texts])
        if not self.kinds or not offsets[-1]:
            return spans
        tags = self.tags(_encode_text("".join(texts)), offsets)
        continues_span = (tags[1:] == tags[:-1] + tags[:-1] % 2) & (tags[1:] > 0)
        ends = np.append(
            np.flatnonzero(~continues_span & (tags[:-1] > 0)) + 1, len(tags)
        )
        for start in np.flatnonzero(tags % 2):
            text_idx = offsets.searchsorted(start, "right") - 1
            kind_idx = tags[start] // 2
            end = min(ends[ends.searchsorted(start, "right")], offsets[text_idx + 1])
            if end - start >= self.min_lengths[kind_idx]:
                base = offsets[text_idx]
                spans[text_idx].append(
                    (self.kinds[kind_idx], int(start - base), int(end - base))
                )
        return spans

    def tags(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each of the concatenated texts."""
        scan = partial(self.network.scan, symbols, offsets, WINDOW_CORE, WINDOW_MARGIN)
        gains = [
            crf.max_tag_gain(batch.scores, self.transitions).T[batch.inside.T]
            for batch in scan()
        ]
        taggable = crf.find_taggable_positions(np.concatenate(gains), self.transitions)
        tags = np.zeros(len(symbols), np.uint8)
        if taggable.any():
            # Rescoring these few windows is cheaper than keeping all scores in memory.
            scores = [
                batch.scores.transpose(2, 0, 1)[batch.select(taggable).T]
                for batch in scan(only=taggable)
            ]
            indices = np.flatnonzero(taggable)
            starts = np.flatnonzero(
                (np.diff(indices, prepend=-2) > 1) | np.isin(indices, offsets)
            )
            tags[indices] = crf.viterbi_decode(
                np.concatenate(scores), starts, self.transitions
            )
        return tags


def train_tagger(
    labelled_df: DataFrame,
    max_excerpts: int = MAX_TRAINING_EXCERPTS,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> Tagger:
    """Train a tagger on `labelled_df(text, spans)`, with spans `(kind, start, end)` in code points.

    Texts are split into short excerpts and at most `max_excerpts` are sampled, half of them
    containing a span. When spans overlap, only the first is used. If the training data has no
    spans, the tagger predicts none.
    """
    spark = labelled_df.sparkSession
    schema = StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts = [
                part
                for row in batch.to_pylist()
                for part in _split_into_excerpts(**row)
            ]
            yield pa.RecordBatch.from_pylist(excerpts, arrow_schema)

    limit_batch_bytes(spark)
    with Scratch(spark, "excerpts") as scratch:
        texts_df = labelled_df.select(sanitised_text().alias("text"), "spans")
        excerpts_df = scratch.save(texts_df.mapInArrow(extract_excerpts, schema))
        strata = [
            excerpts_df.where(cond) for cond in ("size(spans) > 0", "size(spans) = 0")
        ]
        samples = [
            bounded_sample(df, max_excerpts // 2, "text").collect() for df in strata
        ]
    return _fit_tagger([*samples[0], *samples[1]], training)


def _split_into_excerpts(text: str, spans: list[dict] | None) -> Iterator[dict]:
    """Split a text into consecutive excerpts, after a space if possible and never inside a span."""
    pending = sorted(
        (span["start"], span["end"], span["kind"]) for span in spans or []
    )[::-1]
    offset = 0
    while offset < len(text):
        limit = offset + EXCERPT_CHARS
        stop = text.rfind(" ", limit - 50, limit) + 1 or limit
        prev_end = offset
        excerpt_spans = []
        while pending and pending[-1][0] < min(stop, limit):
            start, end, kind = pending.pop()
            if prev_end <= start < end <= len(text):
                excerpt_spans.append((kind, start - offset, end - offset))
                stop, prev_end = max(stop, end), end
        yield {"text": text[offset:stop], "spans": excerpt_spans}
        offset = stop


def _fit_tagger(excerpts: list[Row], training: TrainingConfig) -> Tagger:
    spans = [span for excerpt in excerpts for span in excerpt.spans]
    kinds = tuple(sorted({span.kind for span in spans}))
    min_lengths = [
        min(span.end - span.start for span in spans if span.kind == k) for k in kinds
    ]
    network = BidirectionalRnn(Lstm, 2 * len(kinds) + 1, training)
    transitions = np.zeros((2 * len(kinds) + 1,) * 2, np.float32)
    if kinds:
        # Pad excerpts with runs of spaces so the network learns to handle text boundaries.
        padded = [
            row.text + " " * (1 + i % WINDOW_MARGIN) for i, row in enumerate(excerpts)
        ]
        offsets = sizes_to_offsets([len(text) for text in padded])
        tags = np.zeros(offsets[-1], np.uint8)
        for offset, excerpt in zip(offsets, excerpts):
            for kind, start, end in excerpt.spans:
                tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
                tags[offset + start] -= 1
        objective = partial(crf.gradients, transitions=transitions)
        network.fit(
            _encode_text("".join(padded)), tags, objective, training, [transitions]
        )
    return Tagger(kinds, tuple(min_lengths), network, transitions)
