"""Pattern spans and tagged spans. Every address and number here is made up for the tests."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from frostlane.llm import pii
from frostlane.llm.pii_patterns import base_spans, make_labelled_example
from frostlane.llm.recurrent import TrainingConfig
from frostlane.llm.tagger import SPANS_SCHEMA, WINDOW_CORE, train_tagger
from tests.llm.memory import measure_peak_memory
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support import collect_multiset, values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_terms = [
                digit * (1 + index % 2) for index, digit in enumerate(reversed(digits))
            ]
            return (
                16 <= len(digits) <= 19
                and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
            )
        return pii_type == "email" or 8 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(documents):
    return train_tagger(pii.bootstrap_labels(documents.where("doc_id < 700")))


def test_base_spans_match_reference_patterns():
    rng = random.Random(11)
    fragments = [
        "a",
        "@",
        "x.org",
        ".",
        "1.",
        "25.",
        "256",
        "007.",
        "+4",
        " ",
        "-",
        "(",
        "🙂",
        "4111",
    ]
    texts = ["".join(rng.choices([*fragments, "1111" * 3], k=30)) for _ in range(4000)]
    actual = list(map(base_spans, texts))
    assert actual == list(map(plain_spans, texts))
    assert {
        pii_type for spans in actual for pii_type, _, _ in spans
    } == REFERENCE_PATTERNS.keys()


def test_scans_long_character_runs_in_linear_time():
    assert base_spans(f"{'a' * 500_000} @ {'1' * 500_000} .1 1.2.3.{'9' * 5000}") == []


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger, documents):
    held_out = values(documents.where("doc_id >= 700"), "text")
    texts, labels = zip(*[make_labelled_example(text, 0.02) for text in held_out])
    expected, predicted = (
        {(index, *span) for index, spans in enumerate(spans_per_text) for span in spans}
        for spans_per_text in (labels, tagger.find(list(texts)))
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted)) > 500


def test_detects_full_span_across_window_boundaries(tagger):
    email = "kim [at] mail [dot] com"
    filler = generate_text("filler", 100)
    starts = range(WINDOW_CORE - 30, WINDOW_CORE + 5)
    predicted = tagger.find(
        [f"{filler[: start - 1]} {email} {filler}" for start in starts]
    )
    assert predicted == [[("email", start, start + len(email))] for start in starts]


def test_tagging_full_batch_uses_bounded_memory(tagger, monkeypatch):
    monkeypatch.setattr(pii, "over_texts", lambda func, *_: func)
    find_spans = pii._pii_spans_column(tagger)
    filler = generate_text("filler", 500)
    email = "kim [at] mail [dot] com"
    text = f"{filler} {email} {filler}"
    texts = pa.array([text] * (3_000_000 // len(text)))
    spans, peak_bytes = measure_peak_memory(lambda: find_spans(texts))
    assert peak_bytes < 15 * texts.nbytes
    assert spans == [
        ([], [("email", len(filler) + 1, len(filler) + 1 + len(email))])
    ] * len(texts)


def test_redacts_validated_and_tagged_spans_but_not_other_numbers(tagger, corpus):
    cases = {
        "🙂 to kim@mail.example or (202) 555-0143 now": "🙂 to [EMAIL] or [PHONE] now",
        "mistyped 4111 1111 1111 1112 from 192.0.2.7": "mistyped [CARD] from [IP]",
        "on 2024-01-05 version 3.1 cost $1,250.00": "on 2024-01-05 version 3.1 cost $1,250.00",
        None: None,
    }
    redacted_df = pii.redact_pii(corpus(cases), tagger).orderBy("doc_id")
    assert values(redacted_df, "text") == list(cases.values())


def test_tagger_learns_custom_entity_type_from_labelled_spans(table):
    def make_example(n: int) -> tuple:
        prefix = f"{generate_text(n, 5)} Dr. "
        name = generate_text((n, "name"), 1).title()
        text = f"{prefix}{name} {generate_text((n, 'after'), 5).title()}"
        return text, [("name", len(prefix), len(prefix) + len(name))]

    labelled_df = table(
        f"text string, spans {SPANS_SCHEMA}",
        [*map(make_example, range(400)), (None, None)],
    )
    name_tagger = train_tagger(labelled_df, training=TrainingConfig(steps=150))
    texts, spans = zip(*map(make_example, range(400, 450)))
    assert name_tagger.find(list(texts)) == list(spans)


def test_handles_edge_case_rows_and_empty_input(tagger, odd):
    assert values(pii.find_pii(odd, tagger), "spans") == [[]] * len(EDGE_CASE_ROWS)
    untrained_tagger = train_tagger(pii.bootstrap_labels(odd.limit(0)))
    assert collect_multiset(pii.redact_pii(odd, untrained_tagger)) == collect_multiset(
        odd
    )
    assert pii.find_pii(odd.limit(0), tagger).isEmpty()


def test_query_hashes_base_spans_and_does_not_flag_plain_text(spark, sample, documents):
    report_df = pii.query_personal_data(spark, sample).join(documents, "doc_id")
    rows = values(report_df, "text", "n_email", "base_sha256", "spans")
    assert len(rows) == documents.count()
    for text, email_count, digest, spans in rows:
        serialized_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert email_count == sum(span.startswith("email") for span in serialized_spans)
        assert set(serialized_spans) <= set(spans.split(",")) and (
            not spans or re.search("[0-9@]", text)
        )
