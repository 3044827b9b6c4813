"""Test secret spans against reference regexes, and classification by owner. All values are fake."""

import hashlib
import random
import re

from frostlane.llm import credentials
from frostlane.llm.credentials import OwnershipConfig
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import collect_multiset, values

FILES_SCHEMA = "doc_id long, team string, repo string, text string"
TEAM_OWNERSHIP = OwnershipConfig(owner="team", repository="repo")
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# These are fake test tokens and grant no access.
FROM_A_MANUAL = "ghp_" + "k3Jd9Qz7Lm2Xw8Rt5Vb1"
OF_ONE_TEAM = "ghp_" + "Zp4Nc6Hy0Fs9Ue3Ga7Di"
PLACEHOLDER_TOKEN = "ghp_" + "x" * 20


def base_spans(text: str) -> list[tuple]:
    matches = [
        *[
            (m.start(), 0, m.end())
            for m in re.finditer(f"(?ai){SECRET_ASSIGNMENT_PATTERN}", text)
            if len(m[2]) >= 6
        ],
        *[
            (m.start(), 1, m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ],
        *[
            (m.start(), 2, m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ],
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(matches)
    ]


def test_base_spans_match_reference_regexes(table):
    rng = random.Random(2)
    fragments = [
        "Token",
        "to\u212aen",
        "API_KEY",
        "passwd",
        " ",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7" * 4,
    ]
    fragments += ["0a1b2c3d4e5f", "abc", "🙂", "\n"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    docs = table(FILES_SCHEMA, [(i, "a", "r", text) for i, text in enumerate(texts)])
    findings = values(
        credentials.scan_secrets(docs, TEAM_OWNERSHIP).orderBy("doc_id"), "findings"
    )
    spans = [
        [(f["kind"], f["start"], f["end"]) for f in doc_findings if f["base"]]
        for doc_findings in findings
    ]
    assert spans == list(map(base_spans, texts))
    assert {kind for doc_spans in spans for kind, _, _ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_classifies_examples_by_owner_count_not_repository_count(table):
    rows = [(n, f"team {n}", "docs", f"use {FROM_A_MANUAL}") for n in range(5)]
    rows += [
        (10 + n, "team 0", f"repo {n}", f"{OF_ONE_TEAM} {OF_ONE_TEAM}")
        for n in range(9)
    ]
    rows += [(20, None, None, PLACEHOLDER_TOKEN)] * 2
    docs = table(FILES_SCHEMA, rows)
    inventory = credentials.secret_inventory(docs, TEAM_OWNERSHIP).drop("fingerprint")
    assert sorted(values(inventory)) == [
        (1, 1, 2, "placeholder"),
        (1, 9, 18, "live"),
        (5, 5, 5, "example"),
    ]
    flagged = credentials.scan_secrets(docs, TEAM_OWNERSHIP).where("size(findings) > 0")
    assert sorted(values(flagged, "doc_id")) == list(range(10, 19))


def test_redaction_masks_only_secret_values(table):
    cases = {
        f"🙂 token = \"{'9f' * 14}\"; ok": '🙂 token = "[SECRET]"; ok',
        "db://app:s3cr3tW0rd@db.example/x": "db://app:[SECRET]@db.example/x",
        f"see {PLACEHOLDER_TOKEN}": f"see {PLACEHOLDER_TOKEN}",
        "nothing here": "nothing here",
        None: None,
    }
    docs = table(FILES_SCHEMA, [(7, "a", "r", text) for text in cases] * 2)
    redacted = credentials.redact_secrets(docs, TEAM_OWNERSHIP)
    assert collect_multiset(redacted, "text") == dict.fromkeys(cases.values(), 2)


def test_edge_case_rows_and_empty_input_pass_through(odd):
    assert collect_multiset(credentials.redact_secrets(odd)) == collect_multiset(odd)
    assert values(credentials.scan_secrets(odd), "findings") == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert credentials.scan_secrets(odd.limit(0)).isEmpty()


def test_query_hashes_base_spans(spark, sample, documents):
    report = credentials.query_secret_scan(spark, sample).join(documents, "doc_id")
    rows = values(report, "text", "n_assign", "base_sha256", "spans")
    assert len(rows) == documents.count() and any(count for _, count, _, _ in rows)
    for text, assignment_count, digest, spans in rows:
        expected_spans = [":".join(map(str, span)) for span in base_spans(text)]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert assignment_count == sum(
            span.startswith("assign") for span in expected_spans
        )
        assert set(expected_spans) <= set(spans.split(","))
