"""Detect secrets and distinguish live ones from examples by how widely each value is shared.

Regex patterns find candidates, and the scan emits only a hash of each value. Distinct repositories
and owners are counted per hash over the whole corpus. A value shared by many owners is an example
copied from documentation; a high-entropy value with one or two owners is probably live, however
many of their repositories contain it. Matches of the three base patterns are always reported. The
broader patterns produce too many false positives, so they are reported only when classified live.

Null text is treated as empty. All null owners count as one owner, and an owner's null repositories
as one repository. Each input row yields one output row; duplicate rows add no owner or repository.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.llm.batches import over_texts, find_with_prefilter
from frostlane.llm.corpus import (
    count_spans_of_kind,
    read_table,
    format_spans,
    sanitised_text,
)
from frostlane.llm.redaction import redact_spans
from frostlane.operators.keyed import join_aggregate
from frostlane.sources.scratch import Scratch


@dataclass(frozen=True)
class SecretPattern:
    """A regex, valid in both `re` and RE2, whose only capture group is the secret value."""

    kind: str
    expression: str
    min_length: int
    base: bool = False


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        base=True,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20, base=True),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24, base=True),
    SecretPattern(
        "vendor",
        r"\b((?:gh[pousr]_|glpat-|xox[abps]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+)",
        20,
    ),
    SecretPattern("bearer", r"\bBearer +([A-Za-z0-9+/_.=-]+)", 16),
    SecretPattern("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 8),
    SecretPattern(
        "private_key", r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\r\n]+)", 40
    ),
    SecretPattern("random", r"([A-Za-z0-9+]{32,}=?=?)", 32),
)

# Substrings commonly used in placeholder values.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|your[_-]|password|xxxx|123456", re.I
)
MIN_ENTROPY_BITS = 2.5

_CANDIDATES_SCHEMA = (
    "array<struct<start: long, rank: int, end: long, kind: string, base: boolean,"
    " value_start: long, value_end: long, fingerprint: string, live_looking: boolean>>"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository columns, and the thresholds for classifying a value as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each document's `doc_id` and `findings`, ordered by start offset and then by pattern.

    A finding has the `kind`, `start` and `end` of the match, the `value_start` and `value_end` of
    the secret within it (code points, end exclusive), whether its pattern is a `base` one, and the
    value's `fingerprint`, `owners`, `repositories` and `verdict`.
    """
    return _with_findings(_scan_candidates(docs, ownership, F.col("doc_id")), ownership)


def secret_inventory(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return `fingerprint`, `owners`, `repositories`, `occurrences` and `verdict` per distinct value.

    The verdict is `example` for a widely copied value, else `live` or `placeholder` by heuristic.
    """
    occurrences_df = _scan_candidates(docs, ownership).select(
        "owner", "repository", F.inline("candidates")
    )
    return _classify_values(occurrences_df, ownership)


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace the value of every finding with `[SECRET]`, preserving all rows and columns.

    Only texts that contain a candidate are persisted and shuffled; the others pass straight through.
    If given, `length_column` is recomputed for the texts that change.
    """
    scanned_df = _scan_candidates(docs, ownership, F.struct("*").alias("row"))
    flagged_df = _with_findings(scanned_df.where(F.size("candidates") > 0), ownership)
    value_spans = F.transform(
        "findings",
        lambda finding: F.struct(
            F.lit("secret").alias("kind"),
            finding.value_start.alias("start"),
            finding.value_end.alias("end"),
        ),
    )
    redacted_row = F.col("row").withField("text", F.col("clean"))
    if length_column:
        length = F.when(F.size("findings") > 0, F.length("clean")).otherwise(
            redacted_row[length_column]
        )
        redacted_row = redacted_row.withField(length_column, length)
    flagged_df = flagged_df.withColumn(
        "clean", redact_spans(sanitised_text("row.text"), value_spans)
    )
    unchanged_df = scanned_df.where(F.size("candidates") == 0).select("row")
    return unchanged_df.union(flagged_df.select(redacted_row)).select("row.*")


def _scan_candidates(
    docs: DataFrame, ownership: OwnershipConfig, *passthrough_cols: Column
) -> DataFrame:
    combined_pattern = "|".join(pattern.expression for pattern in PATTERNS)
    candidates = over_texts(
        lambda texts: find_with_prefilter(texts, combined_pattern, _find_candidates),
        _CANDIDATES_SCHEMA,
        sanitised_text(),
    )
    return docs.select(
        *passthrough_cols,
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
        F.explode(F.array(candidates)).alias("candidates"),
    )


def _find_candidates(text: str) -> list[tuple]:
    """Return all base matches, plus other matches whose value earlier patterns don't fully cover."""
    candidates, covered = [], bytearray(len(text))
    for rank, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern.expression, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) >= pattern.min_length and (
                pattern.base or 0 in covered[start:end]
            ):
                covered[start:end] = b"\1" * len(value)
                span = (
                    match.start(),
                    rank,
                    match.end(),
                    pattern.kind,
                    pattern.base,
                    start,
                    end,
                )
                fingerprint = hashlib.sha256(value.encode()).hexdigest()
                candidates.append((*span, fingerprint, _is_plausible_secret(value)))
    return candidates


def _is_plausible_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    has_digit_and_letter = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    return (
        has_digit_and_letter
        and entropy >= MIN_ENTROPY_BITS
        and not _PLACEHOLDER.search(value)
    )


def _classify_values(
    occurrences_df: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Classify values, aggregating map-side at each step so no task gets all of a hot key's rows."""
    value_cols = ["fingerprint", "live_looking"]
    per_repository_df = occurrences_df.groupBy(
        *value_cols, "owner", "repository"
    ).count()
    per_owner_df = per_repository_df.groupBy(*value_cols, "owner").agg(
        F.count("*").alias("repositories"), F.sum("count").alias("occurrences")
    )
    per_value_df = per_owner_df.groupBy(*value_cols).agg(
        F.count("*").alias("owners"),
        F.sum("repositories").alias("repositories"),
        F.sum("occurrences").alias("occurrences"),
    )
    is_example = (F.col("owners") >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("live_looking"), "live")
        .otherwise("placeholder")
    )
    return per_value_df.withColumn("verdict", verdict).drop("live_looking")


def _with_findings(scanned_df: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    keyed_df = scanned_df.withColumn("row_key", F.monotonically_increasing_id())
    persisted_df = Scratch(scanned_df.sparkSession, "secrets").save(keyed_df)
    occurrences_df = persisted_df.select(
        "row_key", "owner", "repository", F.inline("candidates")
    )
    classified_df = join_aggregate(
        occurrences_df, _classify_values(occurrences_df, ownership), "fingerprint"
    )
    finding = F.expr(
        "struct(start, rank, end, kind, base, value_start, value_end,"
        " fingerprint, owners, repositories, verdict)"
    )
    findings_df = (
        classified_df.where("base OR verdict = 'live'")
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    return (
        persisted_df.drop("owner", "repository", "candidates")
        .join(findings_df, "row_key", "left")
        .withColumn("findings", F.coalesce("findings", F.array()))
        .drop("row_key")
    )


def query_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: counts, a digest of the base spans, and all spans."""
    scanned_df = scan_secrets(read_table(spark, sf_dir, "documents"))
    base_findings = F.filter("findings", lambda finding: finding.base)

    def count_by_verdict(verdict: str) -> Column:
        matching = F.filter("findings", lambda finding: finding.verdict == verdict)
        return (
            F.size(F.array_distinct(matching.fingerprint))
            .cast("long")
            .alias(f"n_{verdict}")
        )

    return scanned_df.select(
        "doc_id",
        *[
            count_spans_of_kind(base_findings, pattern.kind)
            for pattern in PATTERNS
            if pattern.base
        ],
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_by_verdict("live"),
        count_by_verdict("example"),
    )
