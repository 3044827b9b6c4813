"""Document quality rules recorded as a failure bitmask, using only built-in Spark functions.

Scanning the texts and computing metrics is the expensive step, so it runs once: the metrics table
stores each document's metrics and one bit per failed rule. A policy is a mask over those bits, so
changing the policy or measuring each rule's impact only requires the narrow metrics table.

A null text has no words and fails `too_few_words`. Every input row produces one output row,
including duplicate rows and null ids. Columns other than `doc_id` and `text` are never read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.errors import resolve_choice
from frostlane.llm.corpus import let, read_table, sanitised_text
from frostlane.sources.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """A failure predicate on the metrics. Persisted tables depend on `bit`, so never reuse one."""

    bit: int
    fails: Callable[[Column], Column]


RULES = {
    "too_few_words": QualityRule(0, lambda m: m.n_words < 20),
    "repeated_passages": QualityRule(
        1, lambda m: 100 * m.n_repeat_words > 30 * m.n_words
    ),
    "many_symbols": QualityRule(2, lambda m: 100 * m.n_symbols > 25 * m.n_words),
    "repeated_lines": QualityRule(3, lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    "short_words": QualityRule(4, lambda m: m.word_chars < 2 * m.n_words),
    "long_words": QualityRule(5, lambda m: m.word_chars > 15 * m.n_words),
    "mostly_capitals": QualityRule(6, lambda m: 100 * m.n_capitals > 60 * m.n_letters),
    "few_letters": QualityRule(7, lambda m: 100 * m.n_letters < 50 * m.word_chars),
    "few_distinct_words": QualityRule(
        8, lambda m: m.n_distinct_words < F.sqrt(m.n_words)
    ),
    "broken_characters": QualityRule(9, lambda m: 100 * m.n_broken > m.word_chars),
}


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule or more than `tolerated` `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the policy accepts the failure bitmask."""
        minor_failures = F.bit_count(failures.bitwiseAND(_rule_bitmask(self.minor)))
        return (failures.bitwiseAND(_rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "mostly_capitals",
        "few_letters",
        "few_distinct_words",
        "broken_characters",
    ),
    minor=("repeated_lines", "short_words", "long_words"),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, text metrics, and `failures` bitmask of failed rules."""
    metrics = let(
        _compute_text_metrics(sanitised_text()),
        lambda m: F.array(m.withField("failures", _failure_bitmask(m))),
    )
    return docs.select("doc_id", F.inline(metrics))


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to the metrics table."""
    is_kept = policy.keeps(F.col("failures"))
    return metrics_df.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. No text is shuffled."""
    failures = let(_compute_text_metrics(sanitised_text()), _failure_bitmask)
    return docs.where(let(failures, policy.keeps))


def ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. Empty input returns no rows.

    `failing` counts the documents that fail the rule. Without it the policy would keep `regained`
    more documents, with `regained_words` words. `fails_with` is the bitmask of other rules that any
    of the failing documents also fail, and `covered_by` is the bitmask of those they all fail.
    """
    counts_by_bitmask = metrics_df.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures = F.col("failures")

    def ablate_rule(policy: QualityPolicy, name: str) -> Column:
        other_failures = failures.bitwiseAND(~_rule_bitmask([name]))
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            F.when(other_failures != failures, other_failures).alias("others"),
            (policy.keeps(other_failures) & ~policy.keeps(failures)).alias("decisive"),
        )

    rule_ablations = F.array(
        *[ablate_rule(policy, name) for policy in policies for name in RULES]
    )
    return (
        counts_by_bitmask.select("documents", "words", F.inline(rule_ablations))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(others IS NULL, 0, documents)) AS failing"),
            F.expr("sum(if(decisive, documents, 0)) AS regained"),
            F.expr("sum(if(decisive, words, 0)) AS regained_words"),
            F.expr("coalesce(bit_or(others), 0) AS fails_with"),
            F.expr("coalesce(bit_and(others), 0) AS covered_by"),
        )
    )


def _rule_bitmask(names: Sequence[str]) -> int:
    return sum(1 << resolve_choice(RULES, name).bit for name in set(names))


def _failure_bitmask(measurements: Column) -> Column:
    bits = [
        F.shiftleft(rule.fails(measurements).cast("long"), rule.bit)
        for rule in RULES.values()
    ]
    return reduce(Column.bitwiseOR, bits)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.regexp_count(text, F.lit(pattern))

        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letters": word_chars - count_matches(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_broken": count_matches(r"[\x00-\x08\x0E-\x1F\uFFFD]"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def split_text(text: Column) -> Column:
        return F.struct(
            text.alias("text"),
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
        )

    return let(
        let(text, split_text),
        lambda parts: build_metrics_struct(parts.text, parts.words, parts.lines),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window. Windows are compared by 64-bit hash."""

    def hash_window(start: Column) -> Column:
        return F.xxhash64(
            *[F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("first"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        repeated_starts = let(
            F.sort_array(indexed_hashes), _find_repeated_window_starts
        )
        return F.when(all_distinct, 0).otherwise(
            let(repeated_starts, _count_covered_words)
        )

    window_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_window
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(window_hashes, count_from_hashes)
    ).otherwise(0)


def _find_repeated_window_starts(by_hash: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        prev_window = F.get(by_hash, i - 1)
        next_window = F.get(by_hash, i + 1)
        return (window.hash == prev_window.hash) | (window.hash == next_window.hash)

    return F.sort_array(F.filter(by_hash, is_duplicate).first)


def _count_covered_words(starts: Column) -> Column:
    """Sum window lengths, clipped at the next start; `least` ignores the last window's null gap."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)


def query_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist quality metrics for all documents and evaluate the base and current policies."""
    metrics_df = Scratch(spark, "ledger").save(
        build_quality_metrics(read_table(spark, sf_dir, "documents"))
    )
    return apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )
