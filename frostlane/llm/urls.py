"""Allow or block URLs by rule, falling back to gradient-boosted trees when no rule matches.

Parsing, features, rules and trees are all built-in expressions, so classification is a single scan
with no Python UDFs. Suffix statistics are computed from all labelled URLs: common suffixes are
inlined in the query plan, and rare ones, if any, are joined. The trees are fitted to a bounded
sample of the labelled URLs.

A URL that is null or has no `://` has an empty host and path, so it matches no rule and the model
classifies it. Each input row produces one output row. Only `page_id` and `url` are read.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.llm.boosting import BoostedTrees, Booster
from frostlane.llm.corpus import bounded_sample, let, read_table, sanitised_text
from frostlane.operators.tally import literal_array
from frostlane.sources.scratch import Scratch

MAX_TRAINING_URLS = 50_000

# At most 1,000 suffixes can reach this share of the labelled URLs, so they fit in a literal. The
# rest stay in a lookup table. This threshold does not affect results.
COMMON_SUFFIX_SHARE = 0.001

# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
SUFFIX_PRIOR_URLS = 20

# Words in a host name that mark gambling, drug, adult, spam and tracking sites.
ABUSE_TERMS = (
    "bet",
    "bets",
    "betting",
    "casino",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "warez",
    "ads",
    "adserver",
    "tracker",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.net/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and per-suffix statistics: `share` of URLs and `excess` block rate.

    `suffixes` holds the common suffixes. `rare_suffixes` holds the rest, or None if there are none.
    """

    trees: BoostedTrees
    suffixes: tuple[Mapping, ...] = ()
    rare_suffixes: DataFrame | None = None


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_probability`.

    The longest matching rule applies, with ties going to the first listed. If no rule matches,
    `rule` is null and the URL is blocked when its probability exceeds `threshold`.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(rule.fits(host, path), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    prediction = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        extract_url_features(pages_df, "page_id", model.suffixes, model.rare_suffixes)
        .select(
            "page_id", host, path, model.trees.probability().alias("block_probability")
        )
        .withColumns(
            {"rule": best_match[0], "verdict": F.coalesce(best_match[1], prediction)}
        )
        .select("page_id", host, path, "rule", "verdict", "block_probability")
    )


def train_url_model(
    df: DataFrame, max_urls: int = MAX_TRAINING_URLS, booster: Booster = Booster()
) -> UrlModel:
    """Fit boosted trees to at most `max_urls` distinct rows of `df(url, blocked)`.

    Rows with a null label are dropped. If no rows remain, the model blocks nothing.
    """
    labelled_df = df.select("url", F.col("blocked").cast("double")).dropna(
        subset="blocked"
    )
    sample_df = bounded_sample(labelled_df, max_urls, "url", "blocked")
    common, rare_df = _compute_suffix_statistics(labelled_df)
    features_df = extract_url_features(sample_df, "blocked", common, rare_df).drop(
        "host", "path"
    )
    # Row order after a join is nondeterministic, so sort to keep training reproducible.
    data = np.array(sorted(features_df.collect()), float).reshape(
        -1, len(features_df.columns)
    )
    return UrlModel(
        booster.fit(features_df.columns[1:], data[:, 1:], data[:, 0]), common, rare_df
    )


def label_by_terms(df: DataFrame, terms: Sequence[str] = ABUSE_TERMS) -> DataFrame:
    """Generate weak labels `(url, blocked)` for an unlabelled crawl.

    A URL is labelled blocked if its host contains one of the terms as a whole word. The terms are
    not used as features, so the model learns lexical patterns that generalise to unlisted sites.
    """
    pattern = rf"(?<![a-z])({'|'.join(map(re.escape, terms))})(?![a-z])"
    return df.select(
        "url", _extract_host(sanitised_text("url")).rlike(pattern).alias("blocked")
    )


def extract_url_features(
    df: DataFrame,
    passthrough_col: str,
    suffixes: Sequence[Mapping] = (),
    rare_suffixes: DataFrame | None = None,
) -> DataFrame:
    """Return `passthrough_col`, followed by the `host`, `path` and lexical features of `url`."""
    clean_url = sanitised_text("url")
    parsed_df = df.select(
        passthrough_col,
        clean_url.alias("url"),
        _extract_host(clean_url).alias("host"),
        F.regexp_extract(clean_url, _URL_PARTS_PATTERN, 2).alias("path"),
        F.regexp_extract(clean_url, r"^[^?#]*\?([^#]*)", 1).alias("query"),
    )
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    suffix = _extract_suffix(host)
    domain = F.substring_index(host, ".", -2)
    common_stats = literal_array(suffixes, "suffix string, share double, excess double")
    suffix_stats = F.map_from_arrays(common_stats.suffix, common_stats)[suffix]
    if rare_suffixes is not None:
        rare_df = rare_suffixes.select(
            F.struct("suffix", "share", "excess").alias("statistics")
        )
        parsed_df = parsed_df.join(rare_df, suffix == rare_df.statistics.suffix, "left")
        suffix_stats = F.coalesce(suffix_stats, rare_df.statistics)
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count(host, r"[^.]+"),
        "path_depth": _count(path, r"[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_vowel_ratio": _match_ratio(host, "[aeiou]"),
        "host_hyphens": _count(host, "-"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count(query, "[^&;]+"),
        "escapes": _count(url, "%[0-9A-Fa-f]{2}"),
        "suffix_length": F.length(suffix),
        "suffix_letter_ratio": _match_ratio(suffix, "[a-z]"),
        "suffix_share": F.coalesce(suffix_stats.share, F.lit(0)),
        "suffix_excess": F.coalesce(suffix_stats.excess, F.lit(0)),
        "domain_length": F.length(domain),
        "domain_entropy": _entropy(domain),
        "file_suffix_length": F.length(
            F.regexp_extract(path, r"\.([A-Za-z0-9]+)\z", 1)
        ),
    }
    columns = [value.cast("double").alias(name) for name, value in features.items()]
    # A generator stops Catalyst from inlining a feature into every tree node that tests it.
    return parsed_df.select(
        passthrough_col, host, path, F.inline(F.array(F.struct(*columns)))
    )


def _extract_host(url: Column) -> Column:
    return F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def _extract_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _compute_suffix_statistics(
    df: DataFrame,
) -> tuple[tuple[Mapping, ...], DataFrame | None]:
    total, base_rate = df.agg(F.count("*"), F.avg("blocked")).first()
    if not total:
        return (), None
    count = F.count("*")
    stats_df = df.groupBy(
        _extract_suffix(_extract_host(sanitised_text("url"))).alias("suffix")
    ).agg(
        (count / total).alias("share"),
        ((F.sum("blocked") - count * base_rate) / (count + SUFFIX_PRIOR_URLS)).alias(
            "excess"
        ),
    )
    is_rare = f"share < {COMMON_SUFFIX_SHARE}"
    saved_df, rare_count = Scratch(df.sparkSession, "suffixes").save_counting(
        stats_df, is_rare
    )
    rows = saved_df.where(f"NOT {is_rare}").collect()
    common = tuple(
        row.asDict() for row in sorted(rows, key=lambda row: (-row.share, row.suffix))
    )
    return common, saved_df.where(is_rare) if rare_count else None


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count(text, pattern) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def find_run_ends(characters: Column) -> Column:
        def get_run_end(character: Column, i: Column) -> Column:
            return F.when(~character.eqNullSafe(F.get(characters, i + 1)), i + 1)

        return F.array_compact(F.transform(characters, get_run_end))

    def compute_entropy(ends: Column) -> Column:
        def get_prob(end: Column, i: Column) -> Column:
            return (end - F.coalesce(F.get(ends, i - 1), F.lit(0))) / F.element_at(
                ends, -1
            )

        return F.aggregate(
            F.transform(ends, get_prob), F.lit(0.0), lambda h, p: h - p * F.log2(p)
        )

    return let(let(F.sort_array(F.split(text, "")), find_run_ends), compute_entropy)


def query_url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every page's URL using the site rules and a model trained on the crawl."""
    pages_df = read_table(spark, sf_dir, "pages")
    return classify_urls(
        pages_df, train_url_model(label_by_terms(pages_df)), SITE_RULES
    )
