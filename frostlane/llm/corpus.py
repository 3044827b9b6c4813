"""Corpus table reader, plus column and sampling helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.session import configure
from frostlane.sources.tables import get_landing_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus folder."""
    return configure(spark).read.parquet(get_landing_path(folder, name))


def sanitised_text(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it.

    Catalyst inlines an ordinary column expression into every filter and lambda that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most `limit` rows with distinct keys, independently of input partitioning.

    A filter on the key's hash runs first, so only about twice `limit` rows are ever sorted.
    """
    num_keys = df.agg(F.approx_count_distinct(F.xxhash64(*key_cols))).first()[0]
    sampled_df = df.where(uniform(*key_cols) < (2 * limit + 64) / max(num_keys, 1))
    deduped_df = sampled_df.groupBy(uniform(*key_cols).alias("draw")).agg(
        F.min(F.struct("*")).alias("row")
    )
    return deduped_df.orderBy("draw").limit(limit).select("row.*")


def format_spans(spans: Column) -> Column:
    """Format an array of spans as `kind:start:end,kind:start:end`."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind, aliased as `n_<kind>`."""
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each action's shuffle files when it ends, instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
