"""Per-key deduplication, aggregation and joins that avoid sending a hot key to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Tied rows must be exact duplicates."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Tied rows must be exact duplicates."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Deduplicate with an aggregation, so each task shuffles at most one candidate per key."""
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    if len(order_by) == 1:
        # Separate numeric and time columns use Spark's hash aggregate; a struct would force a sort.
        deduped_df = df.groupBy(*keys).agg(
            *[agg_func(name, order_by[0]).alias(name) for name in value_cols]
        )
    else:
        deduped_df = df.groupBy(*keys).agg(
            agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
        )
        deduped_df = deduped_df.select(*keys, "_row.*")
    return deduped_df.select(*df.columns)


def count_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the row count per key as `output_col`."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their `row_count`. Nulls are treated as equal."""
    return count_by(df, keys, "row_count").where("row_count > 1")


def min_per_duplicate_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the minimum of `value_col` for each duplicate key as `output_col`."""
    agg_df = df.groupBy(*keys).agg(
        F.min(value_col).alias(output_col), F.count("*").alias("_rows")
    )
    return agg_df.where("_rows > 1").drop("_rows")


def join_aggregate(
    facts_df: DataFrame,
    agg_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key, which would send all rows of a hot key to one task.
    Rebalancing the aggregate (the smaller side) re-enables the optimization. Joins to stored
    tables do not need this.
    """
    return facts_df.join(agg_df.hint("rebalance"), on, how)


def top_n(df: DataFrame, limit: int | None, *order_by: Column | str) -> DataFrame:
    """Return the first `limit` sorted rows (all if None). Each task keeps only its own top rows."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)
