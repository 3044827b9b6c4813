"""Helpers for single-pass aggregation and building small summary DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostlane.model.spec import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def compute_named_aggregates(
    df: DataFrame, aggregates: Mapping[str, str], name_column: str, value_column: str
) -> DataFrame:
    """Return one row per named SQL aggregate over all of `df`, even if `df` is empty."""
    map_args = ", ".join(
        f"{quoted(name)}, {aggregate}" for name, aggregate in aggregates.items()
    )
    aggregated = df.agg(F.expr(f"map({map_args}) AS measures"))
    return aggregated.select(F.explode("measures").alias(name_column, value_column))


def count_by_condition(
    df: DataFrame, conditions: Mapping[str, str], name_column: str, count_column: str
) -> DataFrame:
    """Return one row per named SQL condition with its matching row count, including zeros."""
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    return compute_named_aggregates(df, counts, name_column, count_column)


def adjust_totals(
    totals: DataFrame, key: str, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Update per-key totals by adding `added` and subtracting `removed`, preserving types."""
    measures = [field for field in totals.schema if field.name != key]
    negated = removed.select(
        key, *[(-F.col(field.name)).alias(field.name) for field in measures]
    )
    return (
        union_all([totals, added.select(*totals.columns), negated])
        .groupBy(key)
        .agg(
            *[
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            ]
        )
    )


def compute_once(small_df: DataFrame) -> DataFrame:
    """Wrap a small DataFrame, such as a top-N result, in a reusable scalar subquery.

    A lazy plan can reference the result multiple times while computing it only once.
    """
    subquery = small_df.agg(F.collect_list(F.struct("*"))).scalar().alias("rows")
    return (
        small_df.sparkSession.range(1, numPartitions=1)
        .select(subquery)
        .select(F.inline("rows"))
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of string and integer literals without a Python worker."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_array(rows, schema)))


def literal_array(rows: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs, passed to Spark in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
