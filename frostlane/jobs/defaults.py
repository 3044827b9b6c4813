"""Apply default values to columns missing from a load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostlane.model.spec import Field, GeneratedDefault, Table


def default_value(field: Field, load_time: datetime) -> Column:
    """Return the field's declared default as a typed literal, or null if it has none."""
    value = load_time if field.default is GeneratedDefault.LOAD_TIME else field.default
    return F.lit(value).cast(field.type)


def apply_defaults(
    rows: DataFrame, table: Table, load_time: datetime, *passthrough_columns: str
) -> DataFrame:
    """Conform rows to the table's column order and types, followed by `passthrough_columns`.

    Defaults apply only to missing columns. Explicit nulls are preserved so that missing values
    are reported rather than masked. `load_time` must be timezone-aware.
    """
    input_columns = set(rows.columns)
    output_columns = [
        (
            F.col(field.name).cast(field.type)
            if field.name in input_columns
            else default_value(field, load_time).alias(field.name)
        )
        for field in table.fields
    ]
    return rows.select(*output_columns, *passthrough_columns)


def default_usage(rows: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Count default and null values in each column that has a default, after `apply_defaults`."""
    usage = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name) == default_value(field, load_time)).alias(
                "default_count"
            ),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
        )
        for field in table.fields
        if field.default is not None
    ]
    return rows.agg(F.array(*usage).alias("usage")).select(F.inline("usage"))
