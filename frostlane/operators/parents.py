"""Referential integrity checks against parent tables, whose primary keys must be unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.functions.rules import failure_reasons
from frostlane.model.spec import ForeignKey, Table
from frostlane.operators.keyed import count_by
from frostlane.sources.tables import Tables


def find_missing_parents(df: DataFrame, fk: ForeignKey, parents: Tables) -> DataFrame:
    """Return the foreign key values missing from the parent table, each with its `row_count`.

    Rows are aggregated first, so a hot key contributes only one row to the join.
    """
    counts_df = count_by(
        df.where(F.col(fk.column).isNotNull()), [fk.column], "row_count"
    )
    return counts_df.join(_parent_ids(fk, parents), fk.column, "left_anti")


def with_orphan_reason(
    df: DataFrame, table: Table, parents: Tables, output_col: str
) -> DataFrame:
    """Add a column listing each row's non-null foreign keys with no parent, or null if none."""
    joined_df = df
    orphan_conditions = {}
    for fk in table.foreign_keys:
        parent_ids_df = _parent_ids(fk, parents).withColumn(fk.name, F.lit(True))
        joined_df = joined_df.join(parent_ids_df, fk.column, "left")
        orphan_conditions[format_orphan_reason(fk)] = (
            f"{fk.column} IS NOT NULL AND {fk.name} IS NULL"
        )
    return joined_df.select(
        *df.columns, failure_reasons(orphan_conditions).alias(output_col)
    )


def format_orphan_reason(fk: ForeignKey) -> str:
    """Return the quarantine reason for a violation of this foreign key."""
    return f"{fk.column} is not in {fk.parent.name}"


def _parent_ids(fk: ForeignKey, parents: Tables) -> DataFrame:
    return parents[fk.parent.name].select(F.col(fk.parent.id).alias(fk.column))
