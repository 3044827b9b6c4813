"""Set-based validation of the declared table constraints.

Each `check_` function returns one row per constraint, including those with no violations, and
`find_violating_rows` returns the underlying rows. Duplicate rows are counted individually. The
checks run on a landing directory or a stored warehouse. If the shipments table has the lineage
column, that column's constraints are checked too.
"""

from collections.abc import Callable, Iterable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.errors import resolve_choice
from frostlane.functions.labels import verdict
from frostlane.functions.rules import (
    broken_rules,
    missing_values,
    decimal_overflow_conditions,
    overlong_text,
)
from frostlane.model.spec import Table
from frostlane.model.tables import (
    BOOKINGS,
    MIGRATED_SHIPMENTS,
    SHIPMENT_FEED,
    SHIPMENTS,
    SOURCE_SYSTEM,
    WAREHOUSE_TABLES,
)
from frostlane.operators.keyed import count_by, join_aggregate, find_duplicate_keys
from frostlane.operators.parents import find_missing_parents
from frostlane.operators.tally import count_by_condition, union_all
from frostlane.sources.tables import Tables, load_tables

# Columns that identify a constraint in the output of `audit_constraints`.
CONSTRAINT_COLUMNS = ("table_name", "constraint_kind", "constraint_name")


class ConstraintKind(Enum):
    """Constraint types, one per `check_` function."""

    NOT_NULL = "not_null"
    PRIMARY_KEY = "primary_key"
    UNIQUE = "unique"
    ROW_RULE = "row_rule"
    FOREIGN_KEY = "foreign_key"
    TYPE_BOUND = "type_bound"


def check_not_null(
    tables: Tables, which: Iterable[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count nulls in each required column. Empty strings are not treated as null."""
    return _count_row_violations(tables, which, missing_values)


def check_row_rules(tables: Tables, which: Iterable[Table] | None = None) -> DataFrame:
    """Count rows that violate each domain, range or timeline rule. A null result passes.

    By default, this checks the warehouse tables and the change feed, if present.
    """
    return _count_row_violations(
        tables, which or _get_tables_to_check(tables, SHIPMENT_FEED), broken_rules
    )


def check_type_bounds(
    tables: Tables, which: Iterable[Table] | None = None
) -> DataFrame:
    """Count strings over their length limit and booking amounts that overflow shipment columns."""
    return _count_row_violations(
        tables,
        which or _get_tables_to_check(tables, BOOKINGS),
        _build_type_bound_conditions,
    )


def check_primary_keys(
    tables: Tables, which: Iterable[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count rows with a null or duplicate primary key, including each first occurrence."""
    result_dfs = []
    for table in which:
        is_null_key = F.col(table.id).isNull()
        key_counts_df = count_by(tables[table.name], [table.id], "row_count")
        violations_df = key_counts_df.where((F.col("row_count") > 1) | is_null_key).agg(
            F.count(table.id).alias("duplicate_groups"), _violations()
        )
        result_dfs.append(_add_constraint_labels(violations_df, table, table.id))
    return union_all(result_dfs)


def check_unique(
    tables: Tables, which: Iterable[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count duplicate business keys. Strings are compared exactly."""
    agg_exprs = [F.count("*").alias("duplicate_groups"), _violations()]
    return union_all(
        _add_constraint_labels(
            shared_values(tables[table.name], key_cols).agg(*agg_exprs), table, name
        )
        for table in which
        for name, key_cols in table.unique_keys.items()
    )


def check_foreign_keys(
    tables: Tables, which: Iterable[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count orphan rows and distinct missing parent keys for each foreign key."""
    agg_exprs = [_violations(), F.count("*").alias("missing_keys")]
    return union_all(
        _add_constraint_labels(
            find_missing_parents(tables[table.name], fk, tables).agg(*agg_exprs),
            table,
            fk.name,
        )
        for table in which
        for fk in table.foreign_keys
    )


def audit_constraints(tables: Tables) -> DataFrame:
    """Return the kind, `violation_count` and PASS/FAIL result of every warehouse constraint.

    Not-null, length and row rule violations are counted in a single scan of each table.
    """
    condition_builders = {
        "NOT_NULL": missing_values,
        "ROW_RULE": broken_rules,
        "LENGTH": overlong_text,
    }
    key_checks = {
        "PRIMARY_KEY": check_primary_keys,
        "UNIQUE": check_unique,
        "FOREIGN_KEY": check_foreign_keys,
    }

    def build_row_conditions(table: Table) -> dict[str, str]:
        return {
            f"{kind} {name}": condition
            for kind, build_conditions in condition_builders.items()
            for name, condition in build_conditions(table).items()
        }

    label_parts = F.split("constraint_name", " ")
    count_dfs = [
        _count_row_violations(
            tables, WAREHOUSE_TABLES, build_row_conditions
        ).withColumns(
            {"constraint_kind": label_parts[0], "constraint_name": label_parts[1]}
        ),
        *[
            check(tables).withColumn("constraint_kind", F.lit(kind))
            for kind, check in key_checks.items()
        ],
    ]
    audit_df = union_all(
        df.select(*CONSTRAINT_COLUMNS, "violation_count") for df in count_dfs
    )
    return audit_df.select("*", verdict(F.col("violation_count") == 0))


def shared_values(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicated values of a unique key, ignoring keys that contain a null."""
    return find_duplicate_keys(df.dropna(subset=list(key_cols)), key_cols)


def find_violating_rows(
    tables: Tables, kind: ConstraintKind, table: Table, constraint_name: str
) -> DataFrame:
    """Return the rows of `table` that violate the named constraint."""
    df, table = tables[table.name], _resolve_stored_table(tables, table)
    if kind is ConstraintKind.FOREIGN_KEY:
        fk = resolve_choice({fk.name: fk for fk in table.foreign_keys}, constraint_name)
        violations_df = join_aggregate(
            df, find_missing_parents(df, fk, tables), fk.column, "left_semi"
        )
    elif kind is ConstraintKind.UNIQUE:
        violations_df = _find_duplicate_key_rows(
            df, resolve_choice(table.unique_keys, constraint_name)
        )
    elif kind is ConstraintKind.PRIMARY_KEY:
        duplicates_df = _find_duplicate_key_rows(
            df, resolve_choice({table.id: [table.id]}, constraint_name)
        )
        violations_df = duplicates_df.unionByName(df.where(F.col(table.id).isNull()))
    else:
        condition_builders = {
            ConstraintKind.NOT_NULL: missing_values,
            ConstraintKind.ROW_RULE: broken_rules,
            ConstraintKind.TYPE_BOUND: _build_type_bound_conditions,
        }
        violations_df = df.where(
            resolve_choice(condition_builders[kind](table), constraint_name)
        )
    return violations_df.select(*df.columns)


def _get_tables_to_check(tables: Tables, input_table: Table) -> tuple[Table, ...]:
    return (
        (*WAREHOUSE_TABLES, input_table)
        if input_table.name in tables
        else WAREHOUSE_TABLES
    )


def _resolve_stored_table(tables: Tables, table: Table) -> Table:
    is_migrated = table is SHIPMENTS and SOURCE_SYSTEM.name in tables.shipments.columns
    return MIGRATED_SHIPMENTS if is_migrated else table


def _count_row_violations(
    tables: Tables,
    which: Iterable[Table],
    build_conditions: Callable[[Table], dict[str, str]],
) -> DataFrame:
    """Count the violations of every row-level condition in a single scan per table."""
    return union_all(
        count_by_condition(
            tables[table.name], conditions, "constraint_name", "violation_count"
        ).select(F.lit(table.name).alias("table_name"), "*")
        for table in which
        if (conditions := build_conditions(_resolve_stored_table(tables, table)))
    )


def _build_type_bound_conditions(table: Table) -> dict[str, str]:
    overflow_conditions = (
        decimal_overflow_conditions(table, SHIPMENTS) if table is BOOKINGS else {}
    )
    return overlong_text(table) | overflow_conditions


def _find_duplicate_key_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return join_aggregate(df, shared_values(df, key_cols), list(key_cols), "left_semi")


def _violations() -> Column:
    return F.coalesce(F.sum("row_count"), F.lit(0)).alias("violation_count")


def _add_constraint_labels(
    totals_df: DataFrame, table: Table, constraint_name: str
) -> DataFrame:
    return totals_df.select(
        F.lit(table.name).alias("table_name"),
        F.lit(constraint_name).alias("constraint_name"),
        "*",
    )


def query_check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in the required columns of the warehouse."""
    return check_not_null(load_tables(spark, location))


def query_check_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count null and duplicate primary keys in every table."""
    return check_primary_keys(load_tables(spark, location))


def query_check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicates of the declared business keys."""
    return check_unique(load_tables(spark, location))


def query_check_row_rules(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of the declared domain, range and timeline rules."""
    return check_row_rules(load_tables(spark, location))


def query_check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count orphan rows for each declared foreign key."""
    return check_foreign_keys(load_tables(spark, location))


def query_check_type_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Count string length violations and decimal overflows."""
    return check_type_bounds(load_tables(spark, location))
