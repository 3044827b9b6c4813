"""Full refresh of the warehouse from raw extracts, enforcing all declared constraints.

Bad rows are rare, so key constraints are checked separately from the full rows. A table's keys are
unpivoted into numeric (id, key, value) triples to find ids with a missing parent or duplicate key.
Only rows that may match those ids are shuffled in full for the join. All other rows are written
without a shuffle, and only suspect rows go through detailed validation.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from frostlane.errors import StoreError
from frostlane.functions.rules import any_of, failure_reasons, row_violation_conditions
from frostlane.jobs.layouts import LAYOUTS, write_layout
from frostlane.jobs.migrations import add_column_backfill
from frostlane.jobs.warehouse import Warehouse, enable_view_refresh
from frostlane.model.spec import Table
from frostlane.model.tables import (
    DEPENDENCY_LEVELS,
    MIGRATED_SHIPMENTS,
    SHIPMENTS,
    SOURCE_SYSTEM,
)
from frostlane.operators.keyed import (
    count_by,
    min_per_duplicate_key,
    join_aggregate,
    find_duplicate_keys,
)
from frostlane.operators.parents import with_orphan_reason
from frostlane.operators.sifting import split_by_candidate_keys, sparse_left_join
from frostlane.operators.tally import literal_dataframe, union_all
from frostlane.policy import REPORTING_DATE
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import DraftRelease, TableStore
from frostlane.sources.tables import (
    Tables,
    get_append_audit_table_names,
    load_tables,
    create_scratch_store,
)

# A row is rejected at the first of these stages that it fails.
REJECTION_STAGES = ("invalid", "orphan", "conflict")

_COUNT_COLUMNS = tuple(
    f"{kind}_rows" for kind in ("input", "copy", *REJECTION_STAGES, "loaded")
)

SaveFn = Callable[[DataFrame], DataFrame]


def warehouse_setup(
    raw: Tables,
    store: TableStore,
    as_of: date = REPORTING_DATE,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the warehouse with the valid rows of `raw` and return reconciled row counts.

    Parents load before children, so the children of a rejected row are rejected as orphans.
    Rejected rows are quarantined in `rejected_<table>` with their stage and reason, and
    `suspect_<table>` retains all suspect rows unmodified. Tables and lookup layouts are published
    together. The reporting views are then refreshed in this session and, if given, in the catalog
    `database`.
    """
    raw = raw.replacing(shipments=add_column_backfill(raw.shipments, SOURCE_SYSTEM))
    with Scratch(store.spark, "load") as scratch, Warehouse(store).publish() as draft:
        metrics = []
        for level in DEPENDENCY_LEVELS:
            load_tasks = [
                partial(_load_table, raw, table, draft, scratch) for table in level
            ]
            metrics += draft.write_all(*load_tasks)
        loaded_tables = Tables(store.spark, draft.read)
        schema = ", ".join(
            ["table_name string", *[f"{name} bigint" for name in _COUNT_COLUMNS]]
        )
        draft.write_all(
            *[
                partial(write_layout, draft, layout, loaded_tables)
                for layout in LAYOUTS
            ],
            partial(
                draft.replace,
                "load_report",
                literal_dataframe(store.spark, metrics, schema),
            ),
        )
        enable_view_refresh(draft, as_of, database)
    return draft.read("load_report")


def flag_suspect_rows(
    df: DataFrame, table: Table, parents: Tables, save: SaveFn = lambda keys_df: keys_df
) -> DataFrame:
    """Add a `suspect` flag for invalid rows and ids with a missing parent or possible duplicate key.

    The suspect keys are read several times; pass a `save` that materialises them to avoid
    recomputation.
    """
    suspect_ids_df = save(_find_suspect_ids(df, table, parents, save).distinct())
    joined_df = sparse_left_join(
        df, suspect_ids_df.withColumn("listed", F.lit(True)), [table.id]
    )
    is_suspect = any_of(row_violation_conditions(table)) | F.isnotnull("listed")
    return joined_df.select(*df.columns, is_suspect.alias("suspect"))


def _find_suspect_ids(
    df: DataFrame, table: Table, parents: Tables, save: SaveFn
) -> DataFrame:
    """Return the ids that may violate a primary, unique or foreign key constraint.

    Unique keys are compared by hash; a collision only flags extra rows for validation.
    """

    def unpivot_keys(key_cols: list[Column]) -> DataFrame:
        return df.select(
            table.id, F.posexplode(F.array(*key_cols)).alias("key", "value")
        ).dropna()

    key_hashes = [
        F.when(
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key)),
            F.xxhash64(*key),
        )
        for key in table.unique_keys.values()
    ]
    duplicates_df = save(
        find_duplicate_keys(unpivot_keys(key_hashes), ["key", "value"])
    )
    candidates_df, _ = split_by_candidate_keys(
        unpivot_keys(key_hashes), duplicates_df, ["key", "value"]
    )
    suspect_dfs = [
        find_duplicate_keys(df, [table.id]),
        join_aggregate(candidates_df, duplicates_df, ["key", "value"], "left_semi"),
    ]
    if table.foreign_keys:
        parent_keys_df = union_all(
            parents[key.parent.name].selectExpr(
                f"{index} AS key", f"{key.parent.id} AS value"
            )
            for index, key in enumerate(table.foreign_keys)
        )
        foreign_keys_df = unpivot_keys(
            [F.col(key.column) for key in table.foreign_keys]
        )
        suspect_dfs.append(
            foreign_keys_df.join(parent_keys_df, ["key", "value"], "left_anti")
        )
    return union_all(ids_df.select(table.id) for ids_df in suspect_dfs)


def _load_table(
    raw: Tables, table: Table, draft: DraftRelease, scratch: Scratch
) -> dict:
    """Load one table, quarantine its rejected rows and return its load report entry."""
    table = MIGRATED_SHIPMENTS if table is SHIPMENTS else table
    name = table.name
    suspect_name = f"suspect_{table.name}"
    rejected_name = f"rejected_{table.name}"
    raw_df = raw[name].select(*table.columns)
    parents = Tables(draft.spark, draft.read)
    for stale_name in (
        name,
        suspect_name,
        rejected_name,
        *get_append_audit_table_names(table),
    ):
        draft.drop(stale_name)

    counts = _write_with_metrics(
        draft,
        flag_suspect_rows(raw_df, table, parents, scratch.save),
        F.when(F.col("suspect"), suspect_name).otherwise(name),
        {name: table.columns, suspect_name: table.columns},
        input_rows="count(*)",
    )
    counts |= _write_with_metrics(
        draft,
        _validate_suspect_rows(draft.read(suspect_name), table, parents, scratch),
        F.when(F.isnull("stage"), name).otherwise(rejected_name),
        {
            name: table.columns,
            rejected_name: [*table.columns, "stage", "reason", "copies"],
        },
        copy_rows="coalesce(sum(copies - 1), 0)",
        **{
            f"{stage}_rows": f"count_if(stage = '{stage}')"
            for stage in REJECTION_STAGES
        },
    )
    counts["loaded_rows"] = draft.read(name).count()
    if 2 * counts["input_rows"] != sum(counts.values()):
        raise StoreError(f"the rows of {name} do not add up: {counts}")
    return {"table_name": name, **counts}


def _write_with_metrics(
    draft: DraftRelease,
    df: DataFrame,
    table: Column,
    columns: dict[str, list[str]],
    **aggregates: str,
) -> dict[str, int]:
    observation = Observation()
    metrics = [F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
    draft.append_split(df.observe(observation, *metrics), table, columns)
    return observation.get


def _validate_suspect_rows(
    suspect_df: DataFrame, table: Table, parents: Tables, scratch: Scratch
) -> DataFrame:
    """Deduplicate and validate suspect rows, recording each row's occurrence count in `copies`.

    `stage` and `reason` describe the rejection and are null for rows that pass validation.
    """
    distinct_df = count_by(suspect_df, table.columns, "copies")
    checked_df = with_orphan_reason(distinct_df, table, parents, "orphan")
    checked_df = scratch.save(
        checked_df.withColumn(
            "invalid", failure_reasons(row_violation_conditions(table))
        )
    )
    stage = F.coalesce(*[F.when(F.isnotnull(name), name) for name in REJECTION_STAGES])
    return _with_conflicts(checked_df, table).select(
        *table.columns,
        stage.alias("stage"),
        F.coalesce(*REJECTION_STAGES).alias("reason"),
        "copies",
    )


def _with_conflicts(df: DataFrame, table: Table) -> DataFrame:
    """Add a `conflict` column listing unique keys shared with an otherwise valid row of lower id.

    Distinct rows with the same id all conflict, since there is no way to tell which is correct.
    """
    valid_df = df.where("invalid IS NULL AND orphan IS NULL")
    conditions = {}
    for name, columns in table.keys.items():
        key = list(columns)
        min_id_col = f"_holder_{len(conditions)}"
        df = join_aggregate(
            df, min_per_duplicate_key(valid_df, key, table.id, min_id_col), key, "left"
        )
        conditions[f"repeats {name}"] = (
            f"{min_id_col} {'=' if name == table.id else '<'} {table.id}"
        )
    return df.withColumn("conflict", failure_reasons(conditions))


def query_warehouse_setup(spark: SparkSession, location: str) -> DataFrame:
    """Run a full refresh into a scratch store and return the per-table load report."""
    return warehouse_setup(
        load_tables(spark, location), create_scratch_store(spark, "warehouse")
    )
