"""Append batches of rows atomically, enforcing all table constraints."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.rules import failure_reasons, row_violation_conditions
from frostlane.functions.times import start_of_day
from frostlane.jobs.defaults import apply_defaults
from frostlane.jobs.migrations import migrate_source_system
from frostlane.jobs.warehouse import Warehouse
from frostlane.model.spec import Table
from frostlane.model.tables import (
    DEPENDENCY_LEVELS,
    INVOICES,
    MIGRATED_SHIPMENTS,
    SHIPMENTS,
    STATUS_HISTORY,
)
from frostlane.operators.claims import find_rejected_claimants
from frostlane.operators.keyed import count_by, join_aggregate
from frostlane.operators.parents import with_orphan_reason
from frostlane.operators.tally import union_all
from frostlane.policy import REPORTING_INSTANT, REPORTING_YEAR_START
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import TableStore
from frostlane.sources.tables import (
    Tables,
    get_append_audit_table_names,
    load_tables,
    working_copy,
    write_tables,
)

# Tables whose rows are appended directly, per shipment, rather than through a change feed.
APPENDABLE_TABLES = {table.name: table for table in (STATUS_HISTORY, INVOICES)}


def validated_append(
    store: TableStore,
    table: Table,
    incoming: DataFrame,
    load_time: datetime = REPORTING_INSTANT,
) -> DataFrame:
    """Validate and append batches in `batch_id` order, and return each batch's outcome.

    Omitted columns take their defaults. A batch is INVALID if a row fails row-level validation,
    ORPHAN if a row has no parent, and CONFLICT if a key is duplicated within the batch, is already
    stored or belongs to an earlier accepted batch. Rejected batches reserve no keys, so they can
    be corrected and resubmitted.

    Accepted batches are logged in `<table>_batches` in the same release and skipped on later runs.
    Rejected rows are quarantined in `refused_<table>` until their batch is resubmitted.
    """
    (log_table, _), release = get_append_audit_table_names(table), store.current()
    if log_table in release:
        incoming = incoming.join(release.read(log_table), "batch_id", "left_anti")
    return _append_batches(
        store, table, apply_defaults(incoming, table, load_time, "batch_id")
    )


def append_arrivals(
    store: TableStore, table: Table, incoming: DataFrame, since: date
) -> DataFrame:
    """Append events or invoices created on or after `since`, validated as in `validated_append`.

    Rows are deduplicated and batched by shipment and day, with the lowest id as the batch id.
    Rows that are already stored are skipped, so the same extract can be reprocessed, even after
    new rows have been added to it.
    """
    is_recent = ~(F.col("created_at") < start_of_day(since)).eqNullSafe(True)
    rows = incoming.select(*table.columns).where(is_recent)
    new_rows = rows.distinct().subtract(
        store.read(table.name).select(*table.columns).where(is_recent)
    )
    new_rows = new_rows.withColumn(
        "batch", F.struct("shipment_id", F.to_date("created_at").alias("day"))
    )
    # Rows with a null id are invalid, but their batch still needs an id to record the rejection.
    batch_id = F.coalesce(F.min(table.id), F.lit(-(2**63))).alias("batch_id")
    batched = join_aggregate(new_rows, new_rows.groupBy("batch").agg(batch_id), "batch")
    with Scratch(store.spark, "arrivals") as scratch:
        return _append_batches(store, table, scratch.save(batched.drop("batch")))


def _append_batches(store: TableStore, table: Table, rows: DataFrame) -> DataFrame:
    """Validate and append the batches; return the latest outcome of every batch across all runs."""
    log_table, quarantine_table = get_append_audit_table_names(table)
    with Scratch(store.spark, "append") as scratch, Warehouse(store).publish() as draft:
        rows = scratch.save(
            _with_validation_errors(rows, table, Tables(store.spark, draft.read))
        )
        outcomes = scratch.save(_resolve_batch_outcomes(rows, table, scratch))
        rows_with_outcome = rows.join(outcomes, "batch_id")
        accepted = rows_with_outcome.where("outcome = 'ACCEPTED'").select(
            *table.columns
        )
        rejected = rows_with_outcome.where("outcome <> 'ACCEPTED'").selectExpr(
            "batch_id",
            *table.columns,
            "outcome",
            "coalesce(invalid, orphan, taken) AS row_fault",
        )
        if quarantine_table in draft:
            still_quarantined = draft.read(quarantine_table).join(
                outcomes, "batch_id", "left_anti"
            )
            rejected = rejected.unionByName(still_quarantined)
        draft.write_all(
            lambda: draft.append(table.name, accepted),
            lambda: draft.append(log_table, outcomes.where("outcome = 'ACCEPTED'")),
            lambda: draft.replace(quarantine_table, rejected),
        )
    rejected_batches = count_by(
        draft.read(quarantine_table), ["batch_id", "outcome"], "batch_rows"
    )
    return draft.read(log_table).unionByName(
        rejected_batches.withColumn("appended_rows", F.lit(0))
    )


def _with_validation_errors(rows: DataFrame, table: Table, stored: Tables) -> DataFrame:
    """Add error columns for row checks (`invalid`), foreign keys (`orphan`) and existing keys (`taken`)."""
    checked = with_orphan_reason(rows, table, stored, "orphan")
    key_conflicts = {}
    for index, (name, key) in enumerate(table.keys.items()):
        # The stored table is far larger than the batches, so filter it to their keys first.
        incoming_keys = rows.select(*key).distinct()
        existing_keys = (
            join_aggregate(stored[table.name], incoming_keys, list(key), "left_semi")
            .select(*key)
            .distinct()
        )
        checked = join_aggregate(
            checked,
            existing_keys.withColumn(f"_held_{index}", F.lit(True)),
            list(key),
            "left",
        )
        key_conflicts[f"{name} is already stored"] = f"_held_{index}"
    return checked.select(
        *rows.columns,
        failure_reasons(row_violation_conditions(table)).alias("invalid"),
        "orphan",
        failure_reasons(key_conflicts).alias("taken"),
    )


def _count_batch_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Count rows per batch and key value, ignoring keys that contain a null."""
    key_values = [
        F.array(F.lit(name), *[F.col(column).cast("string") for column in key])
        for name, key in table.keys.items()
    ]
    batch_keys = rows.select("batch_id", F.explode(F.array(*key_values)).alias("key"))
    has_no_nulls = F.size(F.array_compact("key")) == F.size("key")
    return count_by(batch_keys.where(has_no_nulls), ["batch_id", "key"], "rows")


def _resolve_batch_outcomes(
    rows: DataFrame, table: Table, scratch: Scratch
) -> DataFrame:
    """Validate each batch independently, then resolve key conflicts between the valid batches."""
    key_counts = _count_batch_keys(rows, table)
    max_key_counts = key_counts.groupBy("batch_id").agg(
        F.max("rows").alias("most_rows_per_key")
    )
    batch_checks = rows.groupBy("batch_id").agg(
        F.count("*").alias("batch_rows"),
        *[(F.count(name) > 0).alias(name) for name in ("invalid", "orphan", "taken")],
    )
    rejection_reason = (
        F.when(F.col("invalid"), "INVALID")
        .when(F.col("orphan"), "ORPHAN")
        .when(F.col("taken") | (F.col("most_rows_per_key") > 1), "CONFLICT")
    )
    batches = batch_checks.join(max_key_counts, "batch_id", "left")
    batches = scratch.save(
        batches.select("batch_id", "batch_rows", rejection_reason.alias("refusal"))
    )
    valid_batch_keys = key_counts.join(
        batches.where("refusal IS NULL"), "batch_id", "left_semi"
    )
    conflicting_batches = find_rejected_claimants(
        valid_batch_keys.selectExpr("batch_id AS claimant", "key"), scratch
    )
    outcome = F.coalesce("refusal", "lost", F.lit("ACCEPTED"))
    return batches.join(
        conflicting_batches.selectExpr("claimant AS batch_id", "'CONFLICT' AS lost"),
        "batch_id",
        "left",
    ).select(
        "batch_id",
        outcome.alias("outcome"),
        "batch_rows",
        F.when(outcome == "ACCEPTED", F.col("batch_rows"))
        .otherwise(0)
        .alias("appended_rows"),
    )


def append_new_shipments(store: TableStore, feed: DataFrame) -> DataFrame:
    """Append the change feed's INSERT batches, first adding the lineage column if it is missing."""
    if set(MIGRATED_SHIPMENTS.columns) - set(store.read(SHIPMENTS.name).columns):
        migrate_source_system(store)
    inserts = feed.where("change_type = 'INSERT'").distinct()
    return validated_append(store, MIGRATED_SHIPMENTS, inserts)


def query_validated_append(spark: SparkSession, location: str) -> DataFrame:
    """Report which batches of new shipments in the feed are accepted and why others are rejected."""
    store = working_copy(spark, location, *DEPENDENCY_LEVELS[0], SHIPMENTS)
    return append_new_shipments(store, load_tables(spark, location).shipment_feed)


def query_append_events_and_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Append the reporting year's events and invoices to prior years' data; return batch outcomes."""
    tables = load_tables(spark, location)
    store = working_copy(spark, location, SHIPMENTS)
    is_historical = F.col("created_at") < start_of_day(REPORTING_YEAR_START)
    historical = tables.replacing(
        **{name: tables[name].where(is_historical) for name in APPENDABLE_TABLES}
    )
    write_tables(historical, store, APPENDABLE_TABLES.values())
    return union_all(
        append_arrivals(store, table, tables[name], REPORTING_YEAR_START).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in APPENDABLE_TABLES.items()
    )
