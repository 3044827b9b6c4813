"""Delete rows according to the declared referential actions: restrict, set null and cascade.

A delete request consists of the rows that share a `request_id`. Each identifies its target
through the matching id column, such as `customer_id`. Ids that match no row are ignored.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.numbers import or_zero
from frostlane.jobs.warehouse import Warehouse
from frostlane.model.spec import OnDelete, Table
from frostlane.model.tables import (
    CUSTOMERS,
    DRIVERS,
    INVOICES,
    LOCATIONS,
    READINGS,
    SHIPMENTS,
    STATUS_HISTORY,
    VEHICLES,
    get_dependent_tables,
)
from frostlane.operators.keyed import count_by, join_aggregate
from frostlane.operators.sifting import sparse_left_join
from frostlane.operators.tally import union_all
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import DraftRelease, TableStore
from frostlane.sources.tables import Tables, load_tables, working_copy

# Tables protected by ON DELETE RESTRICT, mapped to the column that counts blocking references.
RESTRICTED_TABLES = {
    CUSTOMERS: "customer_references",
    LOCATIONS: "location_references",
    SHIPMENTS: "invoice_references",
}
_CLEARED_COLUMN = {DRIVERS: "driver_cleared", VEHICLES: "vehicle_cleared"}
_DELETED_COLUMN = {STATUS_HISTORY: "events_deleted", READINGS: "readings_deleted"}


def delete_restrict(
    tables: Tables,
    requests: DataFrame,
    restricted_tables: Mapping[Table, str] = RESTRICTED_TABLES,
) -> DataFrame:
    """Check each request independently, marking it REFUSED if any of its keys is still referenced.

    References are counted per key before joining to the requests, so a customer with many
    dependent rows contributes one row to the join however many requests target it.
    """
    entries = [
        requests.selectExpr("request_id", "string(null) AS parent", "0L AS uses")
    ]
    for parent in restricted_tables:
        references = union_all(
            tables[child.name].select(F.col(foreign_key.column).alias(parent.id))
            for child, foreign_key in get_dependent_tables(parent, OnDelete.RESTRICT)
        )
        reference_counts = count_by(references, [parent.id], "uses")
        existing = (
            tables[parent.name]
            .select(parent.id)
            .join(reference_counts, parent.id, "left")
        )
        requested_ids = requests.select("request_id", parent.id).distinct()
        entries.append(
            join_aggregate(requested_ids, existing, parent.id).select(
                "request_id", F.lit(parent.name).alias("parent"), or_zero("uses")
            )
        )
    blocking_counts = [
        F.sum(F.when(F.col("parent") == parent.name, F.col("uses")).otherwise(0)).alias(
            column
        )
        for parent, column in restricted_tables.items()
    ]
    outcome = F.when(F.sum("uses") > 0, "REFUSED").otherwise("ALLOWED")
    return (
        union_all(entries)
        .groupBy("request_id")
        .agg(
            F.count("parent").alias("existing_keys"),
            *blocking_counts,
            outcome.alias("outcome"),
        )
    )


def delete_unused(store: TableStore, requests: DataFrame) -> DataFrame:
    """Delete the customers and locations in requests with no blocking references; return their ids.

    Blocked requests are recorded in `refused_delete_requests`.
    """
    with Warehouse(store).publish() as draft:
        allowed = _filter_allowed_requests(draft, requests, RESTRICTED_TABLES)
        outputs, deleted = {}, []
        for parent in (CUSTOMERS, LOCATIONS):
            outputs[parent.name], deleted_ids = _split_by_delete_requests(
                draft, parent, allowed
            )
            deleted.append(
                deleted_ids.select(F.lit(parent.name), parent.id).toDF(
                    "table_name", "row_id"
                )
            )
        draft.replace_all({**outputs, "deleted_unused": union_all(deleted)})
    return draft.read("deleted_unused")


def delete_set_null(store: TableStore, requests: DataFrame) -> DataFrame:
    """Delete the requested drivers and vehicles, and unassign and return their shipments.

    Foreign keys that reference a nonexistent id are left unchanged.
    """
    with Warehouse(store).publish() as draft:
        shipments = flagged = draft.read(SHIPMENTS.name)
        outputs = {}
        for parent, flag_column in _CLEARED_COLUMN.items():
            [(_, foreign_key)] = get_dependent_tables(parent, OnDelete.SET_NULL)
            outputs[parent.name], deleted_ids = _split_by_delete_requests(
                draft, parent, requests
            )
            deleted_ids = deleted_ids.toDF(foreign_key.column).withColumn(
                flag_column, F.lit(True)
            )
            flagged = join_aggregate(
                flagged, deleted_ids, foreign_key.column, "left"
            ).fillna({flag_column: False})
            flagged = flagged.withColumn(
                foreign_key.column,
                F.when(~F.col(flag_column), F.col(foreign_key.column)),
            )
        flag_columns = list(_CLEARED_COLUMN.values())
        outputs[SHIPMENTS.name] = flagged.select(*shipments.columns)
        outputs["unassigned_shipments"] = flagged.where(
            F.greatest(*flag_columns)
        ).select("shipment_id", "driver_id", "vehicle_id", *flag_columns)
        draft.replace_all(outputs)
    return draft.read("unassigned_shipments")


def delete_cascade(store: TableStore, requests: DataFrame) -> DataFrame:
    """Delete the requested shipments with their events and readings; return counts per shipment.

    A request that includes an invoiced shipment deletes nothing and is recorded in
    `refused_delete_requests`. Its other shipments can still be deleted by another request. The ids
    of the deleted events and readings are recorded in `deleted_<table>`.
    """
    with Scratch(store.spark, "delete") as scratch, Warehouse(store).publish() as draft:
        allowed = _filter_allowed_requests(
            draft, requests, {SHIPMENTS: RESTRICTED_TABLES[SHIPMENTS]}
        )
        retained, ids_to_delete = _split_by_delete_requests(draft, SHIPMENTS, allowed)
        ids_to_delete = report = scratch.save(ids_to_delete)
        children = [
            child for child, _ in get_dependent_tables(SHIPMENTS, OnDelete.CASCADE)
        ]
        _, *deleted = draft.write_all(
            partial(draft.replace, SHIPMENTS.name, retained),
            *[
                partial(_cascade_delete, draft, child, ids_to_delete)
                for child in children
            ],
        )
        for child, rows in zip(children, deleted):
            count_column = _DELETED_COLUMN[child]
            deleted_counts = count_by(rows, [SHIPMENTS.id], count_column)
            report = report.join(deleted_counts, SHIPMENTS.id, "left").withColumn(
                count_column, or_zero(count_column)
            )
        return draft.replace("deleted_shipments", report)


def _cascade_delete(draft: DraftRelease, child: Table, doomed: DataFrame) -> DataFrame:
    """Split a child table into retained rows and deleted ids in one pass; return the deleted ids."""
    rows = draft.read(child.name)
    audit_table = f"deleted_{child.name}"
    id_columns = [child.id, SHIPMENTS.id]
    flagged = sparse_left_join(
        rows, doomed.withColumn("goes_to", F.lit(audit_table)), [SHIPMENTS.id]
    )
    is_retained = F.isnull("goes_to")
    masked_columns = {
        name: F.when(is_retained, F.col(name))
        for name in rows.columns
        if name not in id_columns
    }
    columns_by_table = {child.name: rows.columns, audit_table: id_columns}
    for name in columns_by_table:
        draft.drop(name)
    target_table = F.coalesce("goes_to", F.lit(child.name))
    draft.append_split(
        flagged.withColumns(masked_columns), target_table, columns_by_table
    )
    return draft.read(audit_table)


def _split_by_delete_requests(
    draft: DraftRelease, table: Table, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to retain and the ids of the rows to delete."""
    rows = draft.read(table.name)
    requested_ids = requests.select(table.id).distinct()
    ids_to_delete = rows.join(requested_ids, table.id, "left_semi").select(table.id)
    return rows.join(requested_ids, table.id, "left_anti"), ids_to_delete


def _filter_allowed_requests(
    draft: DraftRelease, requests: DataFrame, restricted_tables: Mapping[Table, str]
) -> DataFrame:
    """Record the rejected requests, and return the rows of the allowed ones."""
    outcomes = delete_restrict(
        Tables(draft.spark, draft.read), requests, restricted_tables
    )
    rejected = draft.replace(
        "refused_delete_requests", outcomes.where("outcome = 'REFUSED'")
    )
    return requests.join(rejected, "request_id", "left_anti")


def query_delete_restrict(spark: SparkSession, location: str) -> DataFrame:
    """Report which delete requests are rejected because their keys are still referenced."""
    tables = load_tables(spark, location)
    return delete_restrict(tables, tables.delete_requests)


def query_delete_unused(spark: SparkSession, location: str) -> DataFrame:
    """Return the customers and locations deleted by the allowed requests."""
    store = working_copy(spark, location, CUSTOMERS, LOCATIONS, SHIPMENTS, INVOICES)
    return delete_unused(store, load_tables(spark, location).delete_requests)


def query_delete_set_null(spark: SparkSession, location: str) -> DataFrame:
    """Return the shipments unassigned by deleting the requested drivers and vehicles."""
    store = working_copy(spark, location, DRIVERS, VEHICLES, SHIPMENTS)
    return delete_set_null(store, load_tables(spark, location).delete_requests)


def query_delete_cascade(spark: SparkSession, location: str) -> DataFrame:
    """Return the deleted shipments with counts of their cascade-deleted events and readings."""
    store = working_copy(spark, location, SHIPMENTS, STATUS_HISTORY, READINGS, INVOICES)
    return delete_cascade(store, load_tables(spark, location).delete_requests)
