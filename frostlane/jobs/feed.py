"""Apply the change feed, in which upstream systems send full shipment rows.

For each shipment the most recently sent valid message is applied, regardless of change type, batch
or arrival order. Stored rows track their source version, so duplicate and stale messages are
ignored, even across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.delivery import on_time_pct
from frostlane.functions.numbers import or_zero
from frostlane.functions.rules import any_of, failure_reasons, row_violation_conditions
from frostlane.jobs.migrations import add_column_backfill
from frostlane.jobs.warehouse import Warehouse
from frostlane.model.tables import MIGRATED_SHIPMENTS, SHIPMENT_FEED, SHIPMENTS
from frostlane.operators.keyed import last_per_key
from frostlane.operators.tally import adjust_totals
from frostlane.plans.delivery import customer_totals
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import TableStore
from frostlane.sources.tables import (
    Tables,
    load_tables,
    create_scratch_store,
    working_copy,
)

VERSION_COLUMNS = ("sent_at", "message_id")
REJECTED_MESSAGES = "rejected_shipment_feed"
CUSTOMER_TOTALS_TABLE = "customer_totals"

_APPLIED_VERSIONS_TABLE = "customer_totals_versions"

# The totals stored per customer, and the shipment columns they are computed from.
_TOTAL_COLUMNS = (
    "shipment_count",
    "delivered_count",
    "late_count",
    "on_time_count",
    "delivered_revenue",
)
_METRIC_INPUT_COLUMNS = (
    "customer_id",
    "scheduled_delivery_at",
    "actual_delivery_at",
    "agreed_revenue",
    "estimated_cost",
)


def find_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return messages with an unknown source system or an invalid shipment row, with a `reason`."""
    violations = row_violation_conditions(MIGRATED_SHIPMENTS)
    return feed.where(any_of(violations)).withColumn(
        "reason", failure_reasons(violations)
    )


def with_lineage(shipments: DataFrame) -> DataFrame:
    """Backfill the source system and version columns; rows not from the feed have a null version."""
    fields = {field.name: field for field in SHIPMENT_FEED.fields}
    for name in ("source_system", *VERSION_COLUMNS):
        shipments = add_column_backfill(shipments, fields[name])
    return shipments


def get_newer_versions(
    feed: DataFrame, stored: DataFrame, *preimage_columns: str
) -> DataFrame:
    """Return each shipment's latest valid message, if it is newer than the `stored` row.

    `replaced` holds that row's version and `preimage_columns`, and is null for a new shipment.
    """
    valid_messages = feed.where(~any_of(row_violation_conditions(MIGRATED_SHIPMENTS)))
    versions = valid_messages.select(*MIGRATED_SHIPMENTS.columns, *VERSION_COLUMNS)
    latest_versions = last_per_key(versions, ["shipment_id"], VERSION_COLUMNS)
    preimages = stored.select(
        "shipment_id", F.struct(*VERSION_COLUMNS, *preimage_columns).alias("replaced")
    )
    stored_version = F.struct(*[f"replaced.{name}" for name in VERSION_COLUMNS])
    # Nulls sort first inside a struct, so any message compares as newer than an unversioned row.
    return latest_versions.join(preimages, "shipment_id", "left").where(
        F.struct(*VERSION_COLUMNS) > stored_version
    )


def apply_upserts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the stored shipments by `shipment_id`, replacing matched rows in full."""
    unchanged = stored.join(changes, "shipment_id", "left_anti")
    return unchanged.unionByName(changes.select(*stored.columns))


def upsert_shipments(store: TableStore, feed: DataFrame) -> DataFrame:
    """Merge the feed into the stored shipments, and return them with this run's `merge_action`.

    Foreign and unique keys are not checked here. Invalid messages are quarantined.
    """
    with Warehouse(store).publish() as draft:
        stored = with_lineage(draft.read(SHIPMENTS.name))
        changes = draft.replace("last_merged_changes", get_newer_versions(feed, stored))
        draft.write_all(
            lambda: draft.replace(SHIPMENTS.name, apply_upserts(stored, changes)),
            lambda: draft.append_missing(
                REJECTED_MESSAGES, find_invalid_messages(feed), "message_id"
            ),
        )
    action = F.when(F.isnull("replaced"), "INSERTED").otherwise("UPDATED")
    return (
        draft.read(SHIPMENTS.name)
        .join(
            changes.select("shipment_id", action.alias("merge_action")),
            "shipment_id",
            "left",
        )
        .fillna({"merge_action": "KEPT"})
        .drop("created_at", *VERSION_COLUMNS)
    )


def refresh_customer_performance(
    tables: Tables, store: TableStore, feed: DataFrame
) -> DataFrame:
    """Refresh the stored totals, and return each customer's metrics with a `changed` flag.

    While `tables.shipments` is unchanged, the refresh is incremental: each replaced version is
    subtracted from its customer's totals and the new one is added, possibly to another customer.
    Applied versions are stored alongside the totals. If the base shipments have changed, such as
    after a merge or a delete, the totals are fully recomputed before the feed is applied.
    """
    tracked_columns = ["shipment_id", *VERSION_COLUMNS, *_METRIC_INPUT_COLUMNS]
    base = with_lineage(tables.shipments).select(*tracked_columns)
    previous_release = store.current()
    _initialise_totals(base, store)
    with Scratch(store.spark, "refresh") as scratch, store.publish() as draft:
        previous = (
            previous_release if CUSTOMER_TOTALS_TABLE in previous_release else draft
        ).read(CUSTOMER_TOTALS_TABLE)
        applied = (
            draft.read(_APPLIED_VERSIONS_TABLE)
            if _APPLIED_VERSIONS_TABLE in draft
            else base.limit(0)
        )
        changes = get_newer_versions(
            feed, apply_upserts(base, applied), *_METRIC_INPUT_COLUMNS
        )
        changes = scratch.save(changes.select(*tracked_columns, "replaced"))
        totals = adjust_totals(
            draft.read(CUSTOMER_TOTALS_TABLE),
            "customer_id",
            added=customer_totals(changes),
            removed=customer_totals(
                changes.where("replaced IS NOT NULL").select("replaced.*")
            ),
        )
        draft.replace_all(
            {
                CUSTOMER_TOTALS_TABLE: totals,
                _APPLIED_VERSIONS_TABLE: apply_upserts(applied, changes),
            }
        )
    current, previous = (
        _get_customer_metrics(tables, snapshot)
        for snapshot in (draft.read(CUSTOMER_TOTALS_TABLE), previous)
    )
    return current.join(
        previous.toDF("customer_id", "before"), "customer_id"
    ).selectExpr("customer_id", "figures.*", "figures <> before AS changed")


def _initialise_totals(shipments: DataFrame, store: TableStore) -> None:
    """Compute and store the customer totals, unless the shipments' checksum is unchanged.

    Totals are kept for every customer id, so late-arriving customers still match their shipments.
    """
    checksum = list(
        shipments.agg(F.count("*"), F.bit_xor(F.xxhash64(*shipments.columns))).first()
    )
    with store.publish() as draft:
        if draft.notes.get(CUSTOMER_TOTALS_TABLE) != checksum:
            draft.replace(
                CUSTOMER_TOTALS_TABLE,
                customer_totals(shipments).select("customer_id", *_TOTAL_COLUMNS),
            )
            draft.drop(_APPLIED_VERSIONS_TABLE)
            draft.notes[CUSTOMER_TOTALS_TABLE] = checksum


def _get_customer_metrics(tables: Tables, totals: DataFrame) -> DataFrame:
    all_customers = tables.customers.join(totals, "customer_id", "left")
    count_columns = ["shipment_count", "delivered_count", "late_count"]
    return all_customers.select("customer_id", *map(or_zero, _TOTAL_COLUMNS)).select(
        "customer_id",
        F.struct(*count_columns, on_time_pct(), "delivered_revenue").alias("figures"),
    )


def query_upsert_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Return the shipments after merging the change feed."""
    store = working_copy(spark, location, SHIPMENTS)
    return upsert_shipments(store, load_tables(spark, location).shipment_feed)


def query_refresh_customer_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's metrics after applying the change feed, with a `changed` flag."""
    tables = load_tables(spark, location)
    store = create_scratch_store(spark, "totals")
    return refresh_customer_performance(tables, store, tables.shipment_feed)
