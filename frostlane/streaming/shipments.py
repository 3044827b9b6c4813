"""Streaming jobs that maintain each shipment's status and latest version, and monthly revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.jobs.feed import (
    REJECTED_MESSAGES,
    get_newer_versions,
    find_invalid_messages,
    with_lineage,
)
from frostlane.model.tables import SHIPMENT_FEED, STATUS_HISTORY
from frostlane.operators.tally import adjust_totals
from frostlane.plans.revenue import monthly_totals
from frostlane.plans.summaries import EVENT_ORDER
from frostlane.streaming.batch import ChangeLog, MicroBatch
from frostlane.streaming.runner import StreamJob, run_backfill

LATEST_EVENTS = ChangeLog("current_status", ("shipment_id",))
MERGED_SHIPMENTS = ChangeLog("shipment_versions", ("shipment_id",))


def track_current_status(batch: MicroBatch) -> None:
    """Upsert each shipment's latest event and whether it was ever cancelled.

    The stored row is ranked together with the incoming events, so a late-arriving event cannot
    overwrite a newer one and duplicates have no effect.
    """
    events = batch.arrived.shipment_status_history.selectExpr(
        "shipment_id",
        "status_id",
        "status AS current_status",
        "status_time",
        "notes",
        "status = 'CANCELLED' AS ever_cancelled",
    )
    existing = batch.current_rows(
        LATEST_EVENTS, events.select("shipment_id"), like=events
    )
    batch.record(
        LATEST_EVENTS, _get_latest_events(existing.unionByName(events)), existing
    )


def _get_latest_events(events: DataFrame) -> DataFrame:
    event = F.struct("status_id", "current_status", "status_time", "notes")
    return (
        events.groupBy("shipment_id")
        .agg(
            F.max_by(event, F.struct(*EVENT_ORDER)).alias("latest"),
            F.bool_or("ever_cancelled").alias("ever_cancelled"),
        )
        .select("shipment_id", "latest.*", "ever_cancelled")
    )


def track_monthly_revenue(batch: MicroBatch) -> None:
    """Merge feed messages into a copy of the shipments and update monthly totals incrementally.

    State is initialized from the warehouse. After that, each superseded version is subtracted
    from its month and the new version is added to its own, without re-aggregating other shipments.
    """
    feed = batch.arrived.shipment_feed
    draft = batch.draft
    if MERGED_SHIPMENTS.name not in draft:
        batch.record(MERGED_SHIPMENTS, with_lineage(batch.warehouse.shipments))
        draft.replace("monthly_revenue", monthly_totals(batch.warehouse.shipments))
    totals, schema_template = draft.read("monthly_revenue"), draft.read(
        MERGED_SHIPMENTS.name, []
    )
    existing = batch.current_rows(
        MERGED_SHIPMENTS, feed.select("shipment_id"), like=schema_template
    )
    changes = batch.scratch.save(
        get_newer_versions(
            feed, existing, "actual_delivery_at", "agreed_revenue", "estimated_cost"
        )
    )
    totals = adjust_totals(
        totals,
        "delivery_month",
        added=monthly_totals(changes),
        removed=monthly_totals(changes.select("replaced.*")),
    )
    quarantine = batch.by_period(REJECTED_MESSAGES, "created_at")
    draft.write_all(
        lambda: batch.record(MERGED_SHIPMENTS, changes.drop("replaced")),
        lambda: draft.replace(
            "monthly_revenue", totals.where("delivered_shipments > 0")
        ),
        lambda: quarantine.append_missing(find_invalid_messages(feed), "message_id"),
    )


CURRENT_STATUS = StreamJob(
    "current_status", (STATUS_HISTORY,), track_current_status, LATEST_EVENTS.read
)
MONTHLY_REVENUE = StreamJob("monthly_revenue", (SHIPMENT_FEED,), track_monthly_revenue)


def query_stream_current_status(spark: SparkSession, location: str) -> DataFrame:
    """Return the current status of every shipment ID in the event stream."""
    return run_backfill(CURRENT_STATUS, spark, location)


def query_stream_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue and margin after applying the change feed."""
    return run_backfill(MONTHLY_REVENUE, spark, location)
