"""Invoice new deliveries and post payment notices from the bank."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.billing import is_outstanding, payment_status
from frostlane.functions.delivery import is_delivered
from frostlane.jobs.defaults import apply_defaults
from frostlane.jobs.warehouse import Warehouse
from frostlane.model.tables import INVOICES
from frostlane.operators.keyed import join_aggregate
from frostlane.plans.derivations import derive_invoices, get_earliest_payments
from frostlane.policy import REPORTING_DATE, REPORTING_INSTANT
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import TableStore
from frostlane.sources.tables import load_tables, working_copy

UNMATCHED_NOTICES = "unmatched_payment_notices"


def post_payments(
    store: TableStore, notices: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Settle open invoices that have a notice, update aging for the rest and report all statuses.

    Only PENDING and OVERDUE invoices change. Notices for a shipment with no invoice are
    stored in `unmatched_payment_notices` and retried on every later run.
    """
    with Warehouse(store).publish() as draft:
        invoices = draft.read(INVOICES.name)
        if UNMATCHED_NOTICES in draft:
            notices = notices.unionByName(draft.read(UNMATCHED_NOTICES))
        posted = _apply_payment_notices(invoices, notices, as_of)
        invoiced_shipment_ids = invoices.select("shipment_id").distinct()
        unmatched = join_aggregate(
            notices, invoiced_shipment_ids, "shipment_id", "left_anti"
        )
        draft.replace_all(
            {
                INVOICES.name: posted.select(*invoices.columns),
                UNMATCHED_NOTICES: unmatched.select(*notices.columns).distinct(),
            }
        )
    return posted.select(
        "invoice_id", "shipment_id", "previous_status", "payment_status", "paid_at"
    )


def _apply_payment_notices(
    invoices: DataFrame, notices: DataFrame, as_of: date
) -> DataFrame:
    settlements = get_earliest_payments(notices).withColumnRenamed(
        "paid_at", "settled_at"
    )
    is_open = is_outstanding()
    settled_at = F.col("settled_at")
    stored_status = F.col("payment_status")
    return join_aggregate(invoices, settlements, "shipment_id", "left").withColumns(
        {
            "previous_status": stored_status,
            "payment_status": F.when(
                is_open, payment_status(settled_at, as_of)
            ).otherwise(stored_status),
            "paid_at": F.when(is_open, settled_at).otherwise(F.col("paid_at")),
        }
    )


def incremental_invoicing(
    store: TableStore, shipments: DataFrame, load_time: datetime = REPORTING_INSTANT
) -> DataFrame:
    """Append and return an invoice for each unbilled delivery, continuing the id sequence.

    The job is idempotent and does not rewrite existing invoices.
    """
    as_of = load_time.astimezone(timezone.utc).date()
    with Scratch(store.spark, "invoicing") as scratch, Warehouse(
        store
    ).publish() as draft:
        invoices = draft.read(INVOICES.name)
        last_id = invoices.agg(F.coalesce(F.max("invoice_id"), F.lit(0))).first()[0]
        unbilled = (
            shipments.where(is_delivered())
            .select("shipment_id", "actual_delivery_at", "agreed_revenue")
            .join(invoices.select("shipment_id").distinct(), "shipment_id", "left_anti")
        )
        new_invoices = derive_invoices(
            scratch.save(unbilled), as_of=as_of, first_id=last_id + 1
        )
        appended = draft.append(
            INVOICES.name, apply_defaults(new_invoices, INVOICES, load_time)
        )
    return appended.drop("paid_at", "created_at")


def query_post_payments(spark: SparkSession, location: str) -> DataFrame:
    """Return each invoice's status before and after posting the payment notices."""
    store = working_copy(spark, location, INVOICES)
    return post_payments(store, load_tables(spark, location).payment_notices)


def query_incremental_invoicing(spark: SparkSession, location: str) -> DataFrame:
    """Return the new invoices for unbilled deliveries."""
    store = working_copy(spark, location, INVOICES)
    return incremental_invoicing(store, load_tables(spark, location).shipments)
