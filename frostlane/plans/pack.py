"""The standard set of 12 business reports."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from frostlane.plans import (
    delivery,
    excursions,
    fleet,
    lanes,
    receivables,
    revenue,
    shipments,
    status,
)
from frostlane.plans.summaries import summarize_temperatures
from frostlane.sources.scratch import Scratch
from frostlane.sources.tables import Tables

Report = Callable[[], DataFrame]


def build_business_reports(
    tables: Tables, as_of: date, scratch: Scratch
) -> dict[str, Report]:
    """Return report callables by name, in display order, bound to `tables` and `as_of`.

    Two reports share the per-shipment temperature summaries. These require the only scan of the
    largest table, so they are computed once, on first use, and materialized in `scratch`.
    """
    get_summaries = scratch.save_on_demand(summarize_temperatures(tables))
    return {
        "executive_summary": lambda: delivery.executive_summary(tables),
        "customer_performance": lambda: delivery.customer_performance(tables),
        "top_lanes": lambda: lanes.top_lanes(tables),
        "active_exceptions": lambda: status.active_exceptions(tables, as_of),
        "monthly_revenue_growth": lambda: revenue.monthly_revenue_growth(tables),
        "rolling_trend": lambda: revenue.rolling_trend(tables),
        "top_customers_by_month": lambda: revenue.top_customers_by_month(tables),
        "driver_performance": lambda: fleet.driver_performance(tables),
        "temperature_excursions": lambda: excursions.rank_by_excursion(
            tables, get_summaries()
        ),
        "receivables_aging": lambda: receivables.receivables_aging(tables, as_of),
        "above_average_customers": lambda: revenue.above_average_customers(tables),
        "exception_severity": lambda: shipments.rank_by_severity(
            tables, get_summaries()
        ),
    }
