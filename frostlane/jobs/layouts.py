"""Sorted Parquet projections of tables that act as covering indexes.

Each layout is range-partitioned on its sort key, so lookups can skip files using min/max
statistics. Jobs that modify a table refresh its layouts in the same release. Spark does not
select a layout automatically: pass one to a report in place of the base table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.billing import is_outstanding
from frostlane.functions.delivery import is_delivered
from frostlane.functions.numbers import sum_columns
from frostlane.model.spec import Table
from frostlane.model.tables import INVOICES, SHIPMENTS, STATUS_HISTORY
from frostlane.operators.tally import union_all
from frostlane.plans.delivery import customer_deliveries, oldest_open_shipments
from frostlane.plans.receivables import oldest_outstanding_invoices
from frostlane.plans.summaries import get_latest_events
from frostlane.sources.store import DraftRelease, Release, TableStore
from frostlane.sources.tables import Tables, load_tables, create_scratch_store


@dataclass(frozen=True)
class Layout:
    """A projection of `table`, filtered by `keeps` and sorted by `keys`, for the `serves` query.

    `carries` lists the included non-key columns. It also covers the columns used by the `keeps`
    predicate, so the query runs against the layout unchanged.
    """

    name: str
    table: Table
    keys: tuple[str, ...]
    carries: tuple[str, ...]
    serves: Callable[[Tables], DataFrame]
    keeps: Callable[[], Column] | None = None
    descending: tuple[str, ...] = ()

    def in_place_of_table(self, tables: Tables, release: Release) -> Tables:
        """Return `tables` with the base table replaced by this layout, read from `release`."""
        return tables.replacing(**{self.table.name: release.read(self.name)})


LAYOUTS = (
    Layout(
        "idx_status_latest",
        STATUS_HISTORY,
        keys=("shipment_id", "status_time", "status_id"),
        descending=("status_time", "status_id"),
        carries=("status", "notes"),
        serves=lambda tables: get_latest_events(tables, "status", "notes"),
    ),
    Layout(
        "idx_shipments_open_schedule",
        SHIPMENTS,
        keeps=lambda: ~is_delivered(),
        keys=("scheduled_delivery_at", "shipment_id"),
        carries=("reference_number", "customer_id", "actual_delivery_at"),
        serves=partial(oldest_open_shipments, limit=None),
    ),
    Layout(
        "idx_invoices_outstanding_due",
        INVOICES,
        keeps=is_outstanding,
        keys=("due_date", "shipment_id"),
        carries=("amount", "payment_status"),
        serves=partial(oldest_outstanding_invoices, limit=None),
    ),
    Layout(
        "idx_shipments_customer_delivery",
        SHIPMENTS,
        keeps=is_delivered,
        keys=("customer_id", "actual_delivery_at"),
        carries=("agreed_revenue", "estimated_cost"),
        serves=customer_deliveries,
    ),
)


def write_layout(draft: DraftRelease, layout: Layout, tables: Tables) -> DataFrame:
    """Overwrite a layout and return the written data."""
    return draft.replace(
        layout.name, build_layout_rows(layout, tables[layout.table.name])
    )


def build_layout_rows(layout: Layout, df: DataFrame) -> DataFrame:
    """Filter, project, range-partition and sort base table rows for a layout, with nulls last."""
    if layout.keeps:
        df = df.where(layout.keeps())
    sort_order = [
        F.desc_nulls_last(key) if key in layout.descending else F.asc_nulls_last(key)
        for key in layout.keys
    ]
    # Break ties on the input partition id so that skewed keys are spread across multiple files.
    layout_df = df.select(
        *layout.keys, *layout.carries, F.spark_partition_id().alias("_origin")
    )
    layout_df = layout_df.repartitionByRange(*sort_order, "_origin").drop("_origin")
    return layout_df.sortWithinPartitions(*sort_order)


def write_lookup_layouts(tables: Tables, store: TableStore) -> DataFrame:
    """Overwrite all layouts and return the row counts of each layout and its lookup query."""
    with store.publish() as draft:
        draft.write_all(
            *[partial(write_layout, draft, layout, tables) for layout in LAYOUTS]
        )
    count_dfs = []
    for layout in LAYOUTS:
        name = F.lit(layout.name).alias("layout_name")
        count = F.count("*")
        lookup_df = layout.serves(layout.in_place_of_table(tables, draft))
        count_dfs += [
            draft.read(layout.name).agg(
                name, count.alias("row_count"), F.expr("0L AS lookup_rows")
            ),
            lookup_df.agg(name, F.expr("0L AS row_count"), count.alias("lookup_rows")),
        ]
    return (
        union_all(count_dfs)
        .groupBy("layout_name")
        .agg(*sum_columns("row_count", "lookup_rows"))
    )


def query_write_lookup_layouts(spark: SparkSession, location: str) -> DataFrame:
    """Write the four lookup layouts to a scratch store and return layout and lookup row counts."""
    return write_lookup_layouts(
        load_tables(spark, location), create_scratch_store(spark, "layouts")
    )
