"""Registration of the three reporting views under stable names for SQL and dashboard users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.numbers import money_total
from frostlane.operators.tally import union_all
from frostlane.plans.delivery import customer_delivery_performance
from frostlane.plans.receivables import invoice_aging
from frostlane.plans.status import shipment_current_status
from frostlane.policy import REPORTING_DATE
from frostlane.sources.store import Release
from frostlane.sources.tables import Tables, load_tables

# Source tables for each view.
VIEW_SOURCE_TABLES = {
    "vw_shipment_current_status": ("shipments", "shipment_status_history"),
    "vw_customer_delivery_performance": ("customers", "shipments"),
    "vw_invoice_aging": ("invoices",),
}

# Column summed for each view's control total, or None if the view has no amount column.
_VIEW_AMOUNT_COLUMNS = {
    "vw_shipment_current_status": None,
    "vw_customer_delivery_performance": "delivered_revenue",
    "vw_invoice_aging": "amount",
}


def build_reporting_views(
    tables: Tables, as_of: date = REPORTING_DATE
) -> dict[str, DataFrame]:
    """Return the reporting view DataFrames, keyed by view name."""
    return {
        "vw_shipment_current_status": shipment_current_status(tables),
        "vw_customer_delivery_performance": customer_delivery_performance(tables),
        "vw_invoice_aging": invoice_aging(tables, as_of),
    }


def register_views(tables: Tables, as_of: date = REPORTING_DATE) -> None:
    """Create or replace the reporting views as temporary views in this session."""
    for name, view_df in build_reporting_views(tables, as_of).items():
        view_df.createOrReplaceTempView(name)


def register_catalog_views(release: Release, database: str) -> None:
    """Create or replace catalog views in `database` over the release's materialised view data."""
    release.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for name in VIEW_SOURCE_TABLES:
        [path] = release.folders(name)
        release.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{name} "
            f"AS SELECT * FROM parquet.{quote_identifier(path)}"
        )


def publish_reporting_views(tables: Tables, as_of: date = REPORTING_DATE) -> DataFrame:
    """Register the views, then query each by name for its row count and control total."""
    register_views(tables, as_of)
    return union_all(
        tables.spark.table(name).agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            money_total(amount_col or F.lit(None)).alias("total_amount"),
        )
        for name, amount_col in _VIEW_AMOUNT_COLUMNS.items()
    )


def quote_identifier(identifier: str) -> str:
    """Quote a string as a single Spark SQL identifier, escaping embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def query_publish_reporting_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the three reporting views and return their row counts and control totals."""
    return publish_reporting_views(load_tables(spark, location))
