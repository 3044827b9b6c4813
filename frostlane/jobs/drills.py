"""Simulate an unvalidated write by another system to show what the constraint audit detects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.labels import verdict
from frostlane.jobs.feed import VERSION_COLUMNS, apply_upserts
from frostlane.jobs.load import warehouse_setup
from frostlane.model.tables import MIGRATED_SHIPMENTS, SHIPMENTS, WAREHOUSE_TABLES
from frostlane.operators.keyed import last_per_key
from frostlane.operators.sifting import split_by_candidate_keys
from frostlane.quality.constraints import CONSTRAINT_COLUMNS, audit_constraints
from frostlane.sources.store import TableStore
from frostlane.sources.tables import load_tables, create_scratch_store, working_copy


def warehouse_constraint_audit(warehouse: TableStore, feed: DataFrame) -> DataFrame:
    """Count each constraint's violations before and after an unvalidated merge of the feed.

    The latest message for each shipment is upserted even if it violates constraints. The merge
    runs on a working copy, so the warehouse itself is not modified.
    """
    spark = warehouse.spark
    warehouse_copy = working_copy(spark, warehouse.root, *WAREHOUSE_TABLES)
    versions = feed.select(*MIGRATED_SHIPMENTS.columns, *VERSION_COLUMNS)
    with warehouse_copy.publish() as draft:
        stored = draft.read(SHIPMENTS.name).select(*MIGRATED_SHIPMENTS.columns)
        latest_versions = last_per_key(versions, [SHIPMENTS.id], VERSION_COLUMNS)
        candidates, unaffected = split_by_candidate_keys(stored, feed, [SHIPMENTS.id])
        draft.replace(
            SHIPMENTS.name,
            unaffected.unionByName(apply_upserts(candidates, latest_versions)),
        )
    audit_before, audit_after = (
        audit_constraints(load_tables(spark, store.root)).select(
            *CONSTRAINT_COLUMNS, F.col("violation_count").alias(f"{state}_violations")
        )
        for state, store in [("loaded", warehouse), ("changed", warehouse_copy)]
    )
    has_no_violations = F.expr("loaded_violations = 0 AND changed_violations = 0")
    return audit_before.join(audit_after, list(CONSTRAINT_COLUMNS)).select(
        "*", verdict(has_no_violations)
    )


def query_warehouse_constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Audit every constraint on a freshly loaded warehouse, and again after an unvalidated write."""
    source_tables = load_tables(spark, location)
    warehouse = create_scratch_store(spark, "audited")
    warehouse_setup(source_tables, warehouse)
    return warehouse_constraint_audit(warehouse, source_tables.shipment_feed)
