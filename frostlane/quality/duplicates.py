"""Duplicate detection for sensor samples and customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.labels import normalised_email, normalised_phone
from frostlane.model.tables import SAMPLE_KEY
from frostlane.operators.graph import connected_components
from frostlane.operators.keyed import min_per_duplicate_key, join_aggregate
from frostlane.sources.tables import Tables, load_tables


def find_duplicate_reading_groups(tables: Tables) -> DataFrame:
    """Return duplicated sample keys and flag those with conflicting temperatures.

    Redelivered rows share one reading ID; resent samples have several and may be `conflicting`.
    """
    groups_df = tables.temperature_readings.groupBy(*SAMPLE_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("reading_id").alias("distinct_ids"),
        F.min("reading_id").alias("first_reading_id"),
        F.min("temperature_c").alias("minimum_temperature_c"),
        F.max("temperature_c").alias("maximum_temperature_c"),
    )
    has_conflict = F.expr("(minimum_temperature_c < maximum_temperature_c) IS TRUE")
    return groups_df.where("row_count > 1").withColumn("conflicting", has_conflict)


def find_duplicate_customer_groups(tables: Tables) -> DataFrame:
    """Group customer accounts that are transitively linked by a normalised email or phone.

    Each account is linked only to the lowest customer ID with the same contact, so the number
    of edges grows linearly, not quadratically, with the accounts that share a contact.
    """
    contact_map = F.create_map(
        F.lit("email"), normalised_email(), F.lit("phone"), normalised_phone()
    )
    contacts_df = tables.customers.select(
        "customer_id", F.explode(contact_map).alias("kind", "contact")
    )
    contacts_df = contacts_df.where("contact <> ''")
    min_ids_df = min_per_duplicate_key(
        contacts_df, ["kind", "contact"], "customer_id", "lowest_id"
    )
    edges_df = join_aggregate(contacts_df, min_ids_df, ["kind", "contact"]).select(
        "customer_id", "lowest_id"
    )
    nodes_df = tables.customers.select(F.col("customer_id").alias("node"))
    components_df = connected_components(nodes_df, edges_df.toDF("a", "b"))
    return components_df.toDF("customer_id", "group_id", "group_size")


def query_duplicate_reading_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate samples, distinguishing redeliveries from conflicting resends."""
    return find_duplicate_reading_groups(load_tables(spark, location))


def query_duplicate_customer_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group customer accounts by shared email addresses and phone numbers."""
    return find_duplicate_customer_groups(load_tables(spark, location))
