"""Reports on traffic between facilities and regions, and graph analysis of the lane network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostlane.functions.delivery import (
    delivery_totals,
    has_valid_transit_time,
    margin,
    on_time_pct,
)
from frostlane.functions.numbers import (
    money_total,
    percentage,
    rounded_ratio,
    sum_columns,
)
from frostlane.functions.times import (
    MICROS_PER_HOUR,
    hours_between,
    mean_hours,
    micros_between,
)
from frostlane.operators.asof import as_of_join
from frostlane.operators.graph import connected_components, shortest_paths
from frostlane.operators.keyed import top_n
from frostlane.plans.summaries import get_location_labels
from frostlane.sources.scratch import Scratch
from frostlane.sources.tables import Tables, load_tables

LANE_ENDPOINTS = ("origin", "destination")
LANE_KEY = ("origin_location_id", "destination_location_id")
REGION_COLUMNS = ("country", "province_state")

MICROS_PER_MINUTE = 60_000_000

# Limits the rank error of approximate percentiles to 1 / PERCENTILE_ACCURACY of a lane's trips.
PERCENTILE_ACCURACY = 1000


def top_lanes(tables: Tables, limit: int | None = 15) -> DataFrame:
    """Return the top directed lanes between known facilities by shipment count.

    Weight, revenue and margin cover all of a lane's shipments, including undelivered ones.
    """
    lanes = _lane_totals(tables)
    for endpoint in LANE_ENDPOINTS:
        lanes = lanes.join(
            get_location_labels(tables, endpoint), f"{endpoint}_location_id"
        )
    mean_weight = rounded_ratio(
        F.col("total_weight_kg"), F.col("shipment_count"), precision=10
    )
    return top_n(
        lanes, limit, F.desc("shipment_count"), F.desc("total_revenue"), *LANE_KEY
    ).select(
        *LANE_KEY,
        *LANE_ENDPOINTS,
        "shipment_count",
        mean_weight.alias("average_weight_kg"),
        "total_revenue",
        "estimated_margin",
        on_time_pct(),
    )


def regional_lane_flows(tables: Tables) -> DataFrame:
    """Aggregate freight by region pair, with return volume to show where trucks return empty."""
    lanes = _lane_totals(tables)
    for endpoint in LANE_ENDPOINTS:
        regions = tables.locations.select(
            *[
                F.col(name).alias(f"{endpoint}_{name}")
                for name in ("location_id", *REGION_COLUMNS)
            ]
        )
        lanes = lanes.join(regions, f"{endpoint}_location_id")
    region_keys = [
        f"{endpoint}_{name}" for endpoint in LANE_ENDPOINTS for name in REGION_COLUMNS
    ]
    flows = lanes.groupBy(*region_keys).agg(
        *sum_columns("shipment_count", "delivered_count", "on_time_count"),
        money_total("total_revenue").alias("total_revenue"),
    )
    origin = F.array(*region_keys[:2])
    destination = F.array(*region_keys[2:])
    pair_window = Window.partitionBy(
        F.least(origin, destination), F.greatest(origin, destination)
    )
    outbound_count = F.when(origin != destination, F.col("shipment_count")).otherwise(0)
    return flows.select(
        *region_keys,
        "shipment_count",
        (F.sum("shipment_count").over(pair_window) - outbound_count).alias(
            "return_count"
        ),
        "total_revenue",
        on_time_pct(),
    )


def approx_transit_percentiles(tables: Tables) -> DataFrame:
    """Estimate p50, p90 and p99 transit hours per lane using mergeable quantile sketches."""
    transit_hours = hours_between("actual_pickup_at", "actual_delivery_at")
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = F.percentile_approx(
        transit_hours, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        tables.shipments.where(has_valid_transit_time())
        .dropna(subset=list(LANE_KEY))
        .groupBy(*LANE_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def backhaul_opportunities(tables: Tables, max_wait_hours: int = 24) -> DataFrame:
    """Compute the share of deliveries with a backhaul opportunity at each facility.

    A delivery has a backhaul if a load bound for another facility is scheduled for pickup there
    within `max_wait_hours`; several deliveries can match the same pickup. An as-of join on negated
    timestamps finds only the next pickup, avoiding a many-to-many join at busy hubs.
    """
    arrivals = tables.shipments.selectExpr(
        "destination_location_id AS location_id",
        "-unix_micros(actual_delivery_at) AS backwards",
        "shipment_id",
    ).dropna()
    departures = tables.shipments.where(
        F.col(LANE_KEY[0]) != F.col(LANE_KEY[1])
    ).selectExpr(
        "origin_location_id AS location_id",
        "-unix_micros(scheduled_pickup_at) AS backwards",
        "shipment_id",
        "backwards AS departure",
    )
    matched = as_of_join(
        arrivals,
        departures.dropna(),
        "location_id",
        ["backwards", "shipment_id"],
        "departure",
    )
    wait_micros = F.col("backwards") - F.col("departure")
    backhaul_wait = F.when(wait_micros <= max_wait_hours * MICROS_PER_HOUR, wait_micros)
    return matched.groupBy("location_id").agg(
        F.count("*").alias("deliveries"),
        F.count(backhaul_wait).alias("with_backhaul"),
        percentage(F.count(backhaul_wait), F.count("*")).alias("backhaul_pct"),
        mean_hours(backhaul_wait).alias("average_wait_hours"),
    )


def lane_networks(tables: Tables) -> DataFrame:
    """Find the lane graph's connected components, each labelled with its lowest location ID."""
    edges = _filter_known_lanes(
        tables, tables.shipments.select(*LANE_KEY).distinct()
    ).select(*LANE_KEY)
    nodes = tables.locations.select(F.col("location_id").alias("node"))
    components = connected_components(nodes, edges.toDF("a", "b"))
    return components.toDF("location_id", "network_id", "network_size")


def fastest_relay_routes(tables: Tables) -> DataFrame:
    """Find the shortest path by transit time from the busiest origin to each reachable facility.

    A lane's edge weight is its mean trip duration, rounded up to whole minutes.
    """
    duration = micros_between("actual_pickup_at", "actual_delivery_at").cast(
        "decimal(19,0)"
    )
    totals = (
        tables.shipments.where(
            has_valid_transit_time() & (F.col(LANE_KEY[0]) != F.col(LANE_KEY[1]))
        )
        .groupBy(*LANE_KEY)
        .agg(F.count("*").alias("trips"), F.sum(duration).alias("micros"))
    )
    divisor = F.col("trips").cast("decimal(19,0)") * MICROS_PER_MINUTE
    mean_minutes = F.call_function("div", F.col("micros") + divisor - 1, divisor)
    lanes = _filter_known_lanes(tables, totals).select(*LANE_KEY, mean_minutes, "trips")
    lanes = Scratch(tables.spark, "lanes").save(
        lanes.toDF("tail", "head", "weight", "trips")
    )
    departures = lanes.groupBy(F.col("tail").alias("source")).agg(
        F.sum("trips").alias("trips")
    )
    hub = top_n(departures, 1, F.desc("trips"), "source")
    routes = shortest_paths(hub, lanes)
    return routes.toDF("hub_location_id", "location_id", "total_minutes", "legs")


def _lane_totals(tables: Tables) -> DataFrame:
    return tables.shipments.groupBy(*LANE_KEY).agg(
        *delivery_totals(),
        F.sum("weight_kg").alias("total_weight_kg"),
        money_total("agreed_revenue").alias("total_revenue"),
        money_total(margin()).alias("estimated_margin"),
    )


def _filter_known_lanes(tables: Tables, lanes: DataFrame) -> DataFrame:
    for join_key in LANE_KEY:
        location_ids = tables.locations.select(F.col("location_id").alias(join_key))
        lanes = lanes.join(location_ids, join_key, "left_semi")
    return lanes


def query_top_lanes(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 15 lanes by shipment count."""
    return top_lanes(load_tables(spark, location))


def query_regional_lane_flows(spark: SparkSession, location: str) -> DataFrame:
    """Return outbound and return freight volumes by region pair."""
    return regional_lane_flows(load_tables(spark, location))


def query_approx_transit_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate p50, p90 and p99 transit hours per lane."""
    return approx_transit_percentiles(load_tables(spark, location))


def query_lane_networks(spark: SparkSession, location: str) -> DataFrame:
    """Return each facility's connected component in the lane graph."""
    return lane_networks(load_tables(spark, location))


def query_fastest_relay_routes(spark: SparkSession, location: str) -> DataFrame:
    """Return the fastest route from the busiest origin to each reachable facility."""
    return fastest_relay_routes(load_tables(spark, location))


def query_backhaul_opportunities(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of deliveries with a backhaul opportunity at each facility."""
    return backhaul_opportunities(load_tables(spark, location))
