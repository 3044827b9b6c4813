"""Per-kilometre lane rates, benchmarked against lanes with nearby origins and destinations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.functions.delivery import is_delivered, margin
from frostlane.functions.geo import distance_km
from frostlane.functions.numbers import sum_columns
from frostlane.operators.nearby import find_nearby_points
from frostlane.plans.summaries import get_facility_points
from frostlane.sources.tables import Tables, load_tables

PEER_RADIUS_KM = 50

_LANE_ENDPOINTS = ("origin", "destination")
_TOTAL_COLUMNS = ("lanes", "revenue", "load_km")


def lane_rate_benchmark(tables: Tables, radius_km: int = PEER_RADIUS_KM) -> DataFrame:
    """Compute revenue and margin per kilometre, and the peer rate, for each lane with deliveries.

    A lane is a directed pair of known facilities. Its distance is null unless both have valid
    coordinates, and without a positive distance it has null rates and no peers. Peers are other
    lanes whose origin and destination are each within `radius_km` of this lane's.
    """
    points = get_facility_points(tables)
    lanes = (
        tables.shipments.where(is_delivered())
        .groupBy("origin_location_id", "destination_location_id")
        .agg(
            F.count("*").alias("load_count"),
            F.sum("agreed_revenue").alias("revenue"),
            F.sum(margin()).alias("margin"),
        )
    )
    for endpoint in _LANE_ENDPOINTS:
        lanes = lanes.join(
            points.toDF(f"{endpoint}_location_id", endpoint), f"{endpoint}_location_id"
        )
    # Sum kilometres as decimals so that subtracting a lane's own contribution loses no precision.
    lanes = lanes.withColumn(
        "distance_km", distance_km(*map(F.col, _LANE_ENDPOINTS))
    ).withColumns(
        {
            "lanes": F.lit(1),
            "load_km": F.expr("cast(load_count * distance_km AS decimal(28,13))"),
        }
    )
    neighbours = find_nearby_points(
        points.select("point").dropna().distinct(), radius_km
    )
    nearby_totals = _aggregate_nearby_lanes(lanes.where("distance_km > 0"), neighbours)
    peer_totals = {
        name: F.when(F.col("distance_km") > 0, F.col("nearby")[name] - F.col(name))
        for name in _TOTAL_COLUMNS
    }
    total_km = F.col("load_count") * F.col("distance_km")
    peer_rate = F.try_divide(
        peer_totals["revenue"], peer_totals["load_km"].cast("double")
    )
    return lanes.join(nearby_totals, list(_LANE_ENDPOINTS), "left").select(
        "origin_location_id",
        "destination_location_id",
        "distance_km",
        "load_count",
        F.try_divide("revenue", total_km).alias("revenue_per_km"),
        F.try_divide("margin", total_km).alias("margin_per_km"),
        F.coalesce(peer_totals["lanes"], F.lit(0)).alias("peer_lanes"),
        peer_rate.alias("peer_revenue_per_km"),
    )


def _aggregate_nearby_lanes(lanes: DataFrame, neighbours: DataFrame) -> DataFrame:
    """For each origin-destination pair, sum the totals of all lanes that start and end nearby.

    Joins to `neighbours` and re-aggregates one endpoint at a time to avoid a self-join of lanes.
    """
    totals = lanes.groupBy(*_LANE_ENDPOINTS).agg(*sum_columns(*_TOTAL_COLUMNS))
    for endpoint in _LANE_ENDPOINTS:
        expanded = totals.join(
            neighbours.toDF(endpoint, "neighbour"), endpoint
        ).withColumn(endpoint, F.col("neighbour"))
        totals = expanded.groupBy(*_LANE_ENDPOINTS).agg(*sum_columns(*_TOTAL_COLUMNS))
    return totals.select(*_LANE_ENDPOINTS, F.struct(*_TOTAL_COLUMNS).alias("nearby"))


def query_lane_rate_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """Return each lane's revenue and margin per kilometre, with the rate of nearby peer lanes."""
    return lane_rate_benchmark(load_tables(spark, location))
