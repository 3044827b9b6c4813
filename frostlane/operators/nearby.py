"""Spatial self-join of points within a given radius."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostlane.functions.geo import distance_km, to_cartesian_km


def find_nearby_points(points_df: DataFrame, radius_km: float) -> DataFrame:
    """Pair each `point` with every `neighbour` within the radius, including itself.

    Points must be distinct. They are bucketed into a 3D grid of cells slightly wider than the
    radius, and each is compared only with points in its own cell and the 26 adjacent ones. Unlike
    a latitude/longitude grid, this needs no special handling at the antimeridian or the poles.
    """
    cell_coords = [
        F.floor(coord / (radius_km + 1)) for coord in to_cartesian_km(F.col("point"))
    ]
    offsets = F.lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    bucketed_df = points_df.select("point", F.array(*cell_coords).alias("cube"))
    nearby_cells = F.transform(
        offsets, lambda offset: F.zip_with("cube", offset, lambda x, dx: x + dx)
    )
    candidates_df = bucketed_df.select(
        F.col("point").alias("neighbour"), F.explode(nearby_cells).alias("cube")
    )
    within_radius = distance_km(F.col("point"), F.col("neighbour")) <= radius_km
    return (
        bucketed_df.join(candidates_df, "cube")
        .where(within_radius)
        .select("point", "neighbour")
    )
