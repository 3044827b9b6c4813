"""Customer segmentation by volume, order value and on-time delivery rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostlane.plans.delivery import customer_totals
from frostlane.session import run_concurrently
from frostlane.sources.scratch import Scratch
from frostlane.sources.tables import Tables, load_tables


def customer_segments(
    tables: Tables, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster known customers with at least one delivery using k-means.

    The features are mean revenue, on-time rate and log delivery count, each standardised. The log
    transform stops a single very large account from dominating that feature. K-means can converge
    to a poor local optimum, so it is fitted with `num_runs` seeds and the lowest-cost fit is used.
    """
    profiles_df = (
        customer_totals(tables.shipments)
        .where("delivered_count > 0")
        .join(tables.customers, "customer_id", "left_semi")
        .selectExpr(
            "customer_id",
            "delivered_count",
            "double(delivered_revenue / delivered_count) AS average_revenue",
            "on_time_count / delivered_count AS on_time_share",
        )
    )
    profiles_df = Scratch(tables.spark, "segments").save(profiles_df)
    features = [
        F.col("average_revenue"),
        F.col("on_time_share"),
        F.log("delivered_count"),
    ]
    num_customers, *feature_stats = profiles_df.agg(
        F.count("*"), *[F.struct(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    if not num_customers:
        return profiles_df.withColumn("segment", F.lit(0))
    scaled = F.array(
        *[_standardise(col, *stats) for col, stats in zip(features, feature_stats)]
    )
    features_df = profiles_df.withColumn("features", array_to_vector(scaled))
    k_means = partial(
        KMeans, k=num_segments, maxIter=100, tol=0.01, predictionCol="segment"
    )
    jobs = [partial(k_means(seed=seed).fit, features_df) for seed in range(num_runs)]
    best = min(
        run_concurrently(tables.spark, jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best.transform(features_df).drop("features")


def _standardise(feature: Column, mean: float, stddev: float) -> Column:
    """Return the z-score, or zero if the feature is constant up to floating-point error."""
    return (
        (feature - mean) / stddev if stddev > 1e-12 * max(abs(mean), 1) else F.lit(0.0)
    )


def query_customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customers into five segments by volume, order value and on-time rate."""
    return customer_segments(load_tables(spark, location))
