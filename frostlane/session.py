"""Spark session settings that the library's results and query plans depend on."""

import warnings
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Compute day and month boundaries in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has min/max statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One shipment or customer can account for a third of a table. Split skewed join partitions
    # across tasks, even if that requires an extra shuffle after the join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Parallelise reads across all cores, even for small extracts.
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed join partitions at lower thresholds than Spark's defaults.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Let a task write to a few output partitions at once to avoid sorting by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}

# Above this many shuffle partitions, Spark records only the average size of a task's blocks. This
# hides hot keys from skew join detection unless the setting below is applied at session startup.
MAX_PARTITIONS_WITH_ACCURATE_SIZES = 2000
ACCURATE_BLOCK_SKEW_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

# These take effect only at session startup.
STARTUP_SETTINGS = {
    ACCURATE_BLOCK_SKEW_SETTING: "3",
    # A single load generates several hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings to a running session. Called whenever tables or a store are opened."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    if get_shuffle_partitions(spark) > MAX_PARTITIONS_WITH_ACCURATE_SIZES:
        if (
            float(spark.sparkContext.getConf().get(ACCURATE_BLOCK_SKEW_SETTING, "0"))
            <= 0
        ):
            message = f"start Spark with {ACCURATE_BLOCK_SKEW_SETTING}=3, or hot keys will not be split"
            warnings.warn(message, stacklevel=2)
    return spark


def build_session(
    app_name: str = "frostlane", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or locally if `local_cores` is set."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first failure cancels any pending actions. The exception is raised after the running
    actions finish, so no writes are still in progress when the caller handles it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
