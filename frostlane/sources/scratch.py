"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable
from contextlib import suppress
from functools import cache
from itertools import count
from threading import Lock

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from frostlane.errors import StoreError
from frostlane.sources.files import ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_folders: list[ManagedFolder] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise StoreError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="frostlane-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


class Scratch:
    """A new scratch folder for intermediate tables.

    When used as a context manager, the folder is deleted on exit. Otherwise it is kept until the
    process exits or `cleanup_scratch` is called, because a lazy DataFrame may still read from it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = ManagedFolder(
            spark, get_checkpoint_dir(spark), f"frostlane-{label}"
        )
        self._numbers = count()
        self.uri = self._folder.uri
        _scratch_folders.append(self._folder)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _scratch_folders.remove(self._folder)
        self._folder.remove()

    def save(self, df: DataFrame, **options: str | int) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back; `options` are passed to the writer.

        This truncates the lineage and gives Spark accurate size statistics, so a downstream join
        can choose between a broadcast and a shuffle.
        """
        path = f"{self.uri}/{next(self._numbers)}"
        writer = df.write.options(**options)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_on_demand(self, df: DataFrame) -> Callable[[], DataFrame]:
        """Return a function that materializes `df` on first call; concurrent callers block."""
        lock = Lock()
        save_once = cache(lambda: self.save(df))

        def get_materialized() -> DataFrame:
            with lock:
                return save_once()

        return get_materialized

    def save_measuring(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Like `save`, but also compute the named SQL aggregates in the same pass."""
        observation = Observation()
        metric_exprs = [
            F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()
        ]
        return self.save(df.observe(observation, *metric_exprs)), observation.get

    def save_counting(
        self, df: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Like `save`, but also count the rows matching a SQL condition in the same pass."""
        saved_df, metrics = self.save_measuring(df, matches=f"count_if({condition})")
        return saved_df, metrics["matches"]


def cleanup_scratch() -> None:
    """Delete all of this process's scratch folders. Call only after all results are consumed."""
    while _scratch_folders:
        _scratch_folders.pop().remove()


@atexit.register
def _cleanup_at_exit() -> None:
    """Attempt cleanup at exit. The folders are left behind if the Spark JVM has already stopped."""
    with suppress(Py4JError, ConnectionError):
        cleanup_scratch()
