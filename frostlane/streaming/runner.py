"""Run streaming jobs over file sources, publishing one store release per micro-batch."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostlane.model.spec import Table
from frostlane.model.tables import TABLES_BY_NAME
from frostlane.operators.tally import empty_dataframe
from frostlane.sources.files import Location
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import DraftRelease, Release, TableStore
from frostlane.sources.tables import (
    Tables,
    get_landing_path,
    load_tables,
    create_scratch_store,
)
from frostlane.streaming.batch import MicroBatch, Partitioning

_SOURCE_COLUMN = "_source"


@dataclass(frozen=True)
class StreamJob:
    """A job that applies micro-batches from its `sources` to stored tables, primarily `output`.

    If the output is not stored directly, `view` computes it from a release.
    """

    output: str
    sources: tuple[Table, ...]
    apply: Callable[[MicroBatch], None]
    view: Callable[[Release], DataFrame] | None = None

    def result(self, store: TableStore) -> DataFrame:
        """Return the job's output as of the store's latest release."""
        return self.view(store.current()) if self.view else store.read(self.output)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and size limits for micro-batches.

    Without an `interval`, such as "5 minutes", the stream processes all available data and stops.
    If set, `max_files` is used instead of `max_bytes`.
    """

    interval: str | None = None
    max_bytes: int = 256 * 2**30
    max_files: int | None = None


def start(
    job: StreamJob,
    landing_dir: str,
    store: TableStore,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    partitioning: Partitioning = Partitioning(),
) -> StreamingQuery:
    """Start or resume a streaming job on the files that arrive in a landing folder.

    Shipments are reloaded for every micro-batch from `warehouse_dir`, which defaults to
    `landing_dir`. Each release records its batch id, so a batch that Spark replays after a restart
    is skipped. Use a separate store for each stream; the store also holds its checkpoint.
    The initial state is published immediately, so the result can be read before any file arrives.
    """
    spark = store.spark

    def apply_batch(
        draft: DraftRelease, read_source: Callable[[str], DataFrame]
    ) -> None:
        layout = Partitioning(
            **draft.notes.setdefault("partitioning", asdict(partitioning))
        )
        warehouse_tables = load_tables(spark, warehouse_dir or landing_dir)
        with Scratch(spark, job.output) as scratch:
            batch = MicroBatch(
                Tables(spark, read_source), warehouse_tables, draft, scratch, layout
            )
            job.apply(batch)
            batch.compact()

    def apply_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with store.publish() as draft:
            last_batch_ids = draft.notes.setdefault("applied_batches", {})
            # Losing the checkpoint resets the batch ids, but also assigns a new query id.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if batch_id > last_batch_ids.get(query_id, -1):
                apply_batch(draft, partial(_select_source_rows, batch_df))
                last_batch_ids[query_id] = batch_id

    with store.publish() as initial_draft:
        if "partitioning" not in initial_draft.notes:
            apply_batch(
                initial_draft,
                lambda name: empty_dataframe(spark, TABLES_BY_NAME[name].schema),
            )

    combined_stream, *other_streams = [
        _read_source_stream(spark, landing_dir, table, pace) for table in job.sources
    ]
    for stream in other_streams:
        combined_stream = combined_stream.unionByName(stream, allowMissingColumns=True)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        combined_stream.writeStream.foreachBatch(apply_batch_idempotently)
        .option("checkpointLocation", f"{store.root}/_streams/{job.output}")
        .trigger(**trigger)
        .start()
    )


def run_backfill(job: StreamJob, spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run a job over all existing landing files in a scratch store, and return its output.

    Partitions are sized assuming the files hold about one year of data.
    """
    store = create_scratch_store(spark, job.output)
    input_bytes = sum(
        Location(spark, get_landing_path(landing_dir, table.name)).size()
        for table in job.sources
    )
    start(
        job, landing_dir, store, partitioning=Partitioning.for_volume(input_bytes)
    ).awaitTermination()
    return job.result(store)


def _read_source_stream(
    spark: SparkSession, landing_dir: str, table: Table, pace: TriggerConfig
) -> DataFrame:
    """Read a table's files as a stream, tagging each row with the table name."""
    path = get_landing_path(landing_dir, table.name)
    if Location(spark, path).is_file():
        # A file source requires a directory or a glob, so match a single file with a glob.
        path = get_landing_path(landing_dir, f"{{{table.name}}}")
    # By default Spark ignores files over a week older than the newest, even if they just arrived.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if pace.max_files:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", pace.max_bytes)
    return reader.parquet(path).withColumn(_SOURCE_COLUMN, F.lit(table.name))


def _select_source_rows(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(F.col(_SOURCE_COLUMN) == name).select(
        *TABLES_BY_NAME[name].columns
    )
