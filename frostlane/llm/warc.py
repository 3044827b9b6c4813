"""Write pages as sorted, sharded WARC archives and read them back.

File names and contents are deterministic regardless of input partitioning: range bounds come from
row hashes, and no header depends on the clock. Records are planned from digests alone, and payloads
are shuffled once, directly to their shard. A task writes each file under a temporary name and then
renames it to include its checksum, so a file can only be overwritten with identical content. The
archive is committed by renaming its manifest into place, and readers open only the files it lists.

Null html becomes an empty payload, and a null or empty URL is written as `about:blank`. Null ids
sort last. Among identical payloads, the first in sort order is a response record and the rest are
revisit records, including duplicate rows. An empty table produces a manifest with no files.
"""

import gzip
import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostlane.errors import StoreError
from frostlane.llm.batches import BATCH_BYTES, deduplicate_within_partitions
from frostlane.llm.corpus import read_table, releasing_shuffles, sanitised_text, uniform
from frostlane.llm.warc_records import Capture, build_record, parse_records
from frostlane.operators.keyed import join_aggregate
from frostlane.session import get_shuffle_partitions
from frostlane.sources.files import Location, ManagedFolder
from frostlane.sources.scratch import Scratch

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, bytes long, sha256 string, records long, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
    " url string, record_id string, refers_to_record string, file string"
)

# These cap the sample used to compute range bounds. Larger archives get larger shards instead.
MAX_SHARDS = 16_384
SAMPLES_PER_SHARD = 32

_ESTIMATED_HEADER_BYTES = 512
_COPIES_PER_RUN = 50_000


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and compression settings for an archive.

    Each task writes about `shard_bytes` of records into files of at most `file_bytes` after
    compression. A record larger than `file_bytes` is written to its own file. `date` is used as
    the capture time of every record, because pages have no timestamp.
    """

    shard_bytes: int = 32 << 20
    file_bytes: int = 1_000_000_000
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    df: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write `df(page_id, url, html)` to a WARC archive in `folder` and return the manifest.

    Executors access the folder through `pyarrow.fs`. Raises StoreError if it already contains a
    committed archive. A failed write is safe to retry.
    """
    spark = df.sparkSession
    target = Location(spark, folder)
    if (target / MANIFEST).exists():
        raise StoreError(f"{target.uri} already holds an archive")
    captures_df, uri = _build_captures(df), target.uri
    arrow_schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_files(
                uri, shard, _compressed(shard_rows, layout), layout.file_bytes
            )
            yield pa.RecordBatch.from_pylist(list(entries), arrow_schema)

    with Scratch(spark, "warc-index") as scratch, releasing_shuffles(spark):
        index_df = scratch.save(captures_df.drop("payload"))
        plan_df, metrics = scratch.save_measuring(
            _plan_records(index_df), weight="sum(weight)"
        )
        bounds = _compute_range_bounds(
            plan_df, metrics["weight"] or 0, layout.shard_bytes
        )
        # Each payload sorts directly before its page's first record, which avoids a join.
        sorted_df = (
            deduplicate_within_partitions(
                captures_df.select(_position(F.lit(0)), "payload"), "position"
            )
            .unionByName(plan_df.drop("weight"), allowMissingColumns=True)
            .withColumn("shard", _find_shard_index(F.col("position"), bounds))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("position", F.isnull("payload"))
        )
        pending_manifest = ManagedFolder(spark, uri, "pending-manifest")
        sorted_df.mapInArrow(write_shards, MANIFEST_SCHEMA).write.json(
            pending_manifest.uri
        )
    pending_manifest.rename(target / MANIFEST)
    return read_manifest(spark, uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's name, size, SHA-256, record count and id range for a committed archive."""
    manifest = Location(spark, folder) / MANIFEST
    if not manifest.exists():
        raise StoreError(f"{folder} holds no finished archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest.uri)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all records in an archive, including `payload` (null for revisits) if `payloads` is set.

    Files are streamed. The job fails if a record does not match its digests or a file's checksum
    does not match the manifest.
    """
    uri = Location(spark, folder).uri
    schema = StructType.fromDDL(
        RECORD_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_file(uri, entry):
                buffer.append(record)
                buffer_bytes += record["payload_bytes"] + _ESTIMATED_HEADER_BYTES
                if buffer_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    manifest_df = read_manifest(spark, uri).repartition(
        get_shuffle_partitions(spark), "file"
    )
    return manifest_df.mapInArrow(read_files, schema)


def _build_captures(pages_df: DataFrame) -> DataFrame:
    """Return `page` (a `Capture` struct whose key sorts by id), `payload` and payload `digest`."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_id = F.col("page_id").cast("long")
    url = sanitised_text("url")
    digest = F.sha2(payload, 256)
    sort_prefix = F.coalesce(
        _to_sortable_hex(page_id.bitwiseXOR(-(1 << 63))), F.lit("null")
    )
    key = F.concat(sort_prefix, F.sha2(F.concat(digest, url), 256).substr(1, 32))
    fields = key, page_id, url, F.length(payload).cast("long"), F.unhex(F.sha1(payload))
    page = F.struct(
        *[field.alias(name) for field, name in zip(fields, Capture._fields)]
    )
    return pages_df.select(page, payload, F.unhex(digest)).toDF(
        "page", "payload", "digest"
    )


def _to_sortable_hex(unsigned: Column) -> Column:
    return F.lpad(F.hex(unsigned), 16, "0")


def _position(copy_idx: Column) -> Column:
    return F.concat("page.key", _to_sortable_hex(copy_idx)).alias("position")


def _plan_records(index_df: DataFrame) -> DataFrame:
    """Return each record's `position`, `page`, `copy` index, `weight` and `original` if a revisit.

    Duplicate rows are counted and then numbered in repartitioned chunks to avoid skew.
    """
    page_counts_df = index_df.groupBy("page", "digest").count()
    originals_df = index_df.groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("holders")
    )
    step = _COPIES_PER_RUN
    return (
        join_aggregate(
            page_counts_df, originals_df.where("holders > 1"), "digest", "left"
        )
        .selectExpr(
            "page",
            "original",
            "count",
            f"explode(sequence(0, count - 1, {step})) AS first",
        )
        .repartition("page.key", "first")
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(first, least(first + {step}, count) - 1))"),
        )
        .select(
            _position(F.col("copy")),
            "page",
            "copy",
            F.expr(
                "if(copy > 0 OR page.key <> original.key, original, NULL) AS original"
            ),
            F.expr(f"{_ESTIMATED_HEADER_BYTES} + if(copy = 0, page.size, 0) AS weight"),
        )
    )


def _compute_range_bounds(
    plan_df: DataFrame, total_weight: int, shard_bytes: int
) -> list[str]:
    """Compute deterministic shard bounds. Spark's range partitioner would resample on each run."""
    num_shards = min(-(-total_weight // shard_bytes), MAX_SHARDS)
    if num_shards <= 1:
        return []
    is_sampled = uniform("position") < F.col("weight") * (
        num_shards * SAMPLES_PER_SHARD / total_weight
    )
    sample = sorted(
        row.position for row in plan_df.where(is_sampled).select("position").collect()
    )
    return sorted(
        {sample[len(sample) * i // num_shards] for i in range(1, num_shards) if sample}
    )


def _find_shard_index(position: Column, bounds: list[str]) -> Column:
    """Count the sorted bounds that are less than or equal to `position`, using binary search."""
    bounds_array = F.split(F.lit(",".join(bounds)), ",")
    strides = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(bounds_array, index + stride) <= position
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides).cast("array<int>"), F.lit(0), advance)


def _compressed(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each record's page id and gzip member from sorted payload and plan rows."""
    payload = b""
    for row in rows:
        if row["payload"] is not None:
            payload = row["payload"]
            continue
        page = Capture(**row["page"])
        original = row["original"] and Capture(**row["original"])
        record = build_record(page, row["copy"], payload, original, layout.date)
        yield page.page_id, zlib.compress(record, layout.compression_level, wbits=31)


def _write_files(
    uri: str, shard: int, members: Iterator[tuple[int | None, bytes]], file_bytes: int
) -> Iterator[dict]:
    """Write a shard's gzip members, rolling files at `file_bytes`, and yield manifest entries."""
    filesystem, folder = _open_folder(uri)
    filesystem.create_dir(folder)
    file_counter = count()
    page_id, member = next(members, (None, b""))
    while member:
        stem = f"part-{shard:05d}-{next(file_counter):05d}"
        temp_path = f"{folder}/.{stem}.{os.urandom(8).hex()}.open"
        entry = {"bytes": 0, "records": 0, "first_page_id": page_id}
        checksum = hashlib.sha256()
        with filesystem.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            while member and (
                not entry["records"] or entry["bytes"] + len(member) <= file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                entry["bytes"] += len(member)
                entry["records"] += 1
                entry["last_page_id"] = page_id
                page_id, member = next(members, (None, b""))
        file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        filesystem.move(temp_path, f"{folder}/{file_name}")
        yield {**entry, "file": file_name, "sha256": checksum.hexdigest()}


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    filesystem, folder = _open_folder(uri)
    with filesystem.open_input_stream(f"{folder}/{entry['file']}", None) as stream:
        reader = _HashingReader(stream)
        for record in parse_records(gzip.GzipFile(fileobj=reader, mode="rb")):
            yield {**record, "file": entry["file"]}
    if reader.checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} does not match the manifest")


class _HashingReader:
    """A stream wrapper that computes the SHA-256 of all bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.checksum.update(content)
        return content


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and path. Hadoop omits the percent-encoding pyarrow expects."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def query_warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in a scratch folder and read the records back without payloads."""
    folder = Scratch(spark, "warc").uri
    write_warc(read_table(spark, sf_dir, "pages"), folder)
    return read_warc(spark, folder, payloads=False)
