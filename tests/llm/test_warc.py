"""Tests that WARC archives round-trip, are deterministic, and are readable only once complete."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from frostlane.errors import StoreError
from frostlane.llm import warc
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support import collect_multiset, values

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = warc.ArchiveLayout(shard_bytes=40_000, file_bytes=6000)


@pytest.fixture(scope="module")
def crawl(table):
    """Return 300 pages, a third of which share the same payload."""
    bodies = {n: generate_text(n if n % 3 else "popular", 40) for n in range(-100, 200)}
    return table(
        PAGES_SCHEMA, [(n, f"http://a.example/{n}", body) for n, body in bodies.items()]
    )


def read_part_files(directory: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(directory.glob("part-*"))}


def test_payloads_round_trip_and_duplicates_refer_to_lowest_page_id(
    spark, crawl, tmp_path
):
    warc.write_warc(crawl, str(tmp_path / "with space%20"), SMALL_LAYOUT)
    records_df = warc.read_warc(spark, str(tmp_path / "with space%20")).orderBy(
        "page_id"
    )
    expected, first_id_by_html = [], {}
    for page_id, url, html in values(crawl):
        payload = html.encode()
        original_id = first_id_by_html.setdefault(html, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append((page_id, url, len(payload), digest, *record_fields))
    columns = (
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert values(records_df, "page_id", *columns) == expected


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    crawl, tmp_path
):
    manifest_df = warc.write_warc(crawl, str(tmp_path / "a"), SMALL_LAYOUT).orderBy(
        "file"
    )
    warc.write_warc(crawl.repartition(7), str(tmp_path / "b"), SMALL_LAYOUT)
    files = read_part_files(tmp_path / "a")
    assert files == read_part_files(tmp_path / "b")
    assert values(manifest_df, "file", "bytes", "sha256") == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert 5000 < max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert 4 < len({name[:10] for name in files}) < len(files)
    decompressed = gzip.decompress(b"".join(files.values()))
    assert [*map(int, re.findall(rb"\nPage-ID: (\S+)", decompressed))] == list(
        range(-100, 200)
    )


def test_task_retries_after_partial_writes_produce_identical_files(
    crawl, tmp_path, monkeypatch
):
    warc.write_warc(crawl, str(tmp_path / "calm"), SMALL_LAYOUT)
    original_compressed = warc._compressed

    def fail_on_first_attempt(rows, layout):
        for index, member in enumerate(original_compressed(rows, layout)):
            if index == 15 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this failure is made up for the test")
            yield member

    monkeypatch.setattr(warc, "_compressed", fail_on_first_attempt)
    manifest_df = warc.write_warc(crawl, str(tmp_path / "rough"), SMALL_LAYOUT)
    assert list((tmp_path / "rough").glob(".*.open"))
    assert read_part_files(tmp_path / "rough") == read_part_files(tmp_path / "calm")
    assert sum(values(manifest_df, "records")) == 300


def test_rejects_overwrites_and_incomplete_or_corrupt_archives(spark, table, tmp_path):
    pages_df = table(PAGES_SCHEMA, [(1, "http://a.example/\r\nX: é", "<p>a</p>")])
    archive_dir = str(tmp_path)
    with pytest.raises(StoreError, match="no finished archive"):
        warc.read_warc(spark, archive_dir)
    warc.write_warc(pages_df, archive_dir)
    assert values(warc.read_warc(spark, archive_dir), "url") == [
        "http://a.example/%0D%0AX:%20%C3%A9"
    ]
    with pytest.raises(StoreError, match="already holds"):
        warc.write_warc(pages_df, archive_dir)
    # Deliberately corrupt the payload to trigger a digest mismatch.
    [file] = tmp_path.glob("part-*")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"<p>a", b"<p>b"))
    )
    with pytest.raises(PythonException, match="does not match its digests"):
        warc.read_warc(spark, archive_dir).collect()


def test_writes_one_unique_record_per_edge_case_row(spark, odd, tmp_path):
    pages_df = odd.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "lang": "url"}
    )
    warc.write_warc(pages_df, str(tmp_path), SMALL_LAYOUT)
    records_df = warc.read_warc(spark, str(tmp_path))
    assert len(collect_multiset(records_df, "record_id")) == len(EDGE_CASE_ROWS)
    revisits_df = records_df.where("record_type = 'revisit'")
    assert sorted(values(revisits_df, "page_id", "refers_to")) == [(2, 1), (5, 5)]
    responses_df = records_df.where("record_type = 'response'")
    assert (
        collect_multiset(revisits_df, "refers_to_record").keys()
        <= collect_multiset(responses_df, "record_id").keys()
    )
    assert collect_multiset(responses_df, "payload").keys() == {
        (text or "").encode() for _, text in EDGE_CASE_ROWS
    }


def test_distributes_heavily_duplicated_rows_across_shards(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_COPIES_PER_RUN", 70)
    manifest_df = warc.write_warc(
        table(PAGES_SCHEMA, [(None, None, "same")] * 600), str(tmp_path), SMALL_LAYOUT
    )
    assert len({name[:10] for name in values(manifest_df, "file")}) == 8
    records_df = warc.read_warc(spark, str(tmp_path)).dropDuplicates(["record_id"])
    assert collect_multiset(records_df, "record_type", "payload_bytes") == {
        ("response", 4): 1,
        ("revisit", 4): 599,
    }


def test_empty_input_produces_empty_archive(spark, table, tmp_path):
    assert warc.write_warc(table(PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert warc.read_warc(spark, str(tmp_path)).isEmpty()


def test_round_trip_query_returns_every_page(spark, sample):
    pages_df = spark.read.parquet(f"{sample}/pages.parquet")
    sizes_df = pages_df.selectExpr("page_id", "octet_length(html)")
    assert collect_multiset(
        warc.query_warc_round_trip(spark, sample), "page_id", "payload_bytes"
    ) == collect_multiset(sizes_df)
