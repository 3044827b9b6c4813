"""Helpers to collect small results and compare them with DuckDB over the same Parquet files."""

import heapq
import math
import random
import re
from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from threading import Event, Thread

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from frostlane.model.tables import TABLES_BY_NAME

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def connect_duckdb(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a landing directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES_BY_NAME:
        path = Path(landing_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_same_table(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match the SQL result, in order if it has a final ORDER BY."""
    cursor = connection.execute(sql)
    assert actual.column_names == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    rows = list(zip(*[column.to_pylist() for column in actual.columns]))
    if not re.search(r"^ORDER BY", sql, re.MULTILINE):
        rows = sorted(rows, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(rows, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def values(df: DataFrame, *columns: str) -> list:
    """Collect a small DataFrame in row order, as scalars for one column and tuples otherwise."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a small DataFrame as a multiset, ignoring row order but counting duplicates."""
    return Counter(values(df, *columns))


def generate_incompressible_text(seed: int, length: int) -> str:
    """Generate random synthetic text that compresses poorly."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x9FFF), k=length))
    )


def track_shuffle_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the shuffle bytes written by a local session since this call.

    Spark may delete shuffle files as soon as an action ends, so a background thread polls them.
    """
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def poll() -> None:
        while not stop_event.is_set():
            stop_event.wait(0.02)
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size

    def stop_and_sum_bytes() -> int:
        stop_event.set()
        poller.join()
        return sum(sizes.values())

    existing_files = list_shuffle_files()
    sizes = {}
    stop_event = Event()
    poller = Thread(target=poll, daemon=True)
    poller.start()
    return stop_and_sum_bytes


def compute_shortest_paths(edges: list[tuple], source: int) -> list[tuple]:
    """Run Dijkstra on `(tail, head, weight)` edges; return `(node, cost, hops)` sorted by node."""
    visited, queue = {}, [(0, 0, source)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, cost, hops)
            for tail, head, weight in edges:
                if tail == node:
                    heapq.heappush(queue, (cost + weight, hops + 1, head))
    return sorted(visited.values())
