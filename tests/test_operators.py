"""Tests that check the skew-resistant operators against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frostlane.operators import overlaps
from frostlane.operators.claims import find_rejected_claimants
from frostlane.operators.graph import connected_components, shortest_paths
from frostlane.operators.sequence import assign_sequence
from frostlane.operators.slices import MAX_SLICES, SLICE_COLUMN, Slices
from frostlane.sources.files import Location
from frostlane.sources.scratch import Scratch
from tests.support import collect_multiset, compute_shortest_paths, values


@pytest.fixture(scope="module")
def series(spark):
    """Build skewed data where keys 5 and 70 each hold a third of the rows.

    `mark` is sparse enough that some slices contain only nulls.
    """
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN 70 ELSE id % 200 END AS key",
        "timestamp_seconds(pmod(hash(id), 300)) AS at",
        "id",
        "if(id % 997 = 0, id, NULL) AS mark",
    )


def test_hot_keys_are_split_into_balanced_slices(series):
    slices = Slices.plan(series, "key", ["at", "id"])
    sizes = collect_multiset(slices.arrange(series), "key", SLICE_COLUMN)
    assert {key for key, *_ in slices.cuts} == {5, 70}
    assert max(sizes.values()) < 6000 / 12


def test_slice_planning_scans_once_and_scales_with_shuffle_partitions(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    slices = Slices.plan(
        spark.range(200_000).mapInArrow(count_rows, "id long"), None, ["id"]
    )
    bounds = [0, *(boundary for (boundary,) in slices.cuts), 200_000]
    sizes = [end - start for start, end in zip(bounds, bounds[1:])]
    assert rows_read.value == 200_000
    assert len(sizes) == 32 and max(sizes) < 2 * 200_000 / 32


@pytest.mark.parametrize("copies", [3, 3000])
def test_sliced_windows_match_native_window_functions(series, copies):
    duplicates_df = series.where("id = 9").select(
        "*", F.explode(F.array_repeat(F.lit(0), copies))
    )
    df = series.unionByName(duplicates_df.drop("col"))
    slices = Slices.plan(df, "key", ["at", "id"])
    assert slices.crowded == (copies == 3000)
    sliced_df = slices.arrange(df, keep_lowest="id")
    sliced_df = slices.join(
        sliced_df, series.selectExpr("key", "key % 7 AS weight").distinct()
    )
    sliced_df = slices.with_next(sliced_df, "next", F.col("id"))
    sliced_df = slices.with_last_seen(sliced_df, "seen", F.col("mark"))
    sliced_df = slices.with_running_total(sliced_df, "total", F.col("weight"))
    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = series.select(
        "id",
        F.lead("id").over(window),
        F.last("mark", True).over(window),
        F.sum(F.col("key") % 7).over(window),
    )
    assert collect_multiset(
        sliced_df, "id", "next", "seen", "total"
    ) == collect_multiset(expected_df)


def test_slice_assignment_is_correct_at_max_slices(spark):
    df = spark.range(MAX_SLICES * 2).selectExpr("1L AS key", "id")
    slices = Slices("key", ("id",), tuple((1, 2 * i) for i in range(1, MAX_SLICES)))
    assert slices.arrange(df).where(f"{SLICE_COLUMN} <> id div 2").isEmpty()


def test_sequence_is_gapless_regardless_of_partitioning(series):
    expected = {
        row[-1]: number
        for number, row in enumerate(sorted(values(series, "key", "at", "id")), 50)
    }
    for df in (series, series.union(series).repartition(13)):
        numbered_df = assign_sequence(df, ["key", "at", "id"], "number", start=50)
        assert sorted(values(numbered_df, "id", "number")) == sorted(expected.items())


def test_overlapping_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "PARTNERS_PER_BLOCK", 16)
    rng = random.Random(4)
    starts = {row_id: rng.randrange(300) for row_id in range(600)}
    intervals = [
        (
            rng.choice([1, 1, rng.randrange(20)]),
            row_id,
            start,
            start + rng.choice([1, 1, 2, 5, 200]),
        )
        for row_id, start in starts.items()
    ]
    df = spark.createDataFrame(intervals, "key int, id int, a int, b int")
    assert collect_multiset(
        overlaps.find_overlapping_pairs(df, "key", "id", "a", "b")
    ) == Counter(
        (x[0], x[1], y[1], max(x[2], y[2]), min(x[3], y[3]))
        for x, y in combinations(intervals, 2)
        if x[0] == y[0] and x[2] < y[3] and y[2] < x[3]
    )


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(node, node + 1) for node in range(200, 299)],
        *[(399, node) for node in range(300, 399)] * 2,
        (400, 400),
    ]
    components_df = connected_components(
        spark.range(402).toDF("node"), spark.createDataFrame(edges, "a long, b long")
    )
    expected_components = [range(200), range(200, 300), range(300, 400), [400], [401]]
    assert sorted(values(components_df)) == [
        (node, nodes[0], len(nodes)) for nodes in expected_components for node in nodes
    ]


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(6)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randint(1, 4)) for _ in range(170)
    ]
    expected = compute_shortest_paths(edges, edges[0][0])
    paths_df = shortest_paths(
        spark.createDataFrame([edges[0][:1]], "source long"),
        spark.createDataFrame(edges, "tail long, head long, weight long"),
    )
    assert len(expected) > 40
    assert sorted(values(paths_df, "node", "cost", "hops")) == expected


def test_rejected_claimants_match_sequential_conflict_resolution(spark):
    rng = random.Random(7)
    keys_by_claimant = defaultdict(set)
    for _ in range(300):
        keys_by_claimant[rng.randrange(150)].add(
            rng.choice([0, rng.randrange(120), rng.randrange(120)])
        )
    keys_by_claimant.update({200 + i: {500 + i, 501 + i} for i in range(140)})
    claimed_keys, expected_rejected = set(), []
    for claimant, keys in sorted(keys_by_claimant.items()):
        if claimed_keys & keys:
            expected_rejected.append(claimant)
        else:
            claimed_keys |= keys
    claims = [
        (claimant, key) for claimant, keys in keys_by_claimant.items() for key in keys
    ]
    with Scratch(spark, "test") as scratch:
        rejected_df = find_rejected_claimants(
            spark.createDataFrame(claims, "claimant int, key int"), scratch
        )
        assert sorted(values(rejected_df)) == expected_rejected
        assert len(Location(spark, scratch.uri).names()) <= 10
