"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. Each distinct text gets a signature from improved consistent
weighted sampling (ICWS), and texts that match on a whole band share an LSH bucket. Two texts in a
bucket are connected by an edge if their exact weighted Jaccard similarity meets the threshold. Each
connected component is a duplicate class.

Buckets are neither capped nor expanded into all pairs. Each member is compared with the bucket's
pivot, which connects a large group of near-duplicates in linear time. If a bucket still spans
several classes, its members are partitioned into tiles of bounded size (the build side). Members
outside its largest class then probe those tiles, unless a distance bound rules out a match. This
gives the same classes as verifying all pairs in every bucket.

Null text is treated as empty, and all texts without words form one class. Every input row produces
one output row. A class is identified by its lowest `doc_id`, which is null only if all its ids are
null, and only one copy of a repeated row is kept. Only `doc_id` and `text` affect the classes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostlane.llm.corpus import read_table, releasing_shuffles, sanitised_text
from frostlane.llm.tfidf import TfidfConfig, build_shingle_vectors
from frostlane.llm.weighted_minhash import (
    VectorIndex,
    compute_minhash_signature,
    weighted_jaccard,
)
from frostlane.operators.graph import connected_components
from frostlane.operators.keyed import join_aggregate
from frostlane.sources.scratch import Scratch

# Weights are float32, so a similarity within this tolerance of the threshold counts as a match.
ROUNDING_TOLERANCE = 1e-6

# Classes of at least this size get dedicated tiles, which their own members need not probe.
LARGE_CLASS_SIZE = 64

_ROW_BYTES = 64
_EDGE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Configuration for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6.
    Each unit of work compares two sets of vectors of about `tile_bytes` each.
    """

    threshold: float = 0.8
    bands: int = 32
    band_samples: int = 5
    tile_bytes: int = 4 << 20
    weighting: TfidfConfig = TfidfConfig()


def find_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` (true once per class) for each row."""
    return _assign_classes(docs, settings).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest `doc_id` in each class unchanged."""

    def build_join_key(digest: Column) -> Column:
        return F.concat_ws(":", F.base64(digest), "doc_id").alias("identity")

    kept_keys = (
        _assign_classes(docs, settings)
        .where("kept")
        .select(build_join_key(F.col("digest")))
    )
    rows = docs.select(F.struct("*").alias("row"), build_join_key(_text_digest()))
    # Spark also applies this limit before the shuffle, so duplicate rows do not cause skew.
    window = Window.partitionBy("identity").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = rows.withColumn("copy", F.row_number().over(window)).where(
        "copy = 1"
    )
    return deduplicated.join(kept_keys, "identity", "left_semi").select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitised_text(), 256).substr(1, 32))


def _assign_classes(docs: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    spark = docs.sparkSession
    scratch = Scratch(spark, "classes")
    texts = docs.select(
        "doc_id", _text_digest().alias("digest"), sanitised_text().alias("text")
    )
    size = F.octet_length("text").cast("long") + _ROW_BYTES
    with Scratch(spark, "near-duplicates") as staging, releasing_shuffles(spark):
        rows = scratch.save(
            texts.withColumns(
                {"size": size, "row": F.monotonically_increasing_id()}
            ).drop("text")
        )
        distinct = rows.select("digest", "size").distinct()
        count, num_bytes = distinct.agg(F.count("*"), F.sum("size")).first()
        vectors = build_shingle_vectors(
            texts.drop("doc_id"),
            count,
            num_bytes or 0,
            settings.weighting,
            _min_similarity(settings),
        )
        vectors = staging.save(
            vectors.withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_components(vectors, settings, staging)
        labels = scratch.save(
            vectors.join(components, "node").select("digest", "component")
        )
    # Component ids are 8 bytes and digests are 16, so the two cannot collide.
    grouped = rows.join(labels, "digest", "left").withColumn(
        "group", F.coalesce(F.unhex(F.lpad(F.hex("component"), 16, "0")), "digest")
    )
    classes = grouped.groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("class_size"),
    )
    return join_aggregate(grouped, classes, "group").selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "row = first.row AS kept",
        "digest",
    )


def _min_similarity(settings: NearDuplicateConfig) -> float:
    return settings.threshold - ROUNDING_TOLERANCE


def _find_components(
    vectors: DataFrame, settings: NearDuplicateConfig, staging: Scratch
) -> DataFrame:
    """Assign each `node` to its connected `component` in the similarity graph."""
    nodes = vectors.select("node")
    is_similar = F.col("similarity") >= _min_similarity(settings)
    members = staging.save(_with_pivots(staging.save(_buckets(vectors, settings))))
    pivot_pairs = members.selectExpr("node AS a", "pivot AS b").distinct()
    pivot_scores = staging.save(_verified(pivot_pairs, vectors))
    components = staging.save(
        connected_components(nodes, pivot_scores.where(is_similar))
    )
    labels = components.drop("size")

    scored = members.join(
        pivot_scores.toDF("node", "pivot", "to_pivot"), ["node", "pivot"]
    )
    unresolved = staging.save(
        _filter_multi_component_buckets(staging.save(scored.join(components, "node")))
    )
    build_df = staging.save(_assign_build_tiles(unresolved, settings))
    tiled_df = _replicate_tiles(
        build_df,
        staging.save(_find_probe_tiles(unresolved, build_df, settings)),
        settings,
    )
    edges, num_edges = staging.save_counting(
        _find_edges_across_tiles(tiled_df, vectors, _min_similarity(settings))
    )
    return (
        connected_components(nodes, edges.union(labels)).drop("size")
        if num_edges
        else labels
    )


def _buckets(vectors: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    def hash_bands(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        num_samples = settings.bands * settings.band_samples
        signatures = (
            compute_minhash_signature(*x, num_samples)
            for x in _decode_vectors(shingles, weights)
        )
        band_hashes = [
            x.reshape(settings.bands, -1).sum(axis=1).view(np.int64) for x in signatures
        ]
        return pa.array(band_hashes, pa.list_(pa.int64()))

    buckets = F.arrow_udf(hash_bands, "array<long>")("shingles", "weights")
    stats_cols = F.expr("own / shared AS own_share"), F.expr(
        "3L * length(weights) AS bytes"
    )
    return vectors.select("node", *stats_cols, F.explode(buckets).alias("bucket"))


def _with_pivots(members: DataFrame) -> DataFrame:
    """Join each non-pivot member to its bucket's `pivot`, the node with the lowest `own_share`."""
    pivots = members.groupBy("bucket").agg(
        F.expr("min(struct(own_share, node)).node AS pivot"), F.count("*").alias("size")
    )
    shared_buckets = pivots.where("size > 1").drop("size")
    return join_aggregate(members, shared_buckets, "bucket").where("node <> pivot")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of multi-component buckets, adding each bucket's `largest` component."""
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.count("*").alias("components"),
        )
    )
    return join_aggregate(
        members, buckets.where("components > 1").drop("components"), "bucket"
    )


def _assign_build_tiles(
    unresolved: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Assign each node one `tile`, grouping by class if large, otherwise by most frequent pivot."""
    nodes = unresolved.groupBy("node", "component", "size", "bytes").agg(
        F.mode("pivot", deterministic=True).alias("pivot")
    )
    keyed = nodes.withColumn(
        "home", F.expr(f"if(size >= {LARGE_CLASS_SIZE}, component, ~pivot)")
    )
    tiles = keyed.groupBy("home").agg(
        F.ceil(F.sum("bytes") / settings.tile_bytes).alias("tiles")
    )
    tile_expr = "xxhash64(home, pmod(xxhash64(node), tiles)) AS tile"
    return join_aggregate(keyed, tiles, "home").selectExpr(
        tile_expr, "node", "component"
    )


def _find_probe_tiles(
    unresolved: DataFrame, build_df: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Find the tiles to probe for each member outside its bucket's largest component.

    Tiles are pruned by the triangle inequality: Jaccard distance is a metric, so the distance
    between two texts is at least the difference between their distances to the pivot.
    """
    tile_stats = (
        unresolved.join(build_df.select("node", "tile"), "node")
        .groupBy("bucket", "tile")
        .agg(
            F.expr(
                "if(min(component) = max(component), min(component), NULL) AS only_component"
            ),
            F.min("to_pivot").alias("furthest"),
            F.max("to_pivot").alias("nearest"),
        )
    )
    radius = 1 - _min_similarity(settings)
    return (
        join_aggregate(unresolved.where("component <> largest"), tile_stats, "bucket")
        .where("component IS DISTINCT FROM only_component")
        .where(
            F.col("to_pivot").between(
                F.col("furthest") - radius, F.col("nearest") + radius
            )
        )
        .select("tile", "node", "component", "bytes")
        .distinct()
    )


def _replicate_tiles(
    build_df: DataFrame, probe_df: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Salt probe rows into tile-sized groups and replicate each build tile once per salt.

    Tiles with no probe rows are dropped.
    """
    replicas = probe_df.groupBy("tile").agg(
        F.ceil(F.sum("bytes") / settings.tile_bytes).alias("n")
    )
    combined = build_df.withColumn("visits", F.lit(False)).unionByName(
        probe_df.drop("bytes").withColumn("visits", F.lit(True))
    )
    salts = F.expr("if(visits, array(pmod(hash(node), n)), sequence(0, n - 1))")
    return (
        join_aggregate(combined, replicas, "tile")
        .withColumn("shift", F.explode(salts))
        .selectExpr("xxhash64(tile, shift) AS tile", "visits", "node", "component")
    )


def _find_edges_across_tiles(
    tiled_df: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between components `a` and `b` by streaming probe rows against each build tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        tiles = groupby(rows, itemgetter("tile"))
        edges = chain.from_iterable(
            _find_edges_in_tile(group, threshold) for _, group in tiles
        )
        while edge_batch := list(islice(edges, _EDGE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(edge_batch)

    with_vectors = tiled_df.join(vectors.select("node", "shingles", "weights"), "node")
    partitioned = with_vectors.repartition("tile").sortWithinPartitions(
        "tile", "visits"
    )
    return partitioned.mapInArrow(find_edges, "a long, b long")


def _find_edges_in_tile(rows: Iterable[dict], threshold: float) -> Iterator[dict]:
    """Yield the edges in one tile, merging components as they match to limit redundant edges."""
    for is_probe, group in groupby(rows, itemgetter("visits")):
        if not is_probe:
            build_rows = list(group)
            components = np.array([row["component"] for row in build_rows])
            index = VectorIndex(
                [_decode_vector(row["shingles"], row["weights"]) for row in build_rows]
            )
            continue
        for row in group:
            is_similar = (
                index.similarities(*_decode_vector(row["shingles"], row["weights"]))
                >= threshold
            )
            matched = set(components[is_similar].tolist()) - {row["component"]}
            components[np.isin(components, list(matched))] = row["component"]
            yield from ({"a": row["component"], "b": other} for other in matched)


def _verified(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact weighted Jaccard `similarity` for each pair of nodes `a` and `b`."""

    def compute_similarity(*columns: pa.Array) -> pa.Array:
        vector_pairs = zip(_decode_vectors(*columns[:2]), _decode_vectors(*columns[2:]))
        return pa.array(
            [weighted_jaccard(*a, *b) for a, b in vector_pairs], pa.float64()
        )

    for side in "ab":
        side_df = vectors.select("node", "shingles", "weights").toDF(
            side, f"keys_{side}", f"of_{side}"
        )
        pairs = pairs.join(side_df, side)
    similarity_col = F.arrow_udf(compute_similarity, "double")(
        "keys_a", "of_a", "keys_b", "of_b"
    )
    return pairs.select("a", "b", similarity_col.alias("similarity"))


def _decode_vector(shingles: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(shingles, np.uint64), np.frombuffer(weights, np.float32)


def _decode_vectors(
    shingles: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return map(_decode_vector, shingles.to_pylist(), weights.to_pylist())


def query_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the near-duplicate class of every document."""
    return find_duplicate_classes(read_table(spark, sf_dir, "documents"))
