"""Greedy conflict resolution for claimants that must acquire all of their keys or none."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostlane.operators.graph import connected_components
from frostlane.operators.keyed import min_per_duplicate_key, join_aggregate
from frostlane.operators.tally import union_all
from frostlane.sources.scratch import Scratch

# Leading claimants resolved per component in one pass: one for each bit of a positive long.
CLAIMANTS_PER_PASS = 63


def find_rejected_claimants(claims_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the claimants that are rejected when processed in ascending order.

    `claims_df` must contain distinct `(claimant, key)` rows. A claimant is accepted unless an
    earlier accepted claimant holds one of its keys; a rejected claimant holds no keys.

    To avoid a serial loop, each pass accepts every claimant that ranks first for all of its keys
    and rejects those that share a key with an accepted one. Claimants left after the first pass
    are grouped into connected components of the conflict graph, and later passes also resolve
    each component's leading claimants in order. Only conflicting keys are processed, until none
    remain.
    """
    rejected_dfs = [claims_df.select("claimant").limit(0)]
    components_df = None
    conflicts_df, conflict_count = scratch.save_counting(
        _find_conflicting_claims(claims_df)
    )
    while conflict_count:
        status_df = conflicts_df.groupBy("claimant").agg(
            F.expr("every(claimant = first) AS won")
        )
        accepted_df = status_df.where("won").select("claimant")
        if components_df is not None:
            accepted_df = accepted_df.union(
                _resolve_leading_claimants(conflicts_df, components_df)
            )
        held_keys_df = join_aggregate(
            conflicts_df, accepted_df, "claimant", "left_semi"
        ).selectExpr("key", "claimant AS holder")
        blocked_df = conflicts_df.join(held_keys_df, "key").where("claimant <> holder")
        rejected_dfs.append(scratch.save(blocked_df.select("claimant").distinct()))
        # Once rejected claimants are removed, accepted claims no longer conflict and drop out too.
        remaining_df = conflicts_df.join(
            rejected_dfs[-1], "claimant", "left_anti"
        ).drop("first")
        conflicts_df, conflict_count = scratch.save_counting(
            _find_conflicting_claims(remaining_df)
        )
        if conflict_count and components_df is None:
            components_df = scratch.save(_find_conflict_components(conflicts_df))
    return union_all(rejected_dfs)


def _find_conflicting_claims(claims_df: DataFrame) -> DataFrame:
    """Return claims on keys with multiple claimants, with the key's lowest claimant as `first`."""
    return join_aggregate(
        claims_df, min_per_duplicate_key(claims_df, ["key"], "claimant", "first"), "key"
    )


def _find_conflict_components(conflicts_df: DataFrame) -> DataFrame:
    nodes_df = conflicts_df.selectExpr("claimant AS node").distinct()
    components_df = connected_components(
        nodes_df, conflicts_df.selectExpr("claimant AS a", "first AS b")
    )
    return components_df.selectExpr("node AS claimant", "component AS chain")


def _resolve_leading_claimants(
    conflicts_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Resolve each component's first claimants in order using bitmasks; return those accepted."""
    rank = F.row_number().over(Window.partitionBy("chain").orderBy("claimant"))
    leading_df = (
        components_df.join(conflicts_df.select("claimant").distinct(), "claimant")
        .withColumn("turn", rank)
        .where(F.col("turn") <= CLAIMANTS_PER_PASS)
        .selectExpr("claimant", "chain", "shiftleft(1L, turn - 1) AS bit")
    )
    conflict_mask = F.bit_or("bit").over(Window.partitionBy("key"))
    queues_df = (
        conflicts_df.join(leading_df, "claimant")
        .withColumn("rivals", conflict_mask)
        .groupBy("chain", "claimant", "bit")
        .agg(F.bit_or("rivals").alias("rivals"))
        .groupBy("chain")
        .agg(F.expr("sort_array(collect_list(struct(bit, rivals, claimant))) AS queue"))
    )
    accepted_mask = "aggregate(queue, 0L, (won, next) -> if(won & next.rivals = 0, won | next.bit, won))"
    resolved_df = queues_df.withColumn("won", F.expr(accepted_mask)).select(
        "won", F.inline("queue")
    )
    return resolved_df.where("won & bit <> 0").select("claimant")
