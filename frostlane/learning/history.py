"""Out-of-fold target encoding for categorical keys such as customer, vehicle or lane.

Keys can have billions of distinct values, so target statistics are joined as tables rather than
stored in the model. Each key has its own table, so Spark can broadcast the low-cardinality ones.
Training rows use only statistics from other folds to prevent target leakage.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5

# Sentinel fold for rows outside the training set, which can use statistics from all folds.
NO_FOLD = FOLDS


def assign_fold(id_col: str) -> Column:
    """Assign each row a deterministic fold by hashing its id."""
    return F.pmod(F.xxhash64(id_col), FOLDS).cast("int")


def compute_target_stats(train_df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Compute the out-of-fold sum and count of `target` for each value of each key column."""
    out_of_fold_stats = [
        F.struct(
            F.sum(F.when(F.col("fold") != fold, F.col("target")).otherwise(0.0)).alias(
                "total"
            ),
            F.count_if(F.col("fold") != fold).alias("cases"),
        )
        for fold in range(FOLDS + 1)
    ]
    key_hashes = F.create_map(
        *[col for key in keys for col in (F.lit(key), _hash_key(key))]
    )
    return (
        train_df.select("target", "fold", F.explode(key_hashes).alias("key", "subject"))
        .groupBy("key", "subject")
        .agg(F.array(*out_of_fold_stats).alias("records"))
    )


def with_target_encoding(
    df: DataFrame,
    get_target_stats: Callable[[str], DataFrame],
    hierarchies: Mapping[str, Sequence[str]],
    global_mean: float,
    prior_weight: float,
) -> DataFrame:
    """Add one target-encoded column per key hierarchy, such as region, then city, then facility.

    Each level is smoothed towards its parent's estimate, using `prior_weight` as a pseudo-count,
    so rare or unseen values fall back to the coarser level.
    """
    stats = F.col("records")[F.col("fold")]
    target_sum = F.coalesce(stats["total"], F.lit(0))
    count = F.coalesce(stats["cases"], F.lit(0))
    for name, keys in hierarchies.items():
        df = df.withColumn(name, F.lit(global_mean))
        for key in keys:
            df = (
                df.withColumn("subject", _hash_key(key))
                .join(get_target_stats(key).drop("key"), "subject", "left")
                .withColumn(
                    name,
                    (target_sum + F.col(name) * prior_weight) / (count + prior_weight),
                )
                .drop("subject", "records")
            )
    return df


def _hash_key(key: str) -> Column:
    """Hash a key column's name and value so that statistics for all keys share one schema."""
    return F.xxhash64(F.lit(key), key)
