"""Exact, reproducible ranks by a seeded hash, without a global sort.

A row's rank inside its group is the position of ``(hash(seed, keys), keys)``
in ascending order. It is computed in three distributed steps:

1. count rows per group and hash bucket (the top ``bits`` of the hash),
2. turn the counts into a starting offset per bucket (a window over the
   counts only, at most ``2**bits`` rows per group),
3. rank each row inside its bucket and add the offset.

Buckets are uniform by construction, so no task ever holds a whole group,
and the result depends only on the key values and the seed: the same on
any cluster, with any partitioning, and unchanged for one group when other
groups change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hash_rank(df: DataFrame, group: Sequence[str], keys: Sequence[str], seed: int,
              bits: int = 20, rank_col: str = "__rank", size_col: str = "__size") -> DataFrame:
    """Add the 1-based rank of each row within ``group`` and the group's size."""
    hashed = df.withColumn("__h", F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]))
    hashed = hashed.withColumn("__b", F.shiftright(F.col("__h"), 64 - bits))
    counts = hashed.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    by_group = Window.partitionBy(*group)
    before = by_group.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, "__b",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(by_group).alias(size_col),
    )
    within = Window.partitionBy(*group, "__b").orderBy("__h", *keys)
    ranked = hashed.join(offsets, [*group, "__b"], "inner")
    ranked = ranked.withColumn(rank_col, F.col("__offset") + F.row_number().over(within))
    return ranked.drop("__h", "__b", "__offset")


def stratified_split(df: DataFrame, strata: Sequence[str], keys: Sequence[str], seed: int = 42,
                     test_share: float = 0.2, split_col: str = "Split") -> DataFrame:
    """Mark exactly ``ceil(test_share * n)`` rows of every stratum as 'test', the rest 'train'."""
    ranked = hash_rank(df, strata, keys, seed)
    is_test = F.col("__rank") <= F.ceil(F.col("__size") * F.lit(test_share))
    return ranked.withColumn(split_col, F.when(is_test, "test").otherwise("train")).drop("__rank", "__size")


def assign_folds(df: DataFrame, keys: Sequence[str], folds: int = 5, seed: int = 42,
                 fold_col: str = "Fold") -> DataFrame:
    """Deal rows into ``folds`` folds by hash rank; fold sizes differ by at most one."""
    ranked = hash_rank(df, [], keys, seed)
    return ranked.withColumn(fold_col, ((F.col("__rank") - 1) % folds).cast("int")).drop("__rank", "__size")
