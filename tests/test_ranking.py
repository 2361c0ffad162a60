"""The bucketed hash rank equals a direct sort of (hash, keys) within each group."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridcast.operators.ranking import hash_rank


@pytest.mark.parametrize("bits", [1, 4, 20])
def test_hash_rank_equals_a_direct_sort(spark, bits):
    # Made-up rows: three groups of different sizes, keys with repeated parts.
    rows = spark.range(3000).select(
        (F.col("id") % 3).alias("g"),
        (F.col("id") % 17).cast("string").alias("k1"),
        F.col("id").alias("k2"),
    ).where("g <> 2 OR k2 % 5 = 0")
    ranked = hash_rank(rows, ["g"], ["k1", "k2"], seed=42, bits=bits).select("g", "k1", "k2", "__rank", "__size")
    got = ranked.toPandas().sort_values(["g", "__rank"]).reset_index(drop=True)

    hashed = rows.withColumn("h", F.xxhash64(F.lit(42), F.col("k1"), F.col("k2"))).toPandas()
    want = hashed.sort_values(["g", "h", "k1", "k2"]).reset_index(drop=True)
    want["__rank"] = want.groupby("g").cumcount() + 1
    want["__size"] = want.groupby("g")["g"].transform("size")
    assert got[["g", "k1", "k2", "__rank", "__size"]].values.tolist() == \
        want[["g", "k1", "k2", "__rank", "__size"]].values.tolist()
