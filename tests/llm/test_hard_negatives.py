"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.hard_negatives import CoverTree, hard_negatives

DDL = "vec_id bigint, label int, vector array<float>, anchor string"


def plain(rows: list[tuple], every: int, positives: int = 5, negatives: int = 10) -> set[tuple]:
    rows = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v, _ in rows
            if None not in (i, y, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, y, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, z) for j, z, w in rows if j != i)
        for s, j, _ in [r for r in scored if r[2] == y][:positives]:
            hard = [r for r in scored if r[2] != y and -30 * s <= -100 * r[0] <= -90 * s][:negatives]
            out |= {(i, j, rank, k, -s, -t) for rank, (t, k, _) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_scoring_all_pairs(spark, spread):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(12, 8))
    rows = [(i, int(rng.integers(3)), (middles[i % 12] + spread * rng.normal(size=8)).astype(np.float32).tolist(), "x")
            for i in range(900)]
    rows += [(1000 + i, i % 3, rows[0][2], "x") for i in range(40)]  # many equal vectors
    rows += [(2000, None, [1.0] * 8, None), (2010, 1, None, None), (2020, 1, [1.0, None], None),
             (2030, 1, [math.nan] * 8, None), (2040, 2, [2.0, 1.0], None), (2050, 2, [], None)]
    df = spark.createDataFrame(rows, DDL).repartition(3)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 50 == 0, block=8).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 50) and got


def test_empty_tables_and_missing_parts(spark):
    df = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 1, [1.0], "x"), (2, 1, [1.0], "x")], DDL)
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(df, F.lit(True)).count() == 0
    assert hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_search_leaves_far_nodes_closed():
    rng = np.random.default_rng(2)
    points = np.floor(np.repeat(rng.normal(size=(40, 16)) * 500, 300, axis=0) + rng.normal(size=(12_000, 16)))
    tree = CoverTree(points)
    opened = []
    rows, tree.rows = tree.rows, None

    class Watched(list):
        def __getitem__(self, node):
            opened.append(node)
            return super().__getitem__(node)

    tree.rows = Watched(rows)
    scores, found = tree.search(points[0], [(-np.inf, np.inf)], np.ones(12_000, bool), np.arange(12_000), 5)[0]
    assert scores.tolist() == sorted(points @ points[0], reverse=True)[:5]
    assert len(set(opened)) < sum(r is not None for r in rows) / 4
