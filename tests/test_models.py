"""Model training: exact split and folds, exact linear fits, stacking laws and hold-out quality."""

from __future__ import annotations

import math
import shutil
import tracemalloc
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.models import training as TR
from gridcast.models.linear import moments_by, solve_lasso, solve_ridge
from gridcast.models.versions import digest
from gridcast.operators import assign_folds
from gridcast.schemas import RESULT_KEY


def test_split_is_exact_and_reproducible(spark, sf001):
    split = TR.stratified_split_job(spark, sf001)
    counts = split.groupBy("Year").agg(F.count("*").alias("n"), F.count_if(F.col("Split") == "test").alias("t"))
    for r in counts.collect():
        assert r["t"] == math.ceil(0.2 * r["n"])
    again = TR.split_rows(TR.classified(TR.load(spark, sf001, "race_results")).repartition(5)).select(*split.columns)
    assert split.exceptAll(again).count() == 0
    without = TR.split_rows(TR.classified(TR.load(spark, sf001, "race_results")).where("Year <> 2020"))
    kept = split.where("Year <> 2020")
    assert kept.exceptAll(without.select(*split.columns)).count() == 0


def test_folds_are_balanced_disjoint_and_covering(spark, sf001):
    rows = TR.classified(TR.load(spark, sf001, "race_results"))
    folded = assign_folds(rows, RESULT_KEY, 5, 42)
    sizes = [r["n"] for r in folded.groupBy("Fold").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == rows.count()


def _design(spark, root):
    z = TR.standardise(spark, root).toPandas()
    return z[TR.STANDARDISED_INPUTS].to_numpy(), z["Position"].to_numpy()


def test_ridge_matches_closed_form(spark, sf001):
    x, y = _design(spark, sf001)
    xa = np.column_stack([np.ones(len(y)), x])
    pen = np.eye(4)
    pen[0, 0] = 0
    want = np.linalg.solve(xa.T @ xa + 1.0 * pen, xa.T @ y)
    got = {r["Feature"]: r["Coefficient"] for r in TR.ridge_fit(spark, sf001).collect()}
    assert np.allclose([got["intercept"], *[got[f] for f in TR.STANDARDISED_INPUTS]], want, atol=1e-8)


def _lasso_objective(x, y, b, c, alpha):
    return ((y - c - x @ b) ** 2).sum() / (2 * len(y)) + alpha * np.abs(b).sum()


def test_lasso_reaches_the_minimum(spark, sf001):
    x, y = _design(spark, sf001)
    got = {r["Feature"]: r["Coefficient"] for r in TR.lasso_fit(spark, sf001).collect()}
    b = np.array([got[f] for f in TR.STANDARDISED_INPUTS])
    # Independent solver: proximal gradient on the centred data, many steps.
    xc, yc = x - x.mean(0), y - y.mean()
    step = len(y) / np.linalg.eigvalsh(xc.T @ xc).max()
    w = np.zeros(3)
    for _ in range(20000):
        g = w + step * xc.T @ (yc - xc @ w) / len(y)
        w = np.sign(g) * np.maximum(np.abs(g) - step * 0.1, 0)
    c_ref = y.mean() - x.mean(0) @ w
    ours = _lasso_objective(x, y, b, got["intercept"], 0.1)
    ref = _lasso_objective(x, y, w, c_ref, 0.1)
    assert ours <= ref * (1 + 1e-6)
    assert np.allclose(b, w, atol=1e-5)
    assert all((b == 0) == (np.abs(w) < 1e-9))


def test_linear_solvers_on_a_planted_signal():
    # Made-up data with a known linear signal.
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 3))
    y = 3 + x @ np.array([2.0, 0.0, -1.0]) + rng.normal(scale=0.01, size=500)
    from gridcast.models.linear import Moments

    m = Moments(500.0, x.sum(0), y.sum(), x.T @ x, x.T @ y)
    b, c = solve_ridge(m, 0.0)
    assert np.allclose(b, [2, 0, -1], atol=1e-2) and abs(c - 3) < 1e-2
    b, c = solve_lasso(m, 0.5)
    assert b[1] == 0.0


def test_weight_two_counts_like_a_repeated_row(spark):
    # Made-up rows with whole weights.
    rng = np.random.default_rng(3)
    rows = [(int(i % 2), *map(float, rng.normal(size=3)), int(rng.integers(1, 4))) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, a double, b double, y double, w int")
    repeated = df.select("*", F.explode(F.sequence(F.lit(1), "w"))).drop("col")
    for group in (None, "k"):
        weighted, plain = moments_by(df, "y", ["a", "b"], group, "w"), moments_by(repeated, "y", ["a", "b"], group)
        assert weighted.keys() == plain.keys()
        for key in plain:
            assert np.allclose(solve_ridge(weighted[key], 1.0)[0], solve_ridge(plain[key], 1.0)[0])


def test_race_model_beats_the_grid(spark, sf001):
    metrics = {r["Split"]: r for r in TR.train_race_model(spark, sf001).collect()}
    assert set(metrics) == {"train", "test"}
    table = TR.race_training_table(spark, sf001)
    assert metrics["test"]["MAE"] <= TR.grid_baseline_mae(table)
    top = TR.feature_importance_top15(spark, sf001).collect()
    assert len(top) == 15 and len({r["Feature"] for r in top}) == 15
    assert all(top[i]["Importance"] >= top[i + 1]["Importance"] for i in range(14))
    assert 0 <= top[0]["TrackShare"] <= 1
    scored = TR.score_scenarios(spark, sf001)
    bad = scored.groupBy("request_id").agg(F.count("*").alias("n"), F.max("FinalPosition").alias("m")).where("n <> m")
    assert scored.count() > 0 and bad.count() == 0


def test_digest_sees_moved_nulls_and_repeats_but_not_order(spark):
    def of(*rows):
        return digest("settings", spark.createDataFrame(list(rows), "a int, b int"))

    assert of((1, None), (2, 3)) == of((2, 3), (1, None))
    assert len({of((1, None)), of((None, 1)), of((1, None), (1, None)), of()}) == 4
