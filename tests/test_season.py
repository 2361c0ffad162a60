"""Season update and forecasts: laws on the stored tables, with very small models."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from gridcast.models import season as S
from gridcast.sources import load


def test_simulated_ties_go_to_points_so_far():
    pd = pytest.importorskip("pandas")
    table = pd.DataFrame({"Series": [1, 1, 1], "DriverCode": ["B", "A", "C"], "PointsSoFar": [10.0, 10.0, 3.0], "places": [[], [], []]})
    table["places"] = [S.np.array([])] * 3
    odds = S.simulate_titles(table, S.np.zeros(3), 10, 1).set_index("DriverCode")["TitleProbability"]
    assert odds["A"] == 1 and odds["B"] == odds["C"] == 0


def test_titles_are_simulated_in_many_tasks(spark):
    # Made-up rosters: 40 championships of three drivers, few bytes in all.
    asked = spark.range(120).select(
        (F.col("id") % 40).alias("Series"), F.concat(F.lit("D"), F.col("id")).alias("DriverCode"), F.lit(10.0).alias("PointsSoFar"),
        F.array(F.col("id").cast("double") / 40).alias("places"))
    made = S.simulated_odds(asked, S.np.linspace(-3, 3, 201), 50, 1).withColumn("task", F.spark_partition_id()).toPandas()
    assert len(made) == 120 and made["task"].nunique() > 1
    assert (made.groupby("Series")["TitleProbability"].sum() - 1).abs().max() < 1e-9


def test_simulated_errors_follow_their_quantiles():
    pd, np = pytest.importorskip("pandas"), S.np
    # Made-up quantiles; the second driver wins if its error is more than 1 lower than the first one's.
    errors = np.array([-4.0, -1.0, 0.0, 0.5, 6.0])
    table = pd.DataFrame({"Series": [1, 1], "DriverCode": ["A", "B"], "PointsSoFar": [0.0, 0.0], "places": [np.array([1.0]), np.array([2.0])]})
    drawn = np.interp(np.random.default_rng([7, 1]).random((2000, 2)), np.linspace(0, 1, 5), errors)
    odds = S.simulate_titles(table, errors, 2000, 7).set_index("DriverCode")["TitleProbability"]
    assert odds["B"] == (drawn[:, 1] + 2 < drawn[:, 0] + 1).mean() and 0 < odds["B"] < 1
