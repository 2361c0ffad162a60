"""Backtests and finishing ranges: laws on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.models import backtest as B
from gridcast.models.intervals import bootstrap_intervals
from gridcast.schemas import RESULT_KEY
from gridcast.sources import load


def test_forecasts_do_not_see_their_round(spark, sf001):
    results, quali = load(spark, sf001, "race_results"), load(spark, sf001, "quali_results")
    made = B.backtest(results, quali)
    later = (F.col("Year") > 2023) | ((F.col("Year") == 2023) & (F.col("Round") >= 5))
    changed = results.withColumns({
        "Position": F.when(later, F.lit("1")).otherwise(F.col("Position")), "Points": F.when(~later, F.col("Points")),
        "Status": F.when(~later, F.col("Status"))})
    asked = (F.col("Year") == 2023) & (F.col("Round") <= 5)
    key = [*RESULT_KEY, F.round("PredictedPosition", 9), "PredictedPlace"]
    a, b = made.where(asked).select(*key), B.backtest(changed, quali).where(asked).select(*key)
    assert a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_forecasts_beat_the_grid_and_cover_all_rows(spark, sf001):
    made = B.walk_forward_backtest(spark, sf001)
    rows = B.latest_results(load(spark, sf001, "race_results"))
    first = rows.agg(F.min("Year")).first()[0]
    assert made.count() == rows.where(F.col("Year") > first).count() and made.where("PredictedPosition is null").count() == 0
    error = made.where("Position between 1 and 20").agg(
        F.avg(F.pow(F.col("PredictedPosition") - F.col("Position"), 2)),
        F.avg(F.pow(F.coalesce("GridPosition", F.lit(11.0)) - F.col("Position"), 2))).first()
    assert error[0] <= error[1]


def test_training_options(spark, sf001):
    rows = B.training_options_test(spark, sf001).collect()
    assert len(rows) == 4 and sum(r["Best"] for r in rows) == 1 and len({r["Rows"] for r in rows}) == 1
    assert min(r["MAE"] for r in rows) == next(r["MAE"] for r in rows if r["Best"])


def test_ranges_hold_as_often_as_promised(spark, sf01):
    made = bootstrap_intervals(spark, sf01, iterations=30)
    first = made.first()
    assert abs(first["Coverage"] - 0.9) <= 0.05
    assert made.where("not (1 <= ConfidenceLower and ConfidenceLower <= PredictedPosition"
                      " and PredictedPosition <= ConfidenceUpper and ConfidenceUpper <= 22)").count() == 0
    again = bootstrap_intervals(spark, sf01, iterations=30)
    assert made.exceptAll(again).count() == 0
