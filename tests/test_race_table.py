"""Race training table: weights, fills, standardising and the composed 30-input table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridcast.plans import race_table as RT
from tests.oracle import assert_matches_sql

from gridcast.plans import evaluation as EV

CASES = [
    (EV.error_metrics, EV.ERROR_METRICS_SQL),
    (RT.recency_weight, RT.RECENCY_WEIGHT_SQL),
    (RT.median_fill, RT.MEDIAN_FILL_SQL),
    (RT.standardise, RT.STANDARDISE_SQL),
    (RT.race_feature_table, RT.RACE_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_median_fill_plain_and_points_columns(spark):
    from gridcast.operators import fill_with_group_median

    df = spark.createDataFrame([(1, 1.0, 1.0), (1, None, None), (1, 3.0, 3.0), (1, float("nan"), float("inf"))],
                               "Series long, Grid double, TotalPoints double")
    out = fill_with_group_median(df, ["Series"], ["Grid", "TotalPoints"]).collect()
    assert [r["Grid"] for r in out] == [1.0, 2.0, 3.0, 2.0]
    assert [r["TotalPoints"] for r in out] == [1.0, 0.0, 3.0, 0.0]


def test_approximate_median_rank_error(spark, sf001):
    exact_in = RT.median_fill(spark, sf001)
    approx = RT.median_fill_approx(spark, sf001)
    assert approx.count() == exact_in.count()
    joined = RT.attach_quali(RT.classified(RT.load(spark, sf001, "race_results")),
                             RT.load(spark, sf001, "quali_results"))
    for col in ["GridPosition", "QualifyingPosition"]:
        nulls = joined.where(F.col(col).isNull()).select("Series", "Year", "Round", "RaceName", "DriverCode")
        filled = approx.join(nulls, ["Series", "Year", "Round", "RaceName", "DriverCode"]).select("Series", col)
        for row in filled.distinct().collect():
            vals = joined.where((F.col("Series") == row["Series"]) & F.col(col).isNotNull())
            n = vals.count()
            below = vals.where(F.col(col) < row[col]).count()
            above = vals.where(F.col(col) > row[col]).count()
            assert below <= 0.51 * n and above <= 0.51 * n


def test_standardised_columns_have_unit_population_spread(spark, sf001):
    z = RT.standardise(spark, sf001)
    stats = z.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(["GridPosition_z", "Points_z"])],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(["GridPosition_z", "Points_z"])]).first()
    assert abs(stats["m0"]) < 1e-9 and abs(stats["m1"]) < 1e-9
    assert abs(stats["s0"] - 1) < 1e-9 and abs(stats["s1"] - 1) < 1e-9


def test_race_table_equals_its_parts(spark, sf001):
    """Each input of the composed table equals the stand-alone job computing it."""
    from gridcast.plans import drivers, qualifying, teams, venues

    key = ["Series", "Year", "Round", "RaceName", "DriverCode"]
    table = RT.build_race_table(RT.load(spark, sf001, "race_results"), RT.load(spark, sf001, "quali_results"),
                                RT.load(spark, sf001, "teams"), fill=False)
    parts = (qualifying.race_quali_join(spark, sf001).select(*key, "GridPosition", "QualifyingPosition")
             .join(drivers.driver_rolling(spark, sf001).drop("DriverName", "PositionsGained"), key)
             .join(drivers.driver_stats_join(spark, sf001).drop("DriverName"), key)
             .join(venues.driver_track_past(spark, sf001), key)
             .join(teams.team_track_past(spark, sf001).drop("Team"), key)
             .join(teams.team_dim_fill(spark, sf001).drop("Team").drop("YearsInSeries"), key)
             .join(RT.recency_weight(spark, sf001), key))
    cols = [c for c in parts.columns if c not in key]
    left = table.select(*key, *[F.round(F.col(c).cast("double"), 9).alias(c) for c in cols])
    right = parts.select(*key, *[F.round(F.col(c).cast("double"), 9).alias(c) for c in cols])
    assert table.count() == parts.count()
    assert left.exceptAll(right).count() == 0
    assert table.count() == RT.classified(RT.load(spark, sf001, "race_results")).count()


def test_race_table_has_no_nulls_after_fill(spark, sf001):
    from gridcast.schemas import RACE_FEATURES

    t = RT.race_feature_table(spark, sf001)
    assert t.columns[-30:] == RACE_FEATURES
    row = t.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RACE_FEATURES]).first()
    assert all(v == 0 for v in row)


def test_column_moments_skip_nulls_and_take_whole_numbers(spark):
    from gridcast.operators.scale import column_moments

    df = spark.createDataFrame([(1, 1.0, None), (3, None, None), (5, 4.0, None)], "a int, b double, c double")
    found = column_moments(df, ["a", "b", "c"])
    assert found["a"] == pytest.approx((3.0, (8 / 3) ** 0.5)) and found["b"] == pytest.approx((2.5, 1.5))
    assert found["c"] == (None, None) and column_moments(df.where("a > 9"), ["a"]) == {"a": (None, None)}
