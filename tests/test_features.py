"""Driver, team and venue feature jobs against their SQL statements, plus hand-made frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.plans import drivers as D
from gridcast.plans import teams as T
from gridcast.plans import venues as V
from gridcast.schemas import RESULTS
from tests.oracle import assert_matches_sql

CASES = [
    (D.driver_career_stats, D.DRIVER_CAREER_STATS_SQL),
    (D.driver_stats_join, D.DRIVER_STATS_JOIN_SQL),
    (D.driver_reference, D.DRIVER_REFERENCE_SQL),
    (D.drivers_by_team, D.DRIVERS_BY_TEAM_SQL),
    (D.driver_rolling, D.DRIVER_ROLLING_SQL),
    (T.team_reference, T.TEAM_REFERENCE_SQL),
    (T.team_year, T.TEAM_YEAR_SQL),
    (T.team_race_avg, T.TEAM_RACE_AVG_SQL),
    (T.team_dim_fill, T.TEAM_DIM_FILL_SQL),
    (T.team_track_past, T.TEAM_TRACK_PAST_SQL),
    (V.circuit_driver, V.CIRCUIT_DRIVER_SQL),
    (V.driver_track_past, V.DRIVER_TRACK_PAST_SQL),
    (V.track_profile_ladder, V.TRACK_PROFILE_LADDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def _results(spark, rows):
    # Made-up result rows for the test, one driver or team at a time.
    t = dt.datetime(2026, 1, 1)
    full = [(1, y, name, rnd, num, code, code.lower(), team, grid, pos, pts, "Finished", None, t)
            for (y, rnd, name, num, code, team, grid, pos, pts) in rows]
    return spark.createDataFrame(full, RESULTS)


def test_rolling_mean_skips_nulls_inside_the_frame(spark):
    from pyspark.sql import functions as F
    from gridcast.plans.drivers import rolling_form
    from gridcast.plans.results import classified

    # Grid positions null, 1, null, null, null, 4 over six rounds of one driver.
    grids = [None, 1.0, None, None, None, 4.0]
    rows = [(2020, r + 1, "A Grand Prix", "7", "AAA", "T", g, "5", 1.0) for r, g in enumerate(grids)]
    out = rolling_form(classified(_results(spark, rows))).orderBy("Round")
    got = [r["GridPosition_Rolling_3"] for r in out.select("Round", "GridPosition_Rolling_3").collect()]
    assert got == [None, 1.0, 1.0, 1.0, None, 4.0]
    assert out.where(F.col("Position_Rolling_3") != 5.0).count() == 0


def test_venue_history_is_strictly_past(spark):
    from gridcast.plans.drivers import career_stats
    from gridcast.plans.results import classified

    # Places 4, 8, 6, 2 at one venue in four seasons.
    rows = [(2019 + i, 1, "A Grand Prix", "7", "AAA", "T", 1.0, str(p), 0.0) for i, p in enumerate([4, 8, 6, 2])]
    res = _results(spark, rows)
    out = V.driver_venue_past(classified(res), career_stats(res)).orderBy("Year").collect()
    assert [r["DriverTrackAvg"] for r in out] == [5.0, 4.0, 6.0, 6.0]
    assert [r["DriverTrackBest"] for r in out] == [20.0, 4.0, 4.0, 4.0]
    assert [r["DriverTrackRaces"] for r in out] == [0, 1, 2, 3]
    assert [r["DriverTrackConsistency"] for r in out] == [5.0, 5.0, 5.0, 2.0]


def test_past_features_ignore_later_rows(spark, sf001):
    from pyspark.sql import functions as F
    from gridcast.plans.drivers import career_stats
    from gridcast.plans.results import classified
    from gridcast.sources import load

    res = load(spark, sf001, "race_results")
    fin = classified(res)
    stats = career_stats(res)
    full = V.driver_venue_past(fin, stats).where("Year <= 2022").drop("DriverTrackAvg")
    cut = V.driver_venue_past(fin.where("Year <= 2022"), stats).drop("DriverTrackAvg")
    assert full.exceptAll(cut).count() == 0 and cut.exceptAll(full).count() == 0
    team_full = T.team_venue_past(fin).where(F.col("Year") <= 2022)
    team_cut = T.team_venue_past(fin.where("Year <= 2022"))
    assert team_full.exceptAll(team_cut).count() == 0


def test_team_mate_ahead_counts_as_history(spark):
    from gridcast.plans.results import classified

    rows = [(2020, 1, "A Grand Prix", "7", "AAA", "T", 1.0, "2", 18.0),
            (2020, 1, "A Grand Prix", "9", "BBB", "T", 2.0, "5", 10.0)]
    out = {r["DriverCode"]: r["TeamTrackAvg"] for r in T.team_venue_past(classified(_results(spark, rows))).collect()}
    assert out == {"AAA": 3.5, "BBB": 2.0}


def test_past_only_form_never_sees_the_current_result(spark):
    from gridcast.plans.drivers import rolling_form
    from gridcast.plans.results import classified

    rows = [(2020, r + 1, "A Grand Prix", "7", "AAA", "T", 1.0, str(p), 0.0) for r, p in enumerate([4, 8, 6])]
    out = rolling_form(classified(_results(spark, rows)), past_only=True).orderBy("Round").collect()
    assert [r["Position_Rolling_3"] for r in out] == [None, 4.0, 6.0]


def test_groups_without_a_value_take_the_usual_median(spark):
    from gridcast.operators import fill_with_group_median

    rows = [(1, 2.0, None), (1, None, None), (2, None, None), (3, 6.0, None)]
    df = spark.createDataFrame(rows, "Series int, seasons double, nothing double")
    got = fill_with_group_median(df, ["Series"], ["seasons", "nothing"], fill_empty_groups=True)
    assert sorted(map(tuple, got.collect())) == [(1, 2.0, 0.0), (1, 2.0, 0.0), (2, 4.0, 0.0), (3, 6.0, 0.0)]
    assert fill_with_group_median(df, ["Series"], ["seasons"]).where("seasons is null").count() == 1


def test_venue_records_meet_races_in_many_tasks(spark):
    # Made-up rows: 40 drivers with one record each, few bytes in all.
    ids = spark.range(40).select(F.col("id").alias("Series"), F.concat(F.lit("D"), "id").alias("DriverCode"), F.concat(
        F.lit("Monaco "), F.col("id") % 2).alias("RaceName"))
    sums = ids.select("*", F.lit(2).alias("n"), F.lit(6.0).alias("s"), F.lit(20.0).alias("ss"), F.lit(2.0).alias("lo"))
    races = ids.dropDuplicates(["Series", "DriverCode"]).withColumn("__key", F.lit("Monaco"))
    made = V._ladder_match(races, sums, "DriverCode")
    found = made.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(found) == 40 and found["task"].nunique() > 1
    assert (found[["e_s", "l_s", "a_s"]] == 6).all(axis=None)
