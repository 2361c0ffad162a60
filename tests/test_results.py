"""Stored-results jobs against their SQL statements, on clean and dirty tables."""

from __future__ import annotations

import pytest

from gridcast.plans import results as R
from gridcast.plans import standings as ST
from tests.oracle import assert_matches_sql

CASES = [
    (R.results_latest_fetch, R.RESULTS_LATEST_FETCH_SQL),
    (R.race_valid_finishes, R.RACE_VALID_FINISHES_SQL),
    (R.points_fallback, R.POINTS_FALLBACK_SQL),
    (R.sprint_flag_counts, R.SPRINT_FLAG_COUNTS_SQL),
    (R.dataset_profile, R.DATASET_PROFILE_SQL),
    (R.code_name_fanout, R.CODE_NAME_FANOUT_SQL),
    (R.race_winners, R.RACE_WINNERS_SQL),
    (R.results_with_feed, R.RESULTS_WITH_FEED_SQL),
    (ST.season_standings, ST.SEASON_STANDINGS_SQL),
    (ST.team_season_standings, ST.TEAM_SEASON_STANDINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_valid_finishes_schema(spark, sf0001):
    df = R.race_valid_finishes(spark, sf0001)
    assert df.dtypes == [
        ("Series", "bigint"), ("Year", "int"), ("RaceName", "string"), ("Round", "int"),
        ("DriverNumber", "bigint"), ("DriverCode", "string"), ("DriverName", "string"),
        ("Team", "string"), ("GridPosition", "double"), ("Position", "double"),
        ("Points", "double"), ("Status", "string"), ("IsSprint", "boolean"),
    ]


def test_latest_fetch_picks_newest_and_breaks_ties(spark):
    # Made-up fetches of one car in one race, including an exact copy.
    from gridcast.schemas import RESULTS
    import datetime as dt

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    base = (1, 2026, "A Grand Prix", 1, "7", "AAA", "Ann", "T")
    rows = [
        base + (1.0, "3", 15.0, "Finished", None, t1),
        base + (1.0, "2", 18.0, "Finished", None, t2),
        base + (1.0, None, 0.0, "Finished", None, t2),
        base + (1.0, "2", 18.0, "Finished", None, t2),
    ]
    out = R.latest_results(spark.createDataFrame(rows, RESULTS)).collect()
    assert len(out) == 1
    assert out[0]["Position"] == "2" and out[0]["FetchedAt"] == t2


def test_lenient_place_text(spark):
    # Made-up place texts, deliberately dirty.
    from gridcast.schemas import RESULTS
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    texts = ["3", "DNF", None, "21", "0", " 4 ", "5.0", ""]
    rows = [(1, 2026, "A Grand Prix", 1, str(i), f"C{i}", f"N{i}", "T", 1.0, p, None, "x", None, t)
            for i, p in enumerate(texts)]
    out = R.classified(spark.createDataFrame(rows, RESULTS)).orderBy("Position").collect()
    assert [r["Position"] for r in out] == [3.0, 4.0, 5.0]
    assert all(r["Points"] == 0.0 for r in out)


def test_standings_are_gapless(spark, sf001):
    from pyspark.sql import functions as F

    for df in (ST.season_standings(spark, sf001), ST.team_season_standings(spark, sf001)):
        bad = df.groupBy("Series", "Year").agg(F.count("*").alias("n"), F.max("Standing").alias("m")).where("n <> m")
        assert df.count() > 0 and bad.count() == 0


def test_points_derived_for_a_race_stored_without_points(spark):
    import datetime as dt

    from gridcast.schemas import RESULTS

    # Made-up race of twelve cars stored with zero points everywhere, and one normal race.
    t = dt.datetime(2026, 1, 1)
    zero = [(1, 2026, "A Grand Prix", 1, str(i), f"C{i:02d}", f"N{i}", "T", 1.0, str(i), 0.0, "Finished", None, t)
            for i in range(1, 13)]
    normal = [(1, 2026, "B Grand Prix", 2, "1", "C01", "N1", "T", 1.0, "1", None, "Finished", None, t)]
    out = R.fill_missing_points(spark.createDataFrame(zero + normal, RESULTS)).orderBy("Round", "Position").collect()
    assert [r["Points"] for r in out[:12]] == [25.0, 18.0, 15.0, 12.0, 10.0, 8.0, 6.0, 4.0, 2.0, 1.0, 0.0, 0.0]
    assert all(r["PointsDerived"] for r in out[:12])
    assert out[12]["Points"] == 25.0 and out[12]["PointsDerived"]
