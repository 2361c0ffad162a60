"""Qualifying and lap-derived jobs against their SQL statements."""

from __future__ import annotations

import pytest

from gridcast.plans import laps as L
from gridcast.plans import qualifying as Q
from tests.oracle import assert_matches_sql

CASES = [
    (Q.race_quali_join, Q.RACE_QUALI_JOIN_SQL),
    (Q.race_quali_join_by_name, Q.RACE_QUALI_JOIN_BY_NAME_SQL),
    (Q.quali_times_seconds, Q.QUALI_TIMES_SECONDS_SQL),
    (Q.quali_from_laps, Q.QUALI_FROM_LAPS_SQL),
    (Q.quali_with_fallback, Q.QUALI_WITH_FALLBACK_SQL),
    (L.lap_race_results, L.LAP_RACE_RESULTS_SQL),
    (L.sprint_replace, L.SPRINT_REPLACE_SQL),
    (L.sprint_append, L.SPRINT_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_positions_are_gapless_per_session(spark, sf001):
    from pyspark.sql import functions as F

    df = L.lap_race_results(spark, sf001)
    bad = df.groupBy("Series", "Year", "Round", "Session").agg(
        F.count("*").alias("n"), F.max("Position").alias("hi"), F.count_distinct("Position").alias("d")
    ).where("n <> hi OR n <> d")
    assert bad.count() == 0


def test_written_table_is_partitioned(spark, sf0001, scratch):
    import os

    out = os.path.join(scratch, "lap_results")
    df = L.lap_race_results(spark, sf0001, out)
    assert df.count() > 0
    series_dirs = [d for d in os.listdir(out) if d.startswith("Series=")]
    assert series_dirs and all(
        any(y.startswith("Year=") for y in os.listdir(os.path.join(out, s))) for s in series_dirs
    )
    assert dict(df.dtypes)["Series"] == "bigint" and dict(df.dtypes)["Year"] == "int"


def test_last_non_null_values_and_first_position(spark):
    from gridcast.schemas import LAPS

    # Made-up laps of one race: car AAA loses its number on the last lap and
    # has no running order on lap 1.
    rows = [
        (1, 2026, 1, "R", "X Grand Prix", "AAA", "7", "T1", 1, 90.0, 90.0, None, "S", 1.0, None, "1", False),
        (1, 2026, 1, "R", "X Grand Prix", "AAA", "7", "T1", 2, 91.0, 181.0, 2.0, "S", 2.0, None, "1", False),
        (1, 2026, 1, "R", "X Grand Prix", "AAA", None, "T1", 3, 92.0, 273.0, 1.0, "S", 3.0, None, "1", False),
        (1, 2026, 1, "R", "X Grand Prix", "BBB", "9", "T2", 1, 90.0, 91.0, 1.0, "S", 1.0, None, "1", False),
        (1, 2026, 1, "R", "X Grand Prix", "BBB", "9", "T2", 1, 90.0, 91.0, 1.0, "S", 1.0, None, "1", False),
    ]
    out = {r["DriverCode"]: r for r in L.classify_from_laps(spark.createDataFrame(rows, LAPS)).collect()}
    assert out["AAA"]["DriverNumber"] == "7" and out["AAA"]["GridPosition"] == 2.0
    assert out["AAA"]["Position"] == 1 and out["AAA"]["Points"] == 25.0
    assert out["BBB"]["LapsCompleted"] == 1 and out["BBB"]["Position"] == 2


def test_duration_text_to_seconds(spark):
    from gridcast.functions import duration_seconds

    texts = ["0 days 00:01:29.708000", "1 days 00:00:01.5", "NaT", None, "0 days 00:01:29", "1:29.708", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_seconds("t")).collect()]
    assert got[0] == pytest.approx(89.708) and got[1] == pytest.approx(86401.5)
    assert got[2:] == [None, None, 89.0, None, None]


def test_sprint_append_is_idempotent(spark, sf001):
    from gridcast.sources import load

    results, laps = load(spark, sf001, "race_results"), load(spark, sf001, "laps")
    once = L.append_missing_sprints(results, laps)
    twice = L.append_missing_sprints(once, laps)
    assert once.count() == twice.count() and once.count() >= results.count()
