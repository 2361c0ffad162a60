"""Sprint table, testing, calendar and store-update jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridcast.plans import calendar as C
from gridcast.plans import incremental as I
from gridcast.plans import sprint_table as S
from gridcast.plans import testing as TS
from gridcast.sources import load
from tests.oracle import assert_matches_sql

CASES = [
    (S.sprint_driver_windows, S.SPRINT_DRIVER_WINDOWS_SQL),
    (S.sprint_team_circuit, S.SPRINT_TEAM_CIRCUIT_SQL),
    (S.sprint_feature_table, S.SPRINT_FEATURE_TABLE_SQL),
    (TS.testing_features, TS.TESTING_FEATURES_SQL),
    (TS.testing_placeholder, TS.TESTING_PLACEHOLDER_SQL),
    (C.calendar_status, C.CALENDAR_STATUS_SQL),
    (C.availability_estimate, C.AVAILABILITY_ESTIMATE_SQL),
    (C.recently_finished, C.RECENTLY_FINISHED_SQL),
    (C.last_completed_round, C.LAST_COMPLETED_ROUND_SQL),
    (C.new_rounds, C.NEW_ROUNDS_SQL),
    (I.round_ingest, I.ROUND_INGEST_SQL),
    (I.idempotent_append, I.IDEMPOTENT_APPEND_SQL),
    (I.round_replace, I.ROUND_REPLACE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_sprint_table_shape(spark, sf001):
    from gridcast.schemas import SPRINT_FEATURES

    t = S.sprint_feature_table(spark, sf001)
    assert t.columns[7:] == SPRINT_FEATURES and t.columns[5] == "IsSprintRace"
    assert t.where((F.col("IsSprintRace") == 1) != F.lower("RaceName").contains("sprint")).count() == 0
    assert {r[0] for r in t.select("IsSprintRace").distinct().collect()} == {0, 1}
    assert t.agg(*[F.count_if(F.col(c).isNull()) for c in SPRINT_FEATURES]).first() == tuple([0] * 17)
    assert t.count() > 0


def test_pace_normalisation_edges(spark):
    # Made-up testing laps: a spread field and a field with equal times and one untimed driver.
    rows = [(1, 2026, 1, d, "T", 1, t, "S") for d, t in [("A", 80.0), ("B", 90.0), ("C", 100.0)]]
    rows += [(2, 2026, 1, d, "T", 1, 90.0, "S") for d in ["A", "B"]] + [(2, 2026, 1, "C", "T", 1, None, "S")]
    from gridcast.schemas import TESTING_LAPS

    out = TS.testing_measures(spark.createDataFrame(rows, TESTING_LAPS)).orderBy("Series", "Driver").collect()
    assert [r["NormalizedPace"] for r in out] == [1.0, 0.5, 0.0, None, None, None]
    assert [r["TestingPaceRank"] for r in out] == [1, 2, 3, 1, 2, 3]


def test_recently_finished_window(spark, sf001):
    now = dt.datetime(2026, 7, 12, 2, 0, 0)
    cal = load(spark, sf001, "calendar")
    out = C.finished_recently(cal, now).collect()
    day = cal.where("Year = 2026 AND date = '2026-07-12'").count()
    assert len(out) == day
    assert all(r["EarliestAt"] == dt.datetime(2026, 7, 12, 17) for r in out)


def _rows(df):
    return sorted(tuple(map(repr, r)) for r in df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_store_updates_are_idempotent(spark, request, which):
    root = request.getfixturevalue(which)
    feed = load(spark, root, "round_feed")
    cal = load(spark, root, "calendar")
    once = I.round_ingest(spark, root)
    assert _rows(I.ingest(once, feed, cal)) == _rows(once)
    appended = I.idempotent_append(spark, root)
    assert _rows(I.append_missing(appended, feed)) == _rows(appended)
    assert appended.count() >= load(spark, root, "race_results").count()
    replaced = I.round_replace(spark, root)
    assert _rows(I.replace(replaced, feed)) == _rows(replaced)


def test_in_place_store_updates(spark, sf01, scratch):
    store = os.path.join(scratch, "store")
    I.write_table(load(spark, sf01, "race_results"), store, ["Year"])
    feed, cal = load(spark, sf01, "round_feed"), load(spark, sf01, "calendar")
    first = I.ingest_store(spark, store, feed, cal)
    assert first.count() > 0
    after_first = I.read_store(spark, store).count()
    second = I.ingest_store(spark, store, feed, cal)
    assert second.count() == 0 and I.read_store(spark, store).count() == after_first


def test_replacing_rounds_leaves_the_store_files_alone(spark, sf01, scratch):
    store, batch = os.path.join(scratch, "store"), os.path.join(scratch, "batch")
    I.write_table(load(spark, sf01, "race_results"), store, ["Year"])
    before = sorted((d, sorted(f)) for d, _, f in os.walk(store))
    feed = load(spark, sf01, "round_feed")
    now = I.replace_store(spark, I.read_store(spark, store), batch, feed)
    assert _rows(now) == _rows(I.replace(load(spark, sf01, "race_results"), feed))
    assert sorted((d, sorted(f)) for d, _, f in os.walk(store)) == before
    assert I.read_store(spark, batch).count() == I.latest_fetch_rows(feed).count()


def test_replaced_rounds_are_read_from_the_store_later(spark, sf001, scratch):
    store, out = os.path.join(scratch, "store"), os.path.join(scratch, "out")
    results, feed = load(spark, sf001, "race_results"), load(spark, sf001, "round_feed")
    expected = _rows(I.replace(results, feed))
    I.round_replace(spark, sf001, out=out)
    assert _rows(I.read_store(spark, out)) == expected
    I.write_table(results, store, ["Year"])
    # A made-up older version of the same rounds, which the second batch replaces.
    I.replace_rounds(spark, store, feed.withColumn("Status", F.lit("older")))
    I.replace_rounds(spark, store, feed)
    assert _rows(I.read_store(spark, store)) == expected


def test_ingest_reports_added_rounds(spark, sf01, scratch):
    out = os.path.join(scratch, "ingest")
    table = I.round_ingest(spark, sf01, out=out)
    report = spark.read.parquet(os.path.join(out, "added_rounds"))
    added = table.count() - load(spark, sf01, "race_results").count()
    assert report.count() > 0 and report.agg(F.sum("Rows")).first()[0] == added
