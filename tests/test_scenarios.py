"""What-if scenario jobs against their SQL statements and hand-made requests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridcast.plans import scenarios as SC
from gridcast.schemas import SCENARIO_REQUESTS
from tests.oracle import assert_matches_sql, duck

CASES = [
    (SC.scenario_from_json, SC.SCENARIO_FROM_JSON_SQL),
    (SC.scenario_validation, SC.SCENARIO_VALIDATION_SQL),
    (SC.default_grid, SC.DEFAULT_GRID_SQL),
    (SC.scenario_features_history, SC.SCENARIO_FEATURES_HISTORY_SQL),
    (SC.scenario_features_stats, SC.SCENARIO_FEATURES_STATS_SQL),
    (SC.rank_predictions, SC.RANK_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_response_documents(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["request_id"]: json.loads(r["Response"]) for r in SC.scenario_response_json(spark, root).collect()}
    cols, rows = duck(root, SC.SCENARIO_RESPONSE_JSON_SQL)
    want = {r[0]: json.loads(r[1]) for r in rows}
    assert got.keys() == want.keys() and got
    for k in got:
        assert [sorted(x.items()) for x in got[k]] == [sorted(x.items()) for x in want[k]]


def test_validation_reasons(spark, sf001):
    from gridcast.sources import load

    drivers = load(spark, sf001, "drivers").where("Series = 1")
    codes = [r["code"] for r in drivers.orderBy("number").collect()]
    race = load(spark, sf001, "calendar").where("Year = 2026").first()["name"]
    full = {c: i + 1 for i, c in enumerate(codes)}
    t = dt.datetime(2026, 7, 1)
    # Made-up what-if requests, one per rejection reason.
    bodies = {
        1: json.dumps({"race": f"  {race.upper()} ", "grid_positions": full}),
        2: '{"race": "x", "grid',
        3: json.dumps({"race": "Nowhere Grand Prix", "grid_positions": full}),
        4: json.dumps({"race": race, "grid_positions": {}}),
        5: json.dumps({"race": race, "grid_positions": {**full, "ZZZ": 30}}),
        6: json.dumps({"race": race, "grid_positions": dict(list(full.items())[:-1])}),
        7: json.dumps({"race": race, "grid_positions": {**full, codes[1]: 1}}),
        8: json.dumps({"race": race, "grid_positions": {**full, codes[-1]: len(codes) + 1}}),
        9: json.dumps({"race": race, "grid_positions": {**full, codes[-1]: "20"}}),
        10: json.dumps([1, 2]),
    }
    req = spark.createDataFrame([(k, 1, t, b) for k, b in bodies.items()], SCENARIO_REQUESTS)
    out = {r["request_id"]: r["Reason"] for r in SC.validate(req, drivers, load(spark, sf001, "calendar")).collect()}
    assert out == {1: "ok", 2: "malformed", 3: "race", 4: "empty", 5: "code", 6: "count", 7: "duplicate",
                   8: "range", 9: "range", 10: "malformed"}


def test_final_positions_are_permutations(spark, sf01):
    ranked = SC.rank_predictions(spark, sf01)
    bad = ranked.groupBy("request_id").agg(F.count("*").alias("n"), F.max("FinalPosition").alias("m"),
                                           F.count_distinct("FinalPosition").alias("d")).where("n <> m OR n <> d")
    assert ranked.count() > 0 and bad.count() == 0


def test_new_driver_tiers(spark):
    # Made-up entries of three drivers without any race history.
    from gridcast.schemas import CALENDAR, DRIVERS, RESULTS

    entries = spark.createDataFrame(
        [(i, 1, "A Grand Prix", f"N{g}", f"New {g}", "T", 90 + g, float(g)) for i, g in enumerate([5, 10, 11])],
        "request_id long, Series long, RaceName string, DriverCode string, DriverName string, Team string, "
        "DriverNumber long, g double")
    drivers = spark.createDataFrame([], DRIVERS)
    cal = spark.createDataFrame([(1, 2026, 1, "A Grand Prix", "A", "2026-03-01", None)], CALENDAR)
    fin = SC.classified(spark.createDataFrame([], RESULTS))
    out = SC.history_features(entries, drivers, cal, fin).orderBy("GridPosition").collect()
    assert [(r["AvgFinishPosition"], r["BestFinish"], r["TotalPoints"]) for r in out] == [
        (5.0, 1.0, 100.0), (8.0, 5.0, 50.0), (14.0, 10.0, 10.0)]
