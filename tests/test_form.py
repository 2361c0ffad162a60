"""Form reports against SQL and small worked examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridcast.functions import duration_seconds, json_value, position_number
from gridcast.operators import fill_with_group_median
from gridcast.plans import form
from gridcast.schemas import RESULTS
from tests.oracle import assert_matches_sql


def test_wet_races_match_sql(spark, sf001):
    assert_matches_sql(form.wet_race_form(spark, sf001), sf001, form.WET_RACE_FORM_SQL)


def test_race_pace_matches_sql(spark, sf001):
    pace = form.race_pace(spark, sf001)
    assert_matches_sql(pace.drop("Position"), sf001, form.RACE_PACE_SQL)
    assert pace.where("Position is null").count() == 0


def test_careers_ignore_the_spelling_of_names(spark, sf001):
    results = spark.read.schema(RESULTS).parquet(f"{sf001}/race_results.parquet")
    respelled = results.withColumn("DriverName", F.concat("DriverName", F.col("Year").cast("string")))
    kept = [c for c in form.careers_by_code(results).columns if c not in ("DriverName", "Names")]
    a, b = form.careers_by_code(results).select(*kept), form.careers_by_code(respelled).select(*kept)
    assert a.count() == results.select("Series", "DriverCode").distinct().count()
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_audit_flags_what_is_missing(spark, sf001):
    audit = form.round_audit(spark, sf001)
    assert audit.where("not FetchAgain and (RaceCars = 0 or QualiCars = 0 or MissingCars + OrderConflicts > 0)").count() == 0
    assert audit.where("FetchAgain").count() > 0 and audit.groupBy("Series", "Year", "Round").count().where("count > 1").count() == 0
    assert form.round_audit(spark, sf001, dt.date(2000, 1, 1)).count() == 0


def test_strict_readings_of_text(spark):
    # Made-up odd texts.
    rows = [("7", 7.0), (" 7.0 ", 7.0), ("7d", None), ("NaN", None), ("Infinity", None), ("", None), ("DNF", None), (None, None)]
    df = spark.createDataFrame(rows, "text string, want double")
    assert df.where(~position_number("text").eqNullSafe(F.col("want"))).count() == 0
    times = spark.createDataFrame([("0 days 00:01:29.708000", 89.708), ("0 days 1:01:29", None), ("NaT", None)], df.schema)
    assert times.where(~duration_seconds("text").eqNullSafe(F.col("want"))).count() == 0
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} x', '{"a": 1}, "x": 1', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}] x',
             '{"a": 1}}', '{"a": 1', "", None, '{"a": 1}], "b": ["x"']
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").where(
        F.try_variant_get(json_value("t"), "$.a", "int") == 1).select("i").collect()
    assert {r["i"] for r in found} == {0, 1}


def test_empty_groups_get_the_median_of_all_values(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (1, 1.0), (2, 9.0), (3, None)], "g int, x double")
    filled = fill_with_group_median(df, ["g"], ["x"], fill_empty_groups=True)
    assert filled.where("g = 3").first()["x"] == 1.0
