"""Backfilled history and merged corrections: laws on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.plans import history as H
from gridcast.plans.laps import classify_from_laps
from gridcast.schemas import RESULT_KEY
from gridcast.sources import load


def test_backfill_adds_lacking_sessions_once(spark, sf001):
    made = H.history_backfill(spark, sf001)
    assert made.groupBy(*RESULT_KEY).count().where("count > 1").count() == 0
    session = made.withColumn("sprint", H.is_sprint_name("RaceName")).groupBy(*H.SESSION)
    assert session.agg(F.countDistinct("Source").alias("n")).where("n > 1").count() == 0
    assert made.where("Source = 'laps'").count() > 0
    laps = load(spark, sf001, "laps")
    assert classify_from_laps(laps).join(made, RESULT_KEY[:3]).count() > 0
    again = H.backfilled(made.drop("Source"), load(spark, sf001, "round_feed"), laps)
    assert again.count() == made.count()


def test_corrections_are_reported_once(spark, sf001, scratch):
    # The store lacks the current season, so the feed adds rounds.
    store, feed = load(spark, sf001, "race_results").where("Year < 2026"), load(spark, sf001, "round_feed")
    merged = H.merge_version(spark, store, feed, scratch)
    found = H.corrections(store, merged)
    assert found.where("Change = 'added'").count() > 0
    assert H.corrections(merged, H.merge_version(spark, merged, feed, scratch)).count() == 0
    # Other ways to write the same place are no change.
    respelled = store.withColumn("Position", F.when(F.col("Position").rlike("^[0-9]+$"), F.concat(F.lit(" "), "Position", F.lit(".0 "))).otherwise(
        F.col("Position")))
    assert H.corrections(store, respelled).count() == 0
