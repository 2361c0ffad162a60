"""Hot keys: one key holding most rows is combined before the shuffle and still gives exact results."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.operators import latest_per_key
from gridcast.plans.laps import classify_from_laps
from gridcast.schemas import LAPS, RESULT_KEY


def test_hot_copy_group_is_combined_map_side(spark):
    # Made-up results: one key fetched 150,000 times among 200,000 rows.
    n = 200_000
    ids = spark.range(n)
    hot = F.col("id") < 150_000
    rows = ids.select(
        F.lit(1).cast("bigint").alias("Series"), F.lit(2026).alias("Year"),
        F.when(hot, F.lit("Hot Grand Prix")).otherwise(F.concat(F.lit("GP "), (F.col("id") % 997).cast("string")))
        .alias("RaceName"),
        F.when(hot, F.lit(1)).otherwise((F.col("id") % 13).cast("int")).alias("Round"),
        F.lit("7").alias("DriverNumber"),
        F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 5000).cast("string")))
        .alias("DriverCode"),
        F.lit("Name").alias("DriverName"), F.lit("Team").alias("Team"), F.lit(1.0).alias("GridPosition"),
        (F.col("id") % 20 + 1).cast("string").alias("Position"), F.lit(0.0).alias("Points"),
        F.lit("Finished").alias("Status"), F.lit(None).cast("string").alias("Time"),
        F.timestamp_seconds(F.col("id")).alias("FetchedAt"),
    ).repartition(8)
    out = latest_per_key(rows, RESULT_KEY)
    hot_row = out.where("DriverCode = 'HOT'").collect()
    assert len(hot_row) == 1
    assert hot_row[0]["FetchedAt"] == rows.where("DriverCode = 'HOT'").agg(F.max("FetchedAt")).first()[0]
    assert out.count() == rows.select(*RESULT_KEY).distinct().count()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_hot_driver_laps_are_reduced_before_the_shuffle(spark):
    # Made-up laps: one car holds 90 % of all laps of a session.
    n = 100_000
    laps = spark.range(n).select(
        F.lit(1).cast("bigint").alias("Series"), F.lit(2026).alias("Year"), F.lit(1).alias("Round"),
        F.lit("R").alias("Session"), F.lit("Hot Grand Prix").alias("RaceName"),
        F.when(F.col("id") < 90_000, F.lit("HOT")).otherwise(F.concat(F.lit("D"), (F.col("id") % 19).cast("string")))
        .alias("Driver"),
        F.lit("7").alias("DriverNumber"), F.lit("T").alias("Team"),
        F.when(F.col("id") < 90_000, F.col("id") + 1).otherwise(F.floor((F.col("id") - 90_000) / 19) + 1)
        .cast("int").alias("LapNumber"), F.lit(90.0).alias("LapTime"),
        (F.col("id") * 1.0).alias("Time"), F.lit(1.0).alias("Position"), F.lit("S").alias("Compound"),
        F.lit(1.0).alias("TyreLife"), F.lit(None).cast("double").alias("PitInTime"), F.lit("1").alias("TrackStatus"),
        F.lit(False).alias("Deleted"),
    )
    assert laps.schema.fieldNames() == LAPS.fieldNames()
    out = classify_from_laps(laps)
    hot = out.where("DriverCode = 'HOT'").first()
    assert hot["LapsCompleted"] == 90_000 and hot["Position"] == 1
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
