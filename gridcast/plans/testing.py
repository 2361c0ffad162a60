"""Pre-season testing measures.

Per driver and season: best lap, laps run, pace rank, pace normalised to the
field's spread and reliability relative to the busiest driver. The per-field
windows span one season's testing field (two dozen drivers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.sources import load, read_back, run_dir


def testing_measures(laps: DataFrame) -> DataFrame:
    """One row per (Series, Year, Driver) with pace rank, normalised pace and reliability."""
    # Hash-aggregate the laps with the team as a key, then fold the few rows per driver.
    per_team = laps.groupBy("Series", "Year", "Driver", "Team").agg(
        F.min("LapTime").alias("BestLapTime"), F.count(F.lit(1)).alias("LapsCompleted"))
    per_driver = per_team.groupBy("Series", "Year", "Driver").agg(
        F.min("Team").alias("Team"),
        F.min("BestLapTime").alias("BestLapTime"),
        F.sum("LapsCompleted").alias("LapsCompleted"),
    )
    field = Window.partitionBy("Series", "Year")
    rank = Window.partitionBy("Series", "Year").orderBy(F.col("BestLapTime").asc_nulls_last(), "Driver")
    lo, hi = F.min("BestLapTime").over(field), F.max("BestLapTime").over(field)
    return per_driver.select(
        "Series", "Year", "Driver", "Team", "BestLapTime", "LapsCompleted",
        F.row_number().over(rank).alias("TestingPaceRank"),
        (1 - F.try_divide(F.col("BestLapTime") - lo, F.when(hi != lo, hi - lo))).alias("NormalizedPace"),
        (F.col("LapsCompleted") / F.max("LapsCompleted").over(field)).alias("ReliabilityScore"),
    )


def neutral_testing(drivers: DataFrame) -> DataFrame:
    """Neutral testing measures for a season without testing: rank by car number, fixed values."""
    order = Window.partitionBy("Series").orderBy("number", "code")
    return drivers.select(
        "Series", F.col("name").alias("Driver"), F.col("team").alias("Team"),
        F.row_number().over(order).alias("TestingPaceRank"),
        F.lit(0.5).alias("NormalizedPace"), F.lit(1.0).alias("ReliabilityScore"),
        F.lit(100).cast("bigint").alias("LapsCompleted"),
    )


def testing_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Testing measures per driver and season, written as the testing feature table."""
    table = testing_measures(load(spark, root, "testing_laps"))
    return read_back(spark, table, out or run_dir(spark, "testing_features"), ["Year"])


def testing_placeholder(spark: SparkSession, root: str) -> DataFrame:
    """Neutral testing features for the current roster."""
    return neutral_testing(load(spark, root, "drivers"))


TESTING_FEATURES_SQL = """WITH d AS (SELECT Series, Year, Driver, min(Team) AS Team, min(LapTime) AS BestLapTime,
                  count(*) AS LapsCompleted FROM testing_laps GROUP BY ALL)
SELECT Series, Year, Driver, Team, BestLapTime, LapsCompleted,
       row_number() OVER (PARTITION BY Series, Year ORDER BY BestLapTime ASC NULLS LAST, Driver) AS TestingPaceRank,
       CASE WHEN max(BestLapTime) OVER w = min(BestLapTime) OVER w THEN NULL
            ELSE 1 - (BestLapTime - min(BestLapTime) OVER w) / (max(BestLapTime) OVER w - min(BestLapTime) OVER w)
       END AS NormalizedPace,
       LapsCompleted / max(LapsCompleted) OVER w AS ReliabilityScore
FROM d WINDOW w AS (PARTITION BY Series, Year)"""

TESTING_PLACEHOLDER_SQL = """SELECT Series, name AS Driver, team AS Team,
       row_number() OVER (PARTITION BY Series ORDER BY number, code) AS TestingPaceRank,
       0.5 AS NormalizedPace, 1.0 AS ReliabilityScore, 100 AS LapsCompleted
FROM drivers"""
