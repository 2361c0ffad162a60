"""Reports on form: careers by driver code, race pace, wet races, and rounds worth fetching again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import date_value, is_sprint_name, position_number, sprint_format
from gridcast.plans.calendar import DEFAULT_TODAY
from gridcast.plans.laps import classify_from_laps
from gridcast.plans.results import classified, latest_results
from gridcast.sources import checkpointed, load

ROUND = ["Series", "Year", "Round"]


def careers_by_code(results: DataFrame) -> DataFrame:
    """Career statistics per (Series, DriverCode), whatever spellings of the name are stored."""
    latest = latest_results(results).withColumn("Position", position_number("Position"))
    # The newest round wins, and of its names the smallest: a race and its sprint may differ.
    newest = latest.groupBy("Series", "DriverCode", "Year", "Round").agg(F.min("DriverName").alias("name")).groupBy(
        "Series", "DriverCode").agg(F.max_by("name", F.struct("Year", "Round")).alias("DriverName"))
    stats = latest.groupBy("Series", "DriverCode").agg(
        F.count_distinct("DriverName").alias("Names"),
        F.avg("Position").alias("AvgFinishPosition"), F.median("Position").alias("MedianFinishPosition"),
        F.min("Position").alias("BestFinish"), F.avg("GridPosition").alias("AvgGridPosition"),
        F.coalesce(F.sum("Points"), F.lit(0.0)).alias("TotalPoints"), F.avg("Points").alias("AvgPointsPerRace"),
        F.count(F.lit(1)).alias("RacesCompleted"))
    return stats.join(newest, ["Series", "DriverCode"]).select(
        "Series", "DriverCode", "DriverName", *[c for c in stats.columns if c not in ("Series", "DriverCode")])


def clean_laps(laps: DataFrame) -> DataFrame:
    """Race laps at full pace: timed, under green, not deleted, without a stop on them or the lap before."""
    race = laps.where("Session = 'R'").dropDuplicates([*ROUND, "Driver", "LapNumber"])
    order = Window.partitionBy(*ROUND, "Driver").orderBy("LapNumber")
    before = F.when(F.lag("LapNumber").over(order) == F.col("LapNumber") - 1, F.lag("PitInTime").over(order))
    timed = race.withColumn("before", before)
    return timed.where("LapTime > 0 and not isnan(LapTime) and LapTime < double('infinity') and LapNumber > 1 and TrackStatus = '1'"
                       " and not coalesce(Deleted, false) and PitInTime is null and before is null").drop("before")


def pace_ranking(laps: DataFrame) -> DataFrame:
    """Every car's median clean lap, its gap to the race's fastest, and where the car finished."""
    pace = clean_laps(laps).groupBy(*ROUND, F.col("Driver").alias("DriverCode")).agg(
        F.count(F.lit(1)).alias("CleanLaps"), F.median("LapTime").alias("MedianLap"))
    race = Window.partitionBy(*ROUND)
    finish = classify_from_laps(laps, ("R",)).select(*ROUND, "DriverCode", F.col("Position").cast("int").alias("Position"))
    return pace.withColumns({
        "GapPercent": 100 * (F.col("MedianLap") / F.min("MedianLap").over(race) - 1),
        "PaceRank": F.row_number().over(race.orderBy("MedianLap", "DriverCode")),
    }).join(finish, [*ROUND, "DriverCode"], "left").select(
        *ROUND, "DriverCode", "CleanLaps", "MedianLap", "GapPercent", "PaceRank", "Position")


def wet_races(laps: DataFrame) -> DataFrame:
    """(Series, Year, Round, Wet) of every race with laps on a known tyre: wet if most ran on rain tyres."""
    tyre = F.upper(F.trim("Compound"))
    known = laps.where("Session = 'R'").groupBy(*ROUND, "Driver", "LapNumber").agg(F.max(tyre).alias("tyre")).where("tyre <> ''")
    return known.groupBy(*ROUND).agg((2 * F.count_if(F.col("tyre").isin("INTERMEDIATE", "WET")) > F.count(F.lit(1))).alias("Wet"))


def rain_effect(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Each driver's finishes and places gained in wet and in dry races."""
    races = classified(results).where("not IsSprint").join(wet_races(laps), ROUND)

    def mean(value: Column, wet: bool) -> Column:
        return F.avg(F.when(F.col("Wet") == wet, value))

    gain = F.col("GridPosition") - F.col("Position")
    return races.groupBy("Series", "DriverCode").agg(
        F.count_if("Wet").alias("WetRaces"), F.count_if(~F.col("Wet")).alias("DryRaces"),
        mean(F.col("Position"), True).alias("WetAvgPosition"), mean(F.col("Position"), False).alias("DryAvgPosition"),
        mean(gain, True).alias("WetAvgGain"), mean(gain, False).alias("DryAvgGain"),
    ).withColumn("RainEffect", F.col("DryAvgPosition") - F.col("WetAvgPosition"))


def audited_rounds(calendar: DataFrame, results: DataFrame, quali: DataFrame, laps: DataFrame,
                   today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Past rounds with the numbers of their stored rows, and whether they contradict the laps or lack something."""
    stored = latest_results(results).select(
        *ROUND, "DriverCode", is_sprint_name("RaceName").alias("sprint"), position_number("Position").alias("place"))
    raced = checkpointed(classify_from_laps(laps)).select(
        *ROUND, "DriverCode", is_sprint_name("RaceName").alias("sprint"), F.col("Position").cast("double").alias("lap_place"))
    cars = stored.groupBy(*ROUND).agg(F.count_if(~F.col("sprint")).alias("RaceCars"), F.count_if("sprint").alias("SprintCars"))
    tried = quali.groupBy(*ROUND).agg(F.count_distinct("DriverCode").alias("QualiCars"))
    key = [*ROUND, "DriverCode", "sprint"]
    missing = raced.join(stored, key, "left_anti").groupBy(*ROUND).agg(F.count(F.lit(1)).alias("MissingCars"))
    moved = stored.join(raced, key).where("place <> lap_place").groupBy(*ROUND).agg(F.count(F.lit(1)).alias("OrderConflicts"))
    rounds = calendar.where(date_value("date") < F.lit(today)).select(
        "Series", "Year", F.col("round").alias("Round"), F.col("name").alias("RaceName"), sprint_format("format").alias("due"))
    for part in (cars, tried, missing, moved):
        rounds = rounds.join(part, ROUND, "left")
    counts = ["RaceCars", "SprintCars", "QualiCars", "MissingCars", "OrderConflicts"]
    return rounds.na.fill(0, counts).select(*ROUND, "RaceName", *counts, F.expr(
        "RaceCars = 0 or QualiCars = 0 or MissingCars > 0 or OrderConflicts > 0 or (due and SprintCars = 0)").alias("FetchAgain"))


def driver_career_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Career statistics of every driver code."""
    return careers_by_code(load(spark, root, "race_results"))


def race_pace(spark: SparkSession, root: str) -> DataFrame:
    """Pace ranking of every race."""
    return pace_ranking(load(spark, root, "laps"))


def wet_race_form(spark: SparkSession, root: str) -> DataFrame:
    """What rain does to every driver's results."""
    return rain_effect(load(spark, root, "race_results"), load(spark, root, "laps"))


def round_audit(spark: SparkSession, root: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Which past rounds should be fetched again."""
    return audited_rounds(load(spark, root, "calendar"), load(spark, root, "race_results"),
                          load(spark, root, "quali_results"), load(spark, root, "laps"), today)


# SQL statements (DuckDB dialect)

WET_RACE_FORM_SQL = """WITH l AS (SELECT Series, Year, Round, Driver, LapNumber, max(upper(trim(Compound))) AS tyre
  FROM laps WHERE Session = 'R' GROUP BY ALL HAVING tyre <> ''),
w AS (SELECT Series, Year, Round, 2 * count(*) FILTER (tyre IN ('INTERMEDIATE', 'WET')) > count(*) AS wet FROM l GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY Series, Year, Round, RaceName, DriverCode ORDER BY FetchedAt DESC,
        Position NULLS LAST, Points NULLS LAST, Team NULLS LAST) AS k FROM race_results),
r AS (SELECT n.*, try_cast(trim(Position) AS DOUBLE) AS p, wet FROM n JOIN w USING (Series, Year, Round)
      WHERE k = 1 AND NOT contains(lower(RaceName), 'sprint') AND try_cast(trim(Position) AS DOUBLE) BETWEEN 1 AND 20)
SELECT Series, DriverCode, count(*) FILTER (wet) AS WetRaces, count(*) FILTER (NOT wet) AS DryRaces,
       avg(p) FILTER (wet) AS WetAvgPosition, avg(p) FILTER (NOT wet) AS DryAvgPosition,
       avg(GridPosition - p) FILTER (wet) AS WetAvgGain, avg(GridPosition - p) FILTER (NOT wet) AS DryAvgGain,
       avg(p) FILTER (NOT wet) - avg(p) FILTER (wet) AS RainEffect
FROM r GROUP BY ALL"""

RACE_PACE_SQL = """WITH l AS (SELECT DISTINCT ON (Series, Year, Round, Driver, LapNumber) * FROM laps WHERE Session = 'R'),
c AS (SELECT l.* FROM l LEFT JOIN l b ON l.Series = b.Series AND l.Year = b.Year AND l.Round = b.Round
        AND l.Driver = b.Driver AND b.LapNumber = l.LapNumber - 1
      WHERE l.LapTime > 0 AND NOT isnan(l.LapTime) AND l.LapNumber > 1 AND l.TrackStatus = '1'
        AND l.Deleted IS NOT TRUE AND l.PitInTime IS NULL AND b.PitInTime IS NULL),
m AS (SELECT Series, Year, Round, Driver AS DriverCode, count(*) AS CleanLaps, median(LapTime) AS MedianLap FROM c GROUP BY ALL)
SELECT *, 100 * (MedianLap / min(MedianLap) OVER r - 1) AS GapPercent,
       row_number() OVER (PARTITION BY Series, Year, Round ORDER BY MedianLap, DriverCode) AS PaceRank
FROM m WINDOW r AS (PARTITION BY Series, Year, Round)"""
