"""Classifications derived from lap timing.

A timing export has one row per car and lap. The classification of a race
or sprint follows from it: laps completed (more is better), then the session
clock at the last lap (earlier is better). Every per-car measure is an
aggregate (``max``, ``max_by``, ``min_by``) with numeric buffers, so each map
task folds its laps into one row per car by hash aggregation before the
shuffle, and repeated lap rows cannot change any result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import is_sprint_name, points_for_place
from gridcast.schemas import RESULTS
from gridcast.sources import load, read_back, run_dir

SESSION_KEY = ["Series", "Year", "Round", "Session"]


def _car_measures(laps: DataFrame) -> DataFrame:
    """Per car and session: laps completed, total time, start position, last non-null number and team.

    Two steps keep the large input on hash aggregation. Step one groups laps
    by car, session and the car's text attributes (number, team, venue
    name) with numeric buffers only, so each map task folds its laps without
    sorting them. Step two works on those few rows per car and picks, for
    each text attribute, the value whose last lap is the highest.
    """
    per_value = laps.groupBy(*SESSION_KEY, "Driver", "RaceName", "DriverNumber", "Team").agg(
        F.max("LapNumber").alias("last_lap"),
        F.max_by("Time", "LapNumber").alias("last_time"),
        F.min(F.when(F.col("Position").isNotNull(), F.col("LapNumber"))).alias("first_pos_lap"),
        F.min_by("Position", F.when(F.col("Position").isNotNull(), F.col("LapNumber"))).alias("first_pos"),
    )

    def last_non_null(col: str) -> F.Column:
        return F.max_by(col, F.when(F.col(col).isNotNull(), F.col("last_lap")))

    return per_value.groupBy(*SESSION_KEY, "Driver").agg(
        F.max("RaceName").alias("RaceName"),
        F.max("last_lap").alias("LapsCompleted"),
        F.max_by("last_time", "last_lap").alias("TotalTime"),
        last_non_null("DriverNumber").alias("DriverNumber"),
        last_non_null("Team").alias("Team"),
        F.min_by("first_pos", "first_pos_lap").alias("GridPosition"),
    )


def classify_from_laps(laps: DataFrame, sessions: tuple[str, ...] = ("R", "S")) -> DataFrame:
    """One classified row per car and race or sprint session.

    Position is 1..n by laps completed (desc), total time (asc, nulls last),
    then driver code. GridPosition is the running order on the first lap
    that has one. DriverNumber and Team are the last non-null values.
    """
    per_car = _car_measures(laps.where(F.col("Session").isin(*sessions)))
    order = Window.partitionBy(*SESSION_KEY).orderBy(
        F.col("LapsCompleted").desc(), F.col("TotalTime").asc_nulls_last(), F.col("Driver")
    )
    placed = per_car.withColumn("Position", F.row_number().over(order))
    return placed.select(
        *SESSION_KEY,
        F.when(F.col("Session") == "S", F.concat("RaceName", F.lit(" - Sprint")))
        .otherwise(F.col("RaceName")).alias("RaceName"),
        F.col("Driver").alias("DriverCode"),
        "DriverNumber", "Team", "LapsCompleted", "TotalTime", "GridPosition", "Position",
        points_for_place("Position").alias("Points"),
        F.lit("Finished").alias("Status"),
    )


def _as_stored_rows(derived: DataFrame) -> DataFrame:
    """Lap-derived classification rows in the stored-results layout (place as text, no time, no fetch)."""
    return derived.select(
        "Series", "Year", "RaceName", "Round", "DriverNumber", "DriverCode", "DriverName", "Team",
        "GridPosition", F.col("Position").cast("string").alias("Position"), "Points", "Status",
        F.lit(None).cast("string").alias("Time"), F.lit(None).cast("timestamp").alias("FetchedAt"),
    )


def replace_sprints(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Stored non-sprint rows unchanged plus sprint rows rebuilt from sprint laps.

    A rebuilt row takes its driver name from the kept rows of the same
    Series, Year, Round and code (smallest, if several), else null.
    """
    kept = results.where(~is_sprint_name("RaceName"))
    names = kept.groupBy("Series", "Year", "Round", "DriverCode").agg(F.min("DriverName").alias("DriverName"))
    sprints = classify_from_laps(laps, ("S",)).join(names, ["Series", "Year", "Round", "DriverCode"], "left")
    return kept.select(*RESULTS.fieldNames()).unionByName(_as_stored_rows(sprints))


def append_missing_sprints(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Stored rows unchanged plus lap-derived sprint rows for rounds whose sprint is not stored.

    A round's sprint counts as stored when any stored row of the same Series,
    Year and Round is a sprint row. Applied again to its own output, it adds
    nothing.
    """
    stored = results.where(is_sprint_name("RaceName")).select("Series", "Year", "Round").distinct()
    names = results.where(~is_sprint_name("RaceName")).groupBy("Series", "Year", "Round", "DriverCode") \
        .agg(F.min("DriverName").alias("DriverName"))
    derived = classify_from_laps(laps, ("S",)).join(stored, ["Series", "Year", "Round"], "left_anti") \
        .join(names, ["Series", "Year", "Round", "DriverCode"], "left")
    return results.select(*RESULTS.fieldNames()).unionByName(_as_stored_rows(derived))


def sprint_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored results plus the lap-derived sprints of rounds with no stored sprint, written as the new table."""
    table = append_missing_sprints(load(spark, root, "race_results"), load(spark, root, "laps"))
    return read_back(spark, table, out or run_dir(spark, "race_results"), ["Year"])


def lap_race_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classification of every race and sprint from its laps, written partitioned by series and season."""
    table = classify_from_laps(load(spark, root, "laps"))
    return read_back(spark, table, out or run_dir(spark, "lap_race_results"), ["Series", "Year"])


def sprint_replace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored results with every sprint rebuilt from its laps, written as the new results table."""
    table = replace_sprints(load(spark, root, "race_results"), load(spark, root, "laps"))
    return read_back(spark, table, out or run_dir(spark, "race_results"), ["Year"])


# SQL statements (DuckDB dialect)

_POINTS_CASE = ("CASE Position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 "
                "WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 "
                "WHEN 10 THEN 1 ELSE 0 END::DOUBLE")

_CLASSIFY_CTE = """l AS (SELECT DISTINCT * FROM laps WHERE Session IN ({sessions})),
c AS (SELECT Series, Year, Round, Session, Driver, max(RaceName) AS RaceName,
             max(LapNumber) AS LapsCompleted, arg_max(Time, LapNumber) AS TotalTime,
             arg_max(DriverNumber, LapNumber) FILTER (WHERE DriverNumber IS NOT NULL) AS DriverNumber,
             arg_max(Team, LapNumber) FILTER (WHERE Team IS NOT NULL) AS Team,
             arg_min(Position, LapNumber) FILTER (WHERE Position IS NOT NULL) AS GridPosition
      FROM l GROUP BY Series, Year, Round, Session, Driver),
p AS (SELECT *, row_number() OVER (PARTITION BY Series, Year, Round, Session
                                   ORDER BY LapsCompleted DESC, TotalTime ASC NULLS LAST, Driver) AS Position
      FROM c),
cls AS (SELECT Series, Year, Round, Session,
               CASE WHEN Session = 'S' THEN RaceName || ' - Sprint' ELSE RaceName END AS RaceName,
               Driver AS DriverCode, DriverNumber, Team, LapsCompleted, TotalTime, GridPosition,
               Position, """ + _POINTS_CASE + """ AS Points, 'Finished' AS Status FROM p)"""

LAP_RACE_RESULTS_SQL = "WITH " + _CLASSIFY_CTE.format(sessions="'R', 'S'") + "\nSELECT * FROM cls"

SPRINT_REPLACE_SQL = "WITH " + _CLASSIFY_CTE.format(sessions="'S'") + """,
kept AS (SELECT * FROM race_results WHERE NOT coalesce(contains(lower(RaceName), 'sprint'), false)),
names AS (SELECT Series, Year, Round, DriverCode, min(DriverName) AS DriverName FROM kept GROUP BY ALL)
SELECT * FROM kept
UNION ALL
SELECT cls.Series, cls.Year, cls.RaceName, cls.Round, cls.DriverNumber, cls.DriverCode, names.DriverName,
       cls.Team, cls.GridPosition, CAST(cls.Position AS VARCHAR), cls.Points, cls.Status,
       NULL::VARCHAR, NULL::TIMESTAMPTZ
FROM cls LEFT JOIN names ON cls.Series = names.Series AND cls.Year = names.Year
                        AND cls.Round = names.Round AND cls.DriverCode = names.DriverCode"""

SPRINT_APPEND_SQL = "WITH " + _CLASSIFY_CTE.format(sessions="'S'") + """,
stored AS (SELECT DISTINCT Series, Year, Round FROM race_results
           WHERE coalesce(contains(lower(RaceName), 'sprint'), false)),
names AS (SELECT Series, Year, Round, DriverCode, min(DriverName) AS DriverName FROM race_results
          WHERE NOT coalesce(contains(lower(RaceName), 'sprint'), false) GROUP BY ALL)
SELECT * FROM race_results
UNION ALL
SELECT cls.Series, cls.Year, cls.RaceName, cls.Round, cls.DriverNumber, cls.DriverCode, names.DriverName,
       cls.Team, cls.GridPosition, CAST(cls.Position AS VARCHAR), cls.Points, cls.Status,
       NULL::VARCHAR, NULL::TIMESTAMPTZ
FROM cls ANTI JOIN stored ON cls.Series = stored.Series AND cls.Year = stored.Year AND cls.Round = stored.Round
LEFT JOIN names ON cls.Series = names.Series AND cls.Year = names.Year
               AND cls.Round = names.Round AND cls.DriverCode = names.DriverCode"""
