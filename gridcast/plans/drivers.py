"""Driver tables: roster reference, career statistics and trailing form.

Driver-level windows are partitioned by (Series, DriverName): one window
partition holds one driver's career, a few hundred sessions at most, however
many championships the tables hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import position_number
from gridcast.operators import rolling_mean
from gridcast.plans.results import CLASSIFIED_BASE, classified, classified_from_latest, latest_cte, latest_results
from gridcast.schemas import CURRENT_SEASON
from gridcast.sources import load, read_back, run_dir

# Total order of a competitor's results: season, round, race before sprint,
# place, car number; race name and code make it total for repeated rows.
RESULT_ORDER = ["Year", "Round", "IsSprint", "Position", "DriverNumber", "RaceName", "DriverCode"]
RESULT_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in RESULT_ORDER)


def result_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in RESULT_ORDER]


# ---------------------------------------------------------------------------
# Core transforms
# ---------------------------------------------------------------------------


def career_stats(results: DataFrame) -> DataFrame:
    """Career statistics per (Series, DriverName) over every stored race and sprint."""
    return career_stats_from_latest(latest_results(results))


def career_stats_from_latest(latest: DataFrame) -> DataFrame:
    """:func:`career_stats` of rows already reduced to the latest fetch."""
    latest = latest.withColumn("Position", position_number("Position"))
    return latest.groupBy("Series", "DriverName").agg(
        F.avg("Position").alias("AvgFinishPosition"),
        F.median("Position").alias("MedianFinishPosition"),
        F.min("Position").alias("BestFinish"),
        F.avg("GridPosition").alias("AvgGridPosition"),
        F.coalesce(F.sum("Points"), F.lit(0.0)).alias("TotalPoints"),
        F.avg("Points").alias("AvgPointsPerRace"),
        F.count(F.lit(1)).alias("RacesCompleted"),
    )


def attach_career_stats(finishes: DataFrame, stats: DataFrame) -> DataFrame:
    """Classified finishes with the driver's career statistics looked up by name."""
    return finishes.join(
        stats.select("Series", "DriverName", "AvgFinishPosition", "AvgGridPosition", "TotalPoints", "BestFinish"),
        ["Series", "DriverName"], "left",
    ).select("Series", "Year", "Round", "RaceName", "DriverCode", "DriverName",
             "AvgFinishPosition", "AvgGridPosition", "TotalPoints", "BestFinish")


def reference(drivers: DataFrame, season: int = CURRENT_SEASON, defending_code: str | None = None) -> DataFrame:
    """Canonical driver table with rookie and champion flags (1/0, 0 when the input is null)."""
    def flag(cond: Column) -> Column:
        return F.coalesce(cond.cast("int"), F.lit(0))

    defending = F.col("code") == F.lit(defending_code) if defending_code is not None else F.lit(False)
    return drivers.select(
        "Series",
        F.col("number").alias("DriverNumber"),
        F.col("code").alias("DriverCode"),
        F.col("name").alias("DriverName"),
        F.col("team").alias("Team"),
        F.col("championships").alias("PreviousChampionships"),
        F.col("rookie_year").alias("RookieYear"),
        flag(F.col("rookie_year") == season).alias("IsRookie"),
        flag(F.col("rookie_year") == season - 1).alias("WasRookie"),
        flag(F.col("championships") > 0).alias("IsChampion"),
        flag(defending).alias("IsDefendingChampion"),
    )


def roster_listing(drivers: DataFrame) -> DataFrame:
    """Roster ordered by team ignoring case, then name, then number."""
    order = Window.partitionBy("Series").orderBy(F.lower("team"), "name", "number")
    return drivers.select(
        "Series", F.col("code").alias("DriverCode"), F.col("name").alias("DriverName"),
        F.col("team").alias("Team"), F.row_number().over(order).alias("Ordinal"),
    )


def rolling_form(finishes: DataFrame, past_only: bool = False) -> DataFrame:
    """Trailing means of place, grid, points and places gained over 3, 5 and 10 results.

    The current result is part of its own window, as the model was trained;
    ``past_only`` ends every window at the previous result instead, so a
    feature never sees the result it is used to predict.
    """
    part, order = ["Series", "DriverName"], result_order()
    base = finishes.withColumn("PositionsGained", F.col("GridPosition") - F.col("Position"))
    specs = [("Position", 3), ("Position", 5), ("Position", 10), ("GridPosition", 3), ("GridPosition", 5),
             ("Points", 3), ("Points", 5), ("PositionsGained", 3), ("PositionsGained", 5)]
    rolled = base.withColumns({f"{c}_Rolling_{w}": rolling_mean(c, part, order, w, past_only) for c, w in specs})
    return rolled.select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "DriverName",
        "Position_Rolling_3", "Position_Rolling_5", "Position_Rolling_10",
        "GridPosition_Rolling_3", "GridPosition_Rolling_5", "Points_Rolling_3", "Points_Rolling_5",
        "PositionsGained", "PositionsGained_Rolling_3", "PositionsGained_Rolling_5",
        F.col("Position_Rolling_3").alias("RecentForm"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def driver_career_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Career statistics per driver name, written as the driver statistics table."""
    table = career_stats(load(spark, root, "race_results"))
    return read_back(spark, table, out or run_dir(spark, "driver_stats"))


def driver_stats_join(spark: SparkSession, root: str) -> DataFrame:
    """Every classified finish with the driver's career statistics."""
    latest = latest_results(load(spark, root, "race_results"))
    return attach_career_stats(classified_from_latest(latest), career_stats_from_latest(latest))


def driver_reference(spark: SparkSession, root: str, season: int = CURRENT_SEASON,
                     defending_code: str | None = None, out: str | None = None) -> DataFrame:
    """Canonical driver table from the roster records, written as the driver reference table."""
    table = reference(load(spark, root, "drivers"), season, defending_code)
    return read_back(spark, table, out or run_dir(spark, "driver_reference"))


def drivers_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Roster listing ordered by team name ignoring case, then driver name."""
    return roster_listing(load(spark, root, "drivers"))


def driver_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Trailing form of each driver over the last 3, 5 or 10 classified results."""
    return rolling_form(classified(load(spark, root, "race_results")))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB dialect)
# ---------------------------------------------------------------------------

CAREER_STATS_CTE = """stats AS (
  SELECT Series, DriverName,
         avg(pos) AS AvgFinishPosition, median(pos) AS MedianFinishPosition, min(pos) AS BestFinish,
         avg(GridPosition) AS AvgGridPosition, coalesce(sum(Points), 0) AS TotalPoints,
         avg(Points) AS AvgPointsPerRace, count(*) AS RacesCompleted
  FROM (SELECT *, try_cast(trim(Position) AS DOUBLE) AS pos FROM latest) GROUP BY Series, DriverName)"""

DRIVER_CAREER_STATS_SQL = f"WITH {latest_cte()},\n{CAREER_STATS_CTE}\nSELECT * FROM stats"

DRIVER_STATS_JOIN_SQL = CLASSIFIED_BASE + ",\n" + CAREER_STATS_CTE + """
SELECT v.Series, v.Year, v.Round, v.RaceName, v.DriverCode, v.DriverName,
       s.AvgFinishPosition, s.AvgGridPosition, s.TotalPoints, s.BestFinish
FROM valid v LEFT JOIN stats s ON v.Series = s.Series AND v.DriverName = s.DriverName"""

DRIVER_REFERENCE_SQL = """SELECT Series, number AS DriverNumber, code AS DriverCode, name AS DriverName,
       team AS Team, championships AS PreviousChampionships, rookie_year AS RookieYear,
       coalesce((rookie_year = 2026)::INT, 0) AS IsRookie,
       coalesce((rookie_year = 2025)::INT, 0) AS WasRookie,
       coalesce((championships > 0)::INT, 0) AS IsChampion,
       0 AS IsDefendingChampion
FROM drivers"""

DRIVERS_BY_TEAM_SQL = """SELECT Series, code AS DriverCode, name AS DriverName, team AS Team,
       row_number() OVER (PARTITION BY Series ORDER BY lower(team), name, number) AS Ordinal
FROM drivers"""


def _roll_sql(col: str, rows: int) -> str:
    return (f"avg({col}) OVER (PARTITION BY Series, DriverName ORDER BY {RESULT_ORDER_SQL} "
            f"ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)")


DRIVER_ROLLING_SQL = CLASSIFIED_BASE + f""",
g AS (SELECT *, GridPosition - Position AS PositionsGained FROM valid)
SELECT Series, Year, Round, RaceName, DriverCode, DriverName,
       {_roll_sql('Position', 3)} AS Position_Rolling_3,
       {_roll_sql('Position', 5)} AS Position_Rolling_5,
       {_roll_sql('Position', 10)} AS Position_Rolling_10,
       {_roll_sql('GridPosition', 3)} AS GridPosition_Rolling_3,
       {_roll_sql('GridPosition', 5)} AS GridPosition_Rolling_5,
       {_roll_sql('Points', 3)} AS Points_Rolling_3,
       {_roll_sql('Points', 5)} AS Points_Rolling_5,
       PositionsGained,
       {_roll_sql('PositionsGained', 3)} AS PositionsGained_Rolling_3,
       {_roll_sql('PositionsGained', 5)} AS PositionsGained_Rolling_5,
       {_roll_sql('Position', 3)} AS RecentForm
FROM g"""
