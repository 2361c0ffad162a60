"""Calendar views: listing with status, result availability and round discovery.

Race days are UTC days. Results of a race are taken to be available three
hours after the start of its day; a fuller estimate assumes a 14:00 start,
two hours of racing and one to two hours of publishing delay. Clock inputs
(``today``, ``now``) are parameters so that every job is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import date_value, sprint_format, utc_midnight
from gridcast.schemas import CURRENT_SEASON
from gridcast.sources import load

DEFAULT_TODAY = dt.date(2026, 7, 15)
DEFAULT_NOW = dt.datetime(2026, 7, 15, 0, 0, 0)
AVAILABLE_AFTER_HOURS = 3
START_HOUR, RACE_HOURS, DELAY_MIN_HOURS, DELAY_MAX_HOURS = 14, 2, 1, 2


def _hours(h: int):
    return F.make_dt_interval(F.lit(0), F.lit(h))


def utc_instant(now: dt.datetime) -> F.Column:
    """A naive UTC datetime as a timestamp literal, whatever the session time zone."""
    return F.try_to_timestamp(F.lit(now.strftime("%Y-%m-%d %H:%M:%S") + " +0000"), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def available_at(date_text: str = "date") -> F.Column:
    """Start of the race day (UTC) plus the publishing delay of three hours."""
    return utc_midnight(date_text) + _hours(AVAILABLE_AFTER_HOURS)


def listing(calendar: DataFrame, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Calendar rows with parsed date, completed/today/upcoming status, sprint flag and labels."""
    day = date_value("date")
    t = F.lit(today)
    return calendar.select(
        "Series", "Year", F.col("round").alias("Round"), F.col("name").alias("RaceName"),
        day.alias("RaceDate"),
        F.when(day < t, "completed").when(day == t, "today").otherwise("upcoming").alias("Status"),
        sprint_format("format").alias("IsSprint"),
        F.date_format(day, "MMM dd, yyyy").alias("DateShort"),
        F.date_format(day, "MMMM dd, yyyy").alias("DateLong"),
    )


def availability(calendar: DataFrame) -> DataFrame:
    """When results of each race become available: the ingestion rule and a 17:00-18:00 estimate."""
    midnight = utc_midnight("date")
    start = midnight + _hours(START_HOUR + RACE_HOURS)
    return calendar.select(
        "Series", "Year", F.col("round").alias("Round"),
        available_at().alias("AvailableAt"),
        (start + _hours(DELAY_MIN_HOURS)).alias("EarliestAt"),
        (start + _hours(DELAY_MAX_HOURS)).alias("LatestAt"),
    )


def finished_recently(calendar: DataFrame, now: dt.datetime, season: int = CURRENT_SEASON) -> DataFrame:
    """Races of ``season`` whose day started within the three hours before ``now``."""
    midnight = utc_midnight("date")
    est = availability(calendar).select("Series", "Year", "Round", "EarliestAt", "LatestAt")
    recent = calendar.where(
        (F.col("Year") == season) & (midnight > utc_instant(now) - _hours(3)) & (midnight < utc_instant(now))
    ).select("Series", "Year", F.col("round").alias("Round"), F.col("name").alias("RaceName"))
    return recent.join(est, ["Series", "Year", "Round"]).select(
        "Series", "Round", "RaceName", "EarliestAt", "LatestAt")


def completed_rounds(calendar: DataFrame, now: dt.datetime, season: int = CURRENT_SEASON) -> DataFrame:
    """Rounds of ``season`` whose results are available at ``now``."""
    return calendar.where((F.col("Year") == season) & (available_at() <= utc_instant(now)))


def latest_completed(calendar: DataFrame, now: dt.datetime = DEFAULT_NOW,
                     season: int = CURRENT_SEASON) -> DataFrame:
    """Per Series, the completed round with the latest date (ties: higher round)."""
    done = completed_rounds(calendar, now, season)
    best = done.groupBy("Series").agg(F.max(F.struct(date_value("date").alias("d"), "round", "name")).alias("m"))
    return best.select("Series", F.col("m.round").alias("Round"), F.col("m.name").alias("RaceName"),
                       F.col("m.d").alias("RaceDate"))


def stored_max_round(results: DataFrame, season: int) -> DataFrame:
    """Highest stored Round per Series in ``season``."""
    return results.where(F.col("Year") == season).groupBy("Series").agg(F.max("Round").alias("__max_round"))


def rounds_to_fetch(calendar: DataFrame, results: DataFrame, now: dt.datetime = DEFAULT_NOW,
                    season: int = CURRENT_SEASON) -> DataFrame:
    """Available rounds of ``season`` newer than anything stored for their Series."""
    done = completed_rounds(calendar, now, season)
    joined = done.join(stored_max_round(results, season), "Series", "left")
    return joined.where(F.col("round") > F.coalesce(F.col("__max_round"), F.lit(0))).select(
        "Series", "Year", F.col("round").alias("Round"), F.col("name").alias("RaceName"),
        date_value("date").alias("RaceDate"), available_at().alias("AvailableAt"),
    )


def calendar_status(spark: SparkSession, root: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Calendar listing with status, sprint flag and display labels."""
    return listing(load(spark, root, "calendar"), today)


def availability_estimate(spark: SparkSession, root: str) -> DataFrame:
    """When each race's results become available."""
    return availability(load(spark, root, "calendar"))


def recently_finished(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                      season: int = CURRENT_SEASON) -> DataFrame:
    """Current-season races that took place within the last three hours of ``now``."""
    return finished_recently(load(spark, root, "calendar"), now, season)


def last_completed_round(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                         season: int = CURRENT_SEASON) -> DataFrame:
    """Latest completed current-season round per series."""
    return latest_completed(load(spark, root, "calendar"), now, season)


def new_rounds(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
               season: int = CURRENT_SEASON) -> DataFrame:
    """Current-season rounds that should be available but are newer than anything stored."""
    return rounds_to_fetch(load(spark, root, "calendar"), load(spark, root, "race_results"), now, season)


# SQL statements (DuckDB dialect); clock parameters at their defaults.

CALENDAR_STATUS_SQL = """SELECT Series, Year, round AS Round, name AS RaceName, CAST(date AS DATE) AS RaceDate,
       CASE WHEN CAST(date AS DATE) < DATE '2026-07-15' THEN 'completed'
            WHEN CAST(date AS DATE) = DATE '2026-07-15' THEN 'today' ELSE 'upcoming' END AS Status,
       coalesce(lower(format) = 'sprint', false) AS IsSprint,
       strftime(CAST(date AS DATE), '%b %d, %Y') AS DateShort,
       strftime(CAST(date AS DATE), '%B %d, %Y') AS DateLong
FROM calendar"""

AVAILABILITY_ESTIMATE_SQL = """SELECT Series, Year, round AS Round,
       CAST(date AS DATE) + INTERVAL 3 HOUR AS AvailableAt,
       CAST(date AS DATE) + INTERVAL 17 HOUR AS EarliestAt,
       CAST(date AS DATE) + INTERVAL 18 HOUR AS LatestAt
FROM calendar"""

RECENTLY_FINISHED_SQL = """SELECT Series, round AS Round, name AS RaceName,
       CAST(date AS DATE) + INTERVAL 17 HOUR AS EarliestAt, CAST(date AS DATE) + INTERVAL 18 HOUR AS LatestAt
FROM calendar
WHERE Year = 2026 AND CAST(date AS DATE)::TIMESTAMP > TIMESTAMP '2026-07-15 00:00:00' - INTERVAL 3 HOUR
  AND CAST(date AS DATE)::TIMESTAMP < TIMESTAMP '2026-07-15 00:00:00'"""

LAST_COMPLETED_ROUND_SQL = """WITH d AS (SELECT *, row_number() OVER (PARTITION BY Series
                                   ORDER BY CAST(date AS DATE) DESC, round DESC, name DESC) AS rn
           FROM calendar WHERE Year = 2026
             AND CAST(date AS DATE) + INTERVAL 3 HOUR <= TIMESTAMP '2026-07-15 00:00:00')
SELECT Series, round AS Round, name AS RaceName, CAST(date AS DATE) AS RaceDate FROM d WHERE rn = 1"""

NEW_ROUNDS_SQL = """WITH m AS (SELECT Series, max(Round) AS mr FROM race_results WHERE Year = 2026 GROUP BY Series)
SELECT c.Series, c.Year, c.round AS Round, c.name AS RaceName, CAST(c.date AS DATE) AS RaceDate,
       CAST(c.date AS DATE) + INTERVAL 3 HOUR AS AvailableAt
FROM calendar c LEFT JOIN m ON c.Series = m.Series
WHERE c.Year = 2026 AND CAST(c.date AS DATE) + INTERVAL 3 HOUR <= TIMESTAMP '2026-07-15 00:00:00'
  AND c.round > coalesce(m.mr, 0)"""

