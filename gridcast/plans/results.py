"""Stored classifications: cleaning, repeats, fallbacks and summaries.

``race_results`` is stored as fetched: a round can be stored twice, the place
is raw text (``'7'``, ``' 7 '``, ``'7.0'``, ``'DNF'``, empty), points may be
missing. Every downstream job starts from :func:`latest_results` (one row per
car and session, the latest fetch) and most from :func:`classified` (numeric
places 1..20 only).

Each ``*_SQL`` constant states the same result in plain SQL over the stored
tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import int_text, is_sprint_name, points_for_place, position_number
from gridcast.operators import latest_per_key
from gridcast.schemas import MAX_POSITION, RESULT_KEY
from gridcast.sources import load

# ---------------------------------------------------------------------------
# Core transforms (DataFrame in, DataFrame out)
# ---------------------------------------------------------------------------


def latest_results(results: DataFrame) -> DataFrame:
    """One row per (Series, Year, Round, RaceName, DriverCode): the latest fetch.

    Rows tied on the latest ``FetchedAt`` go to the smallest (Position,
    Points, Team), nulls last; exact copies count once.
    """
    return latest_per_key(results, RESULT_KEY)


def classified(results: DataFrame, max_position: int = MAX_POSITION) -> DataFrame:
    """Latest fetch, typed, cut to numeric places 1..``max_position``, with the sprint flag."""
    return classified_from_latest(latest_results(results), max_position)


def classified_from_latest(latest: DataFrame, max_position: int = MAX_POSITION) -> DataFrame:
    """:func:`classified` of rows already reduced to the latest fetch."""
    pos = position_number("Position")
    return latest.where(pos.between(1, max_position)).select(
        "Series", "Year", "RaceName", "Round",
        int_text("DriverNumber").alias("DriverNumber"),
        "DriverCode", "DriverName", "Team", "GridPosition",
        pos.alias("Position"),
        F.coalesce(F.col("Points"), F.lit(0.0)).alias("Points"),
        "Status",
        is_sprint_name("RaceName").alias("IsSprint"),
    )


def scored_rows(results: DataFrame) -> DataFrame:
    """Latest fetch of every row with numeric place, sprint flag and filled points.

    A session (Series, Year, Round, RaceName) whose non-null points sum to 0
    gets 25..1 for places 1..10 and 0 otherwise, and ``PointsDerived``;
    other sessions keep their points, null as 0.
    """
    latest = latest_results(results).withColumns({
        "Position": position_number("Position"), "IsSprint": is_sprint_name("RaceName")})
    session = ["Series", "Year", "Round", "RaceName"]
    totals = latest.groupBy(*session).agg(F.coalesce(F.sum("Points"), F.lit(0.0)).alias("__total"))
    derived = F.col("__total") == 0
    return latest.join(totals, session, "left").withColumns({
        "Points": F.when(derived, points_for_place("Position")).otherwise(F.coalesce(F.col("Points"), F.lit(0.0))),
        "PointsDerived": derived,
    }).drop("__total")


def fill_missing_points(results: DataFrame) -> DataFrame:
    """Give sessions stored without any points the points their places earn."""
    return scored_rows(results).select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "Position", "Points", "PointsDerived")


def sprint_counts(results: DataFrame) -> DataFrame:
    """Per (Series, Year): sprint and main-race events and rows."""
    latest = latest_results(results).withColumn("__sprint", is_sprint_name("RaceName"))
    sprint_round = F.when(F.col("__sprint"), F.col("Round"))
    main_round = F.when(~F.col("__sprint"), F.col("Round"))
    return latest.groupBy("Series", "Year").agg(
        F.count_distinct(sprint_round).alias("SprintEvents"),
        F.count_if(F.col("__sprint")).alias("SprintRows"),
        F.count_distinct(main_round).alias("MainEvents"),
        F.count_if(~F.col("__sprint")).alias("MainRows"),
    )


def profile(results: DataFrame) -> DataFrame:
    """Per Series: rows, missing values and distinct races, drivers, teams, venues, seasons."""
    pos = position_number("Position")
    venue = F.when(~is_sprint_name("RaceName"), F.col("RaceName"))
    return results.groupBy("Series").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(pos.isNull()).alias("NullPosition"),
        F.count_if(F.col("GridPosition").isNull()).alias("NullGrid"),
        F.count_if(F.col("Points").isNull()).alias("NullPoints"),
        F.count_distinct("Year", "Round", "RaceName").alias("Races"),
        F.count_distinct("DriverName").alias("Drivers"),
        F.count_distinct("DriverCode").alias("Codes"),
        F.count_distinct(F.trim("Team")).alias("Teams"),
        F.count_distinct(venue).alias("Venues"),
        F.count_distinct("Year").alias("Years"),
    )


def names_by_code(quali: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying rows with every name their code carries in the results of the same Series."""
    names = results.select("Series", "DriverCode", "DriverName").distinct()
    return quali.dropDuplicates().join(names, ["Series", "DriverCode"], "left").select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "QualifyingPosition", "DriverName"
    )


def winners(results: DataFrame) -> DataFrame:
    """Winner of each session with a place-1 row; several place-1 rows: smallest code."""
    latest = latest_results(results).withColumn("Position", position_number("Position"))
    first = latest.where(F.col("Position") == 1)
    picked = first.groupBy("Series", "Year", "Round", "RaceName").agg(
        F.min(F.struct("DriverCode", "DriverName", "Team")).alias("w")
    )
    return picked.select("Series", "Year", "Round", "RaceName", "w.DriverCode", "w.DriverName", "w.Team")


def merge_feed(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored and feed rows together by column name, latest fetch per car and session."""
    return latest_results(results.unionByName(feed, allowMissingColumns=True))


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------


def results_latest_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Stored results reduced to the latest fetch of each car and session."""
    return latest_results(load(spark, root, "race_results"))


def race_valid_finishes(spark: SparkSession, root: str, max_position: int = MAX_POSITION) -> DataFrame:
    """Classified finishes: numeric places 1..20, typed, with the sprint flag."""
    return classified(load(spark, root, "race_results"), max_position)


def points_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Points derived from places for sessions stored without points."""
    return fill_missing_points(load(spark, root, "race_results"))


def sprint_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per season counts of sprint and main-race events and rows."""
    return sprint_counts(load(spark, root, "race_results"))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-series profile of the stored results, repeats included."""
    return profile(load(spark, root, "race_results"))


def code_name_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying rows named through the driver code, one row per name a code used."""
    return names_by_code(load(spark, root, "quali_results"), load(spark, root, "race_results"))


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    """Winner of every stored race and sprint."""
    return winners(load(spark, root, "race_results"))


def results_with_feed(spark: SparkSession, root: str) -> DataFrame:
    """Full history: stored plus feed rows, the most recent fetch of each car and session."""
    return merge_feed(load(spark, root, "race_results"), load(spark, root, "round_feed"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), over tables named as stored
# ---------------------------------------------------------------------------

_LATEST_ORDER = (
    "FetchedAt DESC, Position ASC NULLS LAST, Points ASC NULLS LAST, Team ASC NULLS LAST, "
    "DriverNumber ASC NULLS LAST, DriverName ASC NULLS LAST, GridPosition ASC NULLS LAST, "
    "Status ASC NULLS LAST, Time ASC NULLS LAST"
)


def latest_cte(source: str = "race_results", name: str = "latest") -> str:
    """SQL CTE: the latest fetch per car and session of ``source``."""
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Series, Year, Round, RaceName, DriverCode ORDER BY {_LATEST_ORDER}) AS rn
    FROM {source}) WHERE rn = 1)"""


VALID_CTE = """valid AS (
  SELECT Series, Year, RaceName, Round,
         try_cast(trim(DriverNumber) AS BIGINT) AS DriverNumber,
         DriverCode, DriverName, Team, GridPosition,
         try_cast(trim(Position) AS DOUBLE) AS Position,
         coalesce(Points, 0) AS Points, Status,
         coalesce(contains(lower(RaceName), 'sprint'), false) AS IsSprint
  FROM latest
  WHERE try_cast(trim(Position) AS DOUBLE) BETWEEN 1 AND 20)"""

CLASSIFIED_BASE = f"WITH {latest_cte()},\n{VALID_CTE}"

RESULTS_LATEST_FETCH_SQL = f"WITH {latest_cte()} SELECT * FROM latest"

RACE_VALID_FINISHES_SQL = CLASSIFIED_BASE + "\nSELECT * FROM valid"

POINTS_FALLBACK_SQL = f"""WITH {latest_cte()},
p AS (SELECT *, try_cast(trim(Position) AS DOUBLE) AS pos,
             coalesce(sum(Points) OVER (PARTITION BY Series, Year, Round, RaceName), 0) AS total
      FROM latest)
SELECT Series, Year, Round, RaceName, DriverCode, pos AS Position,
       CASE WHEN total = 0 THEN
         CASE pos WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                  WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END
       ELSE coalesce(Points, 0) END::DOUBLE AS Points,
       total = 0 AS PointsDerived
FROM p"""

SPRINT_FLAG_COUNTS_SQL = f"""WITH {latest_cte()},
f AS (SELECT *, coalesce(contains(lower(RaceName), 'sprint'), false) AS s FROM latest)
SELECT Series, Year,
       count(DISTINCT CASE WHEN s THEN Round END) AS SprintEvents,
       count(*) FILTER (WHERE s) AS SprintRows,
       count(DISTINCT CASE WHEN NOT s THEN Round END) AS MainEvents,
       count(*) FILTER (WHERE NOT s) AS MainRows
FROM f GROUP BY Series, Year"""

DATASET_PROFILE_SQL = """SELECT Series, count(*) AS Rows,
  count(*) FILTER (WHERE try_cast(trim(Position) AS DOUBLE) IS NULL) AS NullPosition,
  count(*) FILTER (WHERE GridPosition IS NULL) AS NullGrid,
  count(*) FILTER (WHERE Points IS NULL) AS NullPoints,
  count(DISTINCT (Year, Round, RaceName)) AS Races,
  count(DISTINCT DriverName) AS Drivers,
  count(DISTINCT DriverCode) AS Codes,
  count(DISTINCT trim(Team)) AS Teams,
  count(DISTINCT CASE WHEN NOT coalesce(contains(lower(RaceName), 'sprint'), false) THEN RaceName END) AS Venues,
  count(DISTINCT Year) AS Years
FROM race_results GROUP BY Series"""

CODE_NAME_FANOUT_SQL = """WITH q AS (SELECT DISTINCT * FROM quali_results),
n AS (SELECT DISTINCT Series, DriverCode, DriverName FROM race_results)
SELECT q.Series, q.Year, q.Round, q.RaceName, q.DriverCode, q.QualifyingPosition, n.DriverName
FROM q LEFT JOIN n ON q.Series = n.Series AND q.DriverCode = n.DriverCode"""

RACE_WINNERS_SQL = f"""WITH {latest_cte()},
w AS (SELECT *, row_number() OVER (PARTITION BY Series, Year, Round, RaceName
                                   ORDER BY DriverCode, DriverName, Team) AS rn
      FROM latest WHERE try_cast(trim(Position) AS DOUBLE) = 1)
SELECT Series, Year, Round, RaceName, DriverCode, DriverName, Team FROM w WHERE rn = 1"""

RESULTS_WITH_FEED_SQL = (
    "WITH allrows AS (SELECT * FROM race_results UNION ALL BY NAME SELECT * FROM round_feed),\n"
    + latest_cte("allrows")
    + "\nSELECT * FROM latest"
)
