"""Team measures: season totals, per-round means, team records and venue history.

Team text is compared exactly, as stored: a trailing blank makes a different
team. Window measures over a team are partitioned by (Series, Team, ...), a
few dozen results per team and venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import expanding_past, fill_with_group_median
from gridcast.plans.drivers import RESULT_ORDER_SQL, result_order
from gridcast.plans.results import CLASSIFIED_BASE, classified
from gridcast.sources import load, read_back, run_dir

# Stored tier texts and the tiers of the team table.
TIERS = {"top": "Top", "midfield": "Midfield", "backmarker": "Back"}


def season_totals(finishes: DataFrame) -> DataFrame:
    """Per (Series, Year, Team): points, mean place and number of classified finishes."""
    return finishes.groupBy("Series", "Year", "Team").agg(
        F.sum("Points").alias("TeamYearPoints"),
        F.avg("Position").alias("TeamYearAvgPosition"),
        F.count(F.lit(1)).alias("Results"),
    )


def round_means(finishes: DataFrame) -> DataFrame:
    """Per (Series, Year, Round, Team): mean place, race and sprint pooled."""
    return finishes.groupBy("Series", "Year", "Round", "Team").agg(
        F.avg("Position").alias("TeamRaceAvgPosition"),
        F.count(F.lit(1)).alias("Cars"),
    )


def attach_team_records(finishes: DataFrame, teams: DataFrame) -> DataFrame:
    """Finishes with team titles (missing -> 0) and seasons in the series (missing -> series median)."""
    records = teams.select("Series", "Team", "ChampionshipsWon", "YearsInSeries").dropDuplicates(["Series", "Team"])
    joined = finishes.join(records, ["Series", "Team"], "left").select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "Team",
        F.coalesce(F.col("ChampionshipsWon"), F.lit(0)).alias("ChampionshipsWon"),
        F.col("YearsInSeries").cast("double").alias("YearsInSeries"),
    )
    return fill_with_group_median(joined, ["Series"], ["YearsInSeries"])


def team_venue_past(finishes: DataFrame) -> DataFrame:
    """Team mean place at the venue over strictly earlier rows, else the team's season mean.

    Both windows share the partitioning on (Series, Team), so the rows are
    shuffled once. A team-mate finishing ahead in the same race is earlier.
    """
    by_team = finishes.repartition("Series", "Team")
    past = expanding_past(["Series", "Team", "RaceName"], result_order())
    season = F.avg("Position").over(Window.partitionBy("Series", "Year", "Team"))
    return by_team.select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "Team",
        F.coalesce(F.avg("Position").over(past), season).alias("TeamTrackAvg"),
    )


def reference(teams: DataFrame) -> DataFrame:
    """Canonical team table; a tier text that is not known stays as it is."""
    text = F.lower(F.trim("TeamTier"))
    known = [F.when(text == stored, tier) for stored, tier in TIERS.items()]
    return teams.select("Series", "Team", "ChampionshipsWon", "YearsInSeries",
                        F.coalesce(*known, F.col("TeamTier")).alias("TeamTier"), "Notes")


def team_reference(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Canonical team table from the team records, written as the team reference table."""
    return read_back(spark, reference(load(spark, root, "teams")), out or run_dir(spark, "team_reference"))


def team_year(spark: SparkSession, root: str) -> DataFrame:
    """Season totals per team over classified finishes, races and sprints together."""
    return season_totals(classified(load(spark, root, "race_results")))


def team_race_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean place of each team's cars per round, race and sprint pooled."""
    return round_means(classified(load(spark, root, "race_results")))


def team_dim_fill(spark: SparkSession, root: str) -> DataFrame:
    """Team records attached to each classified finish, with fills."""
    return attach_team_records(classified(load(spark, root, "race_results")), load(spark, root, "teams"))


def team_track_past(spark: SparkSession, root: str) -> DataFrame:
    """Team's earlier mean place at the venue for every classified finish."""
    return team_venue_past(classified(load(spark, root, "race_results")))


# SQL statements (DuckDB dialect)

TEAM_REFERENCE_SQL = """SELECT Series, Team, ChampionshipsWon, YearsInSeries,
       CASE lower(trim(TeamTier)) WHEN 'top' THEN 'Top' WHEN 'midfield' THEN 'Midfield'
            WHEN 'backmarker' THEN 'Back' ELSE TeamTier END AS TeamTier, Notes
FROM teams"""

TEAM_YEAR_SQL = CLASSIFIED_BASE + """
SELECT Series, Year, Team, sum(Points) AS TeamYearPoints, avg(Position) AS TeamYearAvgPosition,
       count(*) AS Results
FROM valid GROUP BY Series, Year, Team"""

TEAM_RACE_AVG_SQL = CLASSIFIED_BASE + """
SELECT Series, Year, Round, Team, avg(Position) AS TeamRaceAvgPosition, count(*) AS Cars
FROM valid GROUP BY Series, Year, Round, Team"""

TEAM_DIM_FILL_SQL = CLASSIFIED_BASE + """,
t AS (SELECT DISTINCT ON (Series, Team) Series, Team, ChampionshipsWon, YearsInSeries FROM teams),
j AS (SELECT v.Series, v.Year, v.Round, v.RaceName, v.DriverCode, v.Team,
             coalesce(t.ChampionshipsWon, 0) AS ChampionshipsWon, t.YearsInSeries::DOUBLE AS YearsInSeries
      FROM valid v LEFT JOIN t ON v.Series = t.Series AND v.Team = t.Team),
m AS (SELECT Series, median(YearsInSeries) AS med FROM j GROUP BY Series)
SELECT j.Series, j.Year, j.Round, j.RaceName, j.DriverCode, j.Team, j.ChampionshipsWon,
       coalesce(j.YearsInSeries, m.med) AS YearsInSeries
FROM j LEFT JOIN m ON j.Series = m.Series"""

TEAM_TRACK_PAST_SQL = CLASSIFIED_BASE + f"""
SELECT Series, Year, Round, RaceName, DriverCode, Team,
       coalesce(avg(Position) OVER (PARTITION BY Series, Team, RaceName ORDER BY {RESULT_ORDER_SQL}
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                avg(Position) OVER (PARTITION BY Series, Year, Team)) AS TeamTrackAvg
FROM valid"""
