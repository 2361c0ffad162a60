"""Championship standings per season, from the stored classifications.

Points are the stored points, or the points the places earn where a
session was stored without any (see
:func:`gridcast.plans.results.scored_rows`). Sprints count for
points; wins and podiums count main races only. The standing within a
season orders by points, then wins, then podiums, then code (or team name).
Each standings window spans one season of one championship: a few dozen
drivers or teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.plans.results import latest_cte, scored_rows
from gridcast.sources import load


def _standing(df: DataFrame, who: list[str], tie: str) -> DataFrame:
    main = ~F.col("IsSprint")
    agg = df.groupBy("Series", "Year", *who).agg(
        F.sum("Points").alias("Points"),
        F.count_if(main & (F.col("Position") == 1)).alias("Wins"),
        F.count_if(main & (F.col("Position") <= 3)).alias("Podiums"),
        F.count(F.lit(1)).alias("Sessions"),
    )
    order = Window.partitionBy("Series", "Year").orderBy(
        F.col("Points").desc(), F.col("Wins").desc(), F.col("Podiums").desc(), F.col(tie))
    return agg.withColumn("Standing", F.row_number().over(order))


def driver_standings(results: DataFrame) -> DataFrame:
    """Per (Series, Year, DriverCode): name, points, wins, podiums, sessions and standing."""
    rows = scored_rows(results)
    out = _standing(rows, ["DriverCode"], "DriverCode")
    names = rows.groupBy("Series", "Year", "DriverCode").agg(F.min("DriverName").alias("DriverName"))
    return out.join(names, ["Series", "Year", "DriverCode"]).select(
        "Series", "Year", "DriverCode", "DriverName", "Points", "Wins", "Podiums", "Sessions", "Standing")


def team_standings(results: DataFrame) -> DataFrame:
    """Per (Series, Year, team name without surrounding blanks): points, wins, podiums, sessions, standing."""
    rows = scored_rows(results).withColumn("Team", F.trim("Team"))
    return _standing(rows, ["Team"], "Team").select(
        "Series", "Year", "Team", "Points", "Wins", "Podiums", "Sessions", "Standing")


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Drivers' championship standings of every stored season."""
    return driver_standings(load(spark, root, "race_results"))


def team_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Teams' championship standings of every stored season."""
    return team_standings(load(spark, root, "race_results"))


_SCORED_CTE = f"""{latest_cte()},
p AS (SELECT *, try_cast(trim(Position) AS DOUBLE) AS pos,
             coalesce(contains(lower(RaceName), 'sprint'), false) AS sprint,
             coalesce(sum(Points) OVER (PARTITION BY Series, Year, Round, RaceName), 0) AS total
      FROM latest),
scored AS (SELECT *, CASE WHEN total = 0 THEN
             CASE pos WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                      WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END
             ELSE coalesce(Points, 0) END::DOUBLE AS pts FROM p)"""

SEASON_STANDINGS_SQL = "WITH " + _SCORED_CTE + """,
a AS (SELECT Series, Year, DriverCode, min(DriverName) AS DriverName, sum(pts) AS Points,
             count(*) FILTER (WHERE NOT sprint AND pos = 1) AS Wins,
             count(*) FILTER (WHERE NOT sprint AND pos <= 3) AS Podiums, count(*) AS Sessions
      FROM scored GROUP BY Series, Year, DriverCode)
SELECT *, row_number() OVER (PARTITION BY Series, Year
                             ORDER BY Points DESC, Wins DESC, Podiums DESC, DriverCode) AS Standing
FROM a"""

TEAM_SEASON_STANDINGS_SQL = "WITH " + _SCORED_CTE + """,
a AS (SELECT Series, Year, trim(Team) AS Team, sum(pts) AS Points,
             count(*) FILTER (WHERE NOT sprint AND pos = 1) AS Wins,
             count(*) FILTER (WHERE NOT sprint AND pos <= 3) AS Podiums, count(*) AS Sessions
      FROM scored GROUP BY Series, Year, trim(Team))
SELECT *, row_number() OVER (PARTITION BY Series, Year
                             ORDER BY Points DESC, Wins DESC, Podiums DESC, Team) AS Standing
FROM a"""
