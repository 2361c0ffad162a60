"""The race model's training table and its preparation steps.

One row per classified finish (races and sprints, as stored) with the
finishing place as target and 30 inputs: qualifying, trailing form, career
statistics, team season and round measures, team records, venue records and
a season weight. Nulls are filled at the end: points-like inputs with 0, the
others with the median of their championship, or of all championships
where theirs has no value at all.

The table is composed to shuffle as little as possible:

* rows are shuffled once by (Series, DriverName); the career statistics,
  every driver window and the per-venue driver window (Series, DriverName,
  RaceName) reuse it;
* once by (Series, Team) for the team season, round and venue windows and
  the team-records join;
* once by (Series, DriverCode, RaceName) for the past-only venue history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import int_text, is_sprint_name, position_number, season_weight
from gridcast.operators import expanding_past, fill_with_group_median, rolling_mean, standardise_columns
from gridcast.plans.drivers import result_order
from gridcast.plans.qualifying import RACE_QUALI_JOIN_SQL, attach_quali, attach_quali_numbers
from gridcast.plans.results import CLASSIFIED_BASE, classified, latest_cte, latest_results
from gridcast.plans.venues import NO_HISTORY_BEST, spread
from gridcast.schemas import MAX_POSITION, RACE_DEFAULT_WEIGHT, RACE_FEATURES, YEAR_WEIGHTS
from gridcast.sources import checkpointed, load, read_back, run_dir, write_table

ID_COLUMNS = ["Series", "Year", "Round", "RaceName", "DriverName", "DriverCode", "Team", "Position"]
FILL_COLUMNS = ["GridPosition", "Position", "Points", "QualifyingPosition"]


def weighted(finishes: DataFrame, weights: dict[int, float] = YEAR_WEIGHTS,
             default: float = RACE_DEFAULT_WEIGHT) -> DataFrame:
    """Each finish with the training weight of its season."""
    return finishes.select("Series", "Year", "Round", "RaceName", "DriverCode",
                           season_weight("Year", weights, default).alias("RecencyWeight"))


def build_race_table(results: DataFrame, quali: DataFrame, teams: DataFrame,
                     weights: dict[int, float] = YEAR_WEIGHTS, default_weight: float = RACE_DEFAULT_WEIGHT,
                     fill: bool = True) -> DataFrame:
    """Training table: identifiers, target ``Position`` and the 30 race inputs.

    Career statistics cover every stored row of a driver (whatever its
    place), so they are unframed windows over the latest rows, taken before
    the cut to classified finishes and on the same partitioning as the
    rolling windows. With ``fill``, the windowed table is checkpointed to the
    shared folder before the per-series medians are taken, so the medians and
    the filled rows read it once instead of recomputing every window.
    """
    latest = latest_results(results)
    pos = position_number("Position")
    typed = latest.select(
        "Series", "Year", "RaceName", "Round", int_text("DriverNumber").alias("DriverNumber"), "DriverCode",
        "DriverName", "Team", "GridPosition", pos.alias("Position"), F.col("Points").alias("__raw_points"),
        F.coalesce(F.col("Points"), F.lit(0.0)).alias("Points"), is_sprint_name("RaceName").alias("IsSprint"))
    with_quali = attach_quali_numbers(typed, quali)
    order = result_order()

    # Driver windows, one shuffle on (Series, DriverName).
    part = ["Series", "DriverName"]
    career = Window.partitionBy(*part)
    by_name = with_quali.repartition(*part).withColumns({
        "AvgFinishPosition": F.avg("Position").over(career),
        "AvgGridPosition": F.avg("GridPosition").over(career),
        "TotalPoints": F.coalesce(F.sum("__raw_points").over(career), F.lit(0.0)),
        "BestFinish": F.min("Position").over(career),
    })
    finishes = by_name.where(F.col("Position").between(1, MAX_POSITION)).withColumn(
        "PositionsGained", F.col("GridPosition") - F.col("Position"))
    specs = [("Position", 3), ("Position", 5), ("Position", 10), ("GridPosition", 3), ("GridPosition", 5),
             ("Points", 3), ("Points", 5), ("PositionsGained", 3), ("PositionsGained", 5)]
    venue = Window.partitionBy("Series", "DriverName", "RaceName")
    drv = finishes.withColumns({f"{c}_Rolling_{w}": rolling_mean(c, part, order, w) for c, w in specs})
    drv = drv.withColumns({
        "RecentForm": F.col("Position_Rolling_3"),
        "CircuitAvgPosition": F.avg("Position").over(venue),
        "CircuitBestPosition": F.min("Position").over(venue),
        "CircuitRacesCount": F.count(F.lit(1)).over(venue).cast("double"),
    })

    # Past-only venue history, one shuffle on (Series, DriverCode, RaceName).
    past = expanding_past(["Series", "DriverCode", "RaceName"], order)
    n = F.count("Position").over(past)
    drv = drv.withColumns({
        "DriverTrackAvg": F.coalesce(F.avg("Position").over(past), F.col("AvgFinishPosition")),
        "DriverTrackBest": F.coalesce(F.min("Position").over(past), F.lit(NO_HISTORY_BEST)),
        "DriverTrackRaces": n.cast("double"),
        "DriverTrackConsistency": spread(n, F.stddev_samp("Position").over(past)),
    })

    # Team windows, one shuffle on (Series, Team).
    by_team = drv.repartition("Series", "Team")
    team_past = expanding_past(["Series", "Team", "RaceName"], order)
    season = Window.partitionBy("Series", "Year", "Team")
    rnd = Window.partitionBy("Series", "Year", "Round", "Team")
    tm = by_team.withColumns({
        "TeamYearPoints": F.sum("Points").over(season),
        "TeamYearAvgPosition": F.avg("Position").over(season),
        "TeamRaceAvgPosition": F.avg("Position").over(rnd),
    })
    tm = tm.withColumn("TeamTrackAvg", F.coalesce(F.avg("Position").over(team_past), F.col("TeamYearAvgPosition")))
    records = teams.select("Series", "Team", "ChampionshipsWon", "YearsInSeries").dropDuplicates(["Series", "Team"])
    tm = tm.join(records, ["Series", "Team"], "left").withColumns({
        "ChampionshipsWon": F.coalesce(F.col("ChampionshipsWon"), F.lit(0)).cast("double"),
        "YearsInSeries": F.col("YearsInSeries").cast("double"),
        "RecencyWeight": season_weight("Year", weights, default_weight),
    })
    table = tm.select(*ID_COLUMNS, *[F.col(c).cast("double").alias(c) for c in RACE_FEATURES])
    if not fill:
        return table
    return fill_with_group_median(checkpointed(table), ["Series"], RACE_FEATURES, fill_empty_groups=True)


def recency_weight(spark: SparkSession, root: str) -> DataFrame:
    """Training weight of each classified finish by the age of its season."""
    return weighted(classified(load(spark, root, "race_results")))


def median_fill(spark: SparkSession, root: str, approximate: bool = False) -> DataFrame:
    """Qualifying-joined finishes with missing numbers filled (points 0, others series median)."""
    joined = attach_quali(classified(load(spark, root, "race_results")), load(spark, root, "quali_results"))
    cols = ["Series", "Year", "Round", "RaceName", "DriverCode", *FILL_COLUMNS]
    return fill_with_group_median(joined.select(*cols), ["Series"], FILL_COLUMNS, approximate=approximate)


def median_fill_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same fill with an approximate per-series median, for very large tables."""
    return median_fill(spark, root, approximate=True)


def standardised_inputs(filled: DataFrame, columns: tuple[str, ...] = ("GridPosition", "QualifyingPosition", "Points")
                        ) -> DataFrame:
    """z-scores with population standard deviation over all rows; the target is carried along."""
    z = standardise_columns(filled, list(columns))
    return z.select("Series", "Year", "Round", "RaceName", "DriverCode", "Position",
                    *[f"{c}_z" for c in columns])


def standardise(spark: SparkSession, root: str) -> DataFrame:
    """Standardised qualifying, grid and points inputs of the filled finishes."""
    return standardised_inputs(median_fill(spark, root))


def race_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The race model's training table, written beside the ordered list of its inputs."""
    table = build_race_table(load(spark, root, "race_results"), load(spark, root, "quali_results"),
                             load(spark, root, "teams"))
    path = run_dir(spark, "race_feature_table")
    write_table(spark.createDataFrame(list(enumerate(RACE_FEATURES)), "Place int, Feature string").coalesce(1), f"{path}/features")
    return read_back(spark, table, f"{path}/table")


# SQL statements (DuckDB dialect)

RECENCY_WEIGHT_SQL = CLASSIFIED_BASE + """
SELECT Series, Year, Round, RaceName, DriverCode,
       CASE Year WHEN 2025 THEN 2.5 WHEN 2024 THEN 1.5 WHEN 2023 THEN 0.5 ELSE 0.5 END AS RecencyWeight
FROM valid"""


def _fill_sql(median_expr: str) -> str:
    return f"""WITH joined AS ({RACE_QUALI_JOIN_SQL}),
c AS (SELECT Series, Year, Round, RaceName, DriverCode,
             CASE WHEN isinf(GridPosition) OR isnan(GridPosition) THEN NULL ELSE GridPosition END AS GridPosition,
             CASE WHEN isinf(Position) OR isnan(Position) THEN NULL ELSE Position END AS Position,
             CASE WHEN isinf(Points) OR isnan(Points) THEN NULL ELSE Points END AS Points,
             CASE WHEN isinf(QualifyingPosition) OR isnan(QualifyingPosition) THEN NULL
                  ELSE QualifyingPosition END AS QualifyingPosition
      FROM joined),
m AS (SELECT Series, {median_expr.format(c='GridPosition')} AS g, {median_expr.format(c='Position')} AS p,
             {median_expr.format(c='QualifyingPosition')} AS q FROM c GROUP BY Series)
SELECT c.Series, c.Year, c.Round, c.RaceName, c.DriverCode,
       coalesce(c.GridPosition, m.g) AS GridPosition, coalesce(c.Position, m.p) AS Position,
       coalesce(c.Points, 0) AS Points, coalesce(c.QualifyingPosition, m.q) AS QualifyingPosition
FROM c LEFT JOIN m ON c.Series = m.Series"""


MEDIAN_FILL_SQL = _fill_sql("median({c})")

STANDARDISE_SQL = "WITH f AS (" + MEDIAN_FILL_SQL.replace("\n", "\n  ") + """),
s AS (SELECT avg(GridPosition) AS mg, stddev_pop(GridPosition) AS sg,
             avg(QualifyingPosition) AS mq, stddev_pop(QualifyingPosition) AS sq,
             avg(Points) AS mp, stddev_pop(Points) AS sp FROM f)
SELECT Series, Year, Round, RaceName, DriverCode, Position,
       CASE WHEN sg > 0 THEN (GridPosition - mg) / sg ELSE 0 END AS GridPosition_z,
       CASE WHEN sq > 0 THEN (QualifyingPosition - mq) / sq ELSE 0 END AS QualifyingPosition_z,
       CASE WHEN sp > 0 THEN (Points - mp) / sp ELSE 0 END AS Points_z
FROM f, s"""


def _race_table_sql() -> str:
    from gridcast.plans.drivers import CAREER_STATS_CTE, RESULT_ORDER_SQL

    def roll(col: str, rows: int) -> str:
        return (f"avg({col}) OVER (PARTITION BY Series, DriverName ORDER BY {RESULT_ORDER_SQL} "
                f"ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)")

    def past(expr: str, part: str) -> str:
        return (f"{expr} OVER (PARTITION BY {part}, RaceName ORDER BY {RESULT_ORDER_SQL} "
                "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")

    def whole(expr: str, part: str) -> str:
        return f"{expr} OVER (PARTITION BY {part})"

    points_like = [c for c in RACE_FEATURES if "Points" in c]
    filled = ",\n       ".join(
        f"coalesce({c}, 0) AS {c}" if c in points_like
        else f"coalesce({c}, median({c}) OVER (PARTITION BY Series)) AS {c}"
        for c in RACE_FEATURES)
    base = RACE_QUALI_JOIN_SQL.replace(
        "SELECT v.Series, v.Year, v.Round, v.RaceName", "SELECT v.IsSprint, v.Series, v.Year, v.Round, v.RaceName", 1)
    windows = {
        "Position_Rolling_3": roll("Position", 3), "Position_Rolling_5": roll("Position", 5),
        "Position_Rolling_10": roll("Position", 10), "GridPosition_Rolling_3": roll("GridPosition", 3),
        "GridPosition_Rolling_5": roll("GridPosition", 5), "Points_Rolling_3": roll("Points", 3),
        "Points_Rolling_5": roll("Points", 5), "PositionsGained_Rolling_3": roll("PositionsGained", 3),
        "PositionsGained_Rolling_5": roll("PositionsGained", 5), "RecentForm": roll("Position", 3),
        "TeamYearPoints": whole("sum(Points)", "Series, Year, Team"),
        "TeamYearAvgPosition": whole("avg(Position)", "Series, Year, Team"),
        "TeamRaceAvgPosition": whole("avg(Position)", "Series, Year, Round, Team"),
        "CircuitAvgPosition": whole("avg(Position)", "Series, DriverName, RaceName"),
        "CircuitBestPosition": whole("min(Position)", "Series, DriverName, RaceName"),
        "CircuitRacesCount": whole("count(*)", "Series, DriverName, RaceName"),
        "past_avg": past("avg(Position)", "Series, DriverCode"),
        "past_best": past("min(Position)", "Series, DriverCode"),
        "DriverTrackRaces": past("count(Position)", "Series, DriverCode"),
        "past_sd": past("stddev_samp(Position)", "Series, DriverCode"),
        "team_past": past("avg(Position)", "Series, Team"),
    }
    window_sql = ",\n         ".join(f"{expr} AS {name}" for name, expr in windows.items())
    return ("WITH base AS (" + base + "),\n" + latest_cte() + ",\n" + CAREER_STATS_CTE + """,
t AS (SELECT DISTINCT ON (Series, Team) Series, Team, ChampionshipsWon, YearsInSeries FROM teams),
w AS (SELECT *, GridPosition - Position AS PositionsGained FROM base),
x AS (SELECT *, """ + window_sql + """ FROM w),
f AS (
  SELECT x.Series, x.Year, x.Round, x.RaceName, x.DriverName, x.DriverCode, x.Team, x.Position,
         x.GridPosition, x.QualifyingPosition, x.Position_Rolling_3, x.Position_Rolling_5, x.Position_Rolling_10,
         x.GridPosition_Rolling_3, x.GridPosition_Rolling_5, x.Points_Rolling_3, x.Points_Rolling_5,
         x.PositionsGained_Rolling_3, x.PositionsGained_Rolling_5, x.RecentForm,
         s.AvgFinishPosition, s.AvgGridPosition, s.TotalPoints, s.BestFinish,
         x.TeamYearPoints, x.TeamYearAvgPosition, x.TeamRaceAvgPosition,
         coalesce(t.ChampionshipsWon, 0) AS ChampionshipsWon, t.YearsInSeries AS YearsInSeries,
         x.CircuitAvgPosition, x.CircuitBestPosition, x.CircuitRacesCount,
         coalesce(x.past_avg, s.AvgFinishPosition) AS DriverTrackAvg,
         coalesce(x.past_best, 20) AS DriverTrackBest, x.DriverTrackRaces,
         coalesce(x.team_past, x.TeamYearAvgPosition) AS TeamTrackAvg,
         CASE WHEN x.DriverTrackRaces >= 3 THEN x.past_sd ELSE 5.0 END AS DriverTrackConsistency,
         CASE x.Year WHEN 2025 THEN 2.5 WHEN 2024 THEN 1.5 WHEN 2023 THEN 0.5 ELSE 0.5 END AS RecencyWeight
  FROM x LEFT JOIN stats s ON x.Series = s.Series AND x.DriverName = s.DriverName
  LEFT JOIN t ON x.Series = t.Series AND x.Team = t.Team)
SELECT Series, Year, Round, RaceName, DriverName, DriverCode, Team, Position,
       """ + filled + """
FROM f""")


RACE_FEATURE_TABLE_SQL = _race_table_sql()
