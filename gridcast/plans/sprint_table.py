"""The sprint model's training table.

Sprint measures are computed over a driver's races and sprints together,
before any row is dropped, with no place range cut: qualifying strength
relative to the driver's usual grid slot, places gained, consistency, pace,
aggression, experience and form. Rows without a numeric place or grid slot
are dropped only afterwards, and every remaining null becomes 0.

Driver measures share one shuffle on (Series, DriverName) (the per-venue
mean reuses it); team measures one on (Series, Year, Team).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import int_text, is_sprint_name, position_number, season_weight
from gridcast.operators import rolling_mean
from gridcast.plans.results import latest_cte, latest_results
from gridcast.schemas import SPRINT_DEFAULT_WEIGHT, SPRINT_FEATURES, YEAR_WEIGHTS
from gridcast.sources import load, read_back, run_dir

SPRINT_ORDER = ["Year", "Round", "IsSprintRace", "DriverNumberValue", "RaceName", "DriverCode"]
SPRINT_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in SPRINT_ORDER)


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in SPRINT_ORDER]


def sprint_rows(results: DataFrame) -> DataFrame:
    """Latest fetch of every race and sprint row, numeric place (may be null), sprint flag."""
    return latest_results(results).withColumns({
        "Position": position_number("Position"),
        "IsSprintRace": is_sprint_name("RaceName").cast("int"),
        "DriverNumberValue": int_text("DriverNumber"),
    })


def driver_measures(rows: DataFrame) -> DataFrame:
    """Driver-level sprint measures, computed before rows without place or grid are dropped."""
    part = ["Series", "DriverName"]
    career = Window.partitionBy(*part)
    gain = F.col("GridPosition") - F.col("Position")
    by_name = rows.repartition(*part).withColumn("__gain", gain)
    return by_name.withColumns({
        "QualifyingPerformance": 11 - F.col("GridPosition") / (F.avg("GridPosition").over(career) + 0.1),
        "OvertakingScore": 2 * F.avg("__gain").over(career),
        "ConsistencyScore": 1 / (F.stddev_samp("Position").over(career) + 1),
        "AggressiveScore": F.avg(F.when(F.col("__gain") > 0, 1.0).otherwise(0.0)).over(career),
        "Experience": (F.col("Year") - F.min("Year").over(career)).cast("int"),
        "CareerAvgPosition": F.avg("Position").over(career),
        "FirstLapGain_Rolling3": rolling_mean("__gain", part, _order(), 3),
        "SprintRacePace": rolling_mean("__gain", part, _order(), 5),
        "Position_Rolling_3": rolling_mean("Position", part, _order(), 3),
        "Position_Rolling_5": rolling_mean("Position", part, _order(), 5),
        "GridPosition_Weighted": 1.5 * F.col("GridPosition"),
        "CircuitAvgPosition": F.avg("Position").over(Window.partitionBy("Series", "DriverName", "RaceName")),
    }).drop("__gain")


def team_measures(rows: DataFrame, weights: dict[int, float] = YEAR_WEIGHTS,
                  default: float = SPRINT_DEFAULT_WEIGHT) -> DataFrame:
    """Team-season means and totals and the season weight, before any row is dropped."""
    season = Window.partitionBy("Series", "Year", "Team")
    return rows.withColumns({
        "TeamYearAvgPosition": F.avg("Position").over(season),
        "TeamYearPoints": F.coalesce(F.sum("Points").over(season), F.lit(0.0)),
        "RecencyWeight": season_weight("Year", weights, default),
    })


def _kept(df: DataFrame) -> DataFrame:
    return df.where(F.col("Position").isNotNull() & F.col("GridPosition").isNotNull())


def build_sprint_table(results: DataFrame, quali: DataFrame, sprints_only: bool = False,
                       weights: dict[int, float] = YEAR_WEIGHTS,
                       default_weight: float = SPRINT_DEFAULT_WEIGHT) -> DataFrame:
    """Training table: identifiers, target ``Position``, the 17 sprint inputs and ``IsSprintRace``.

    Every race and sprint with a place and a grid position is a row, sprints
    flagged. With ``sprints_only`` only sprints are; the measures still use
    the driver's races too.
    """
    rows = sprint_rows(results)
    names = results.select("Series", "DriverCode", "DriverName").distinct()
    best = quali.select("Series", "Year", "RaceName", "DriverCode", "QualifyingPosition") \
        .join(names, ["Series", "DriverCode"], "inner") \
        .groupBy("Series", "Year", "RaceName", "DriverName").agg(F.min("QualifyingPosition").alias("__qp"))
    rows = rows.join(best, ["Series", "Year", "RaceName", "DriverName"], "left").withColumn(
        "QualifyingPosition", F.coalesce(F.col("__qp"), F.col("GridPosition")))
    measured = team_measures(driver_measures(rows), weights, default_weight)
    table = _kept(measured)
    if sprints_only:
        table = table.where(F.col("IsSprintRace") == 1)
    features = [F.coalesce(F.col(c), F.lit(0)).cast("int" if c == "Experience" else "double").alias(c) for c in SPRINT_FEATURES]
    return table.select("Series", "Year", "Round", "RaceName", "DriverCode", "IsSprintRace", "Position", *features)


def sprint_driver_windows(spark: SparkSession, root: str) -> DataFrame:
    """Driver-level measures of the sprint training table."""
    measured = _kept(driver_measures(sprint_rows(load(spark, root, "race_results"))))
    return measured.select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "DriverName", "IsSprintRace", "GridPosition",
        "Position", "QualifyingPerformance", "FirstLapGain_Rolling3", "OvertakingScore", "ConsistencyScore",
        "SprintRacePace", "AggressiveScore", "GridPosition_Weighted", "Experience", "CareerAvgPosition",
        "Position_Rolling_3", "Position_Rolling_5",
    )


def sprint_team_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Team-season and driver-venue measures of the sprint training table."""
    rows = sprint_rows(load(spark, root, "race_results"))
    venue = Window.partitionBy("Series", "DriverName", "RaceName")
    measured = team_measures(rows).withColumn("CircuitAvgPosition", F.avg("Position").over(venue))
    return _kept(measured).select("Series", "Year", "Round", "RaceName", "DriverCode", "TeamYearAvgPosition",
                                  "TeamYearPoints", "CircuitAvgPosition", "RecencyWeight")


def sprint_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The sprint model's training table, written to the shared folder."""
    table = build_sprint_table(load(spark, root, "race_results"), load(spark, root, "quali_results"))
    return read_back(spark, table, run_dir(spark, "sprint_feature_table"))


# SQL statements (DuckDB dialect)

_ROWS_CTE = f"""{latest_cte()},
r AS (SELECT *, try_cast(trim(Position) AS DOUBLE) AS pos,
             coalesce(contains(lower(RaceName), 'sprint'), false)::INT AS IsSprintRace,
             try_cast(trim(DriverNumber) AS BIGINT) AS DriverNumberValue FROM latest)"""


def _roll(col: str, rows: int) -> str:
    return (f"avg({col}) OVER (PARTITION BY Series, DriverName ORDER BY {SPRINT_ORDER_SQL} "
            f"ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)")


SPRINT_DRIVER_WINDOWS_SQL = f"""WITH {_ROWS_CTE},
g AS (SELECT *, GridPosition - pos AS gain FROM r),
m AS (SELECT Series, Year, Round, RaceName, DriverCode, DriverName, IsSprintRace, GridPosition, pos AS Position,
  11 - GridPosition / (avg(GridPosition) OVER (PARTITION BY Series, DriverName) + 0.1) AS QualifyingPerformance,
  {_roll('gain', 3)} AS FirstLapGain_Rolling3,
  2 * avg(gain) OVER (PARTITION BY Series, DriverName) AS OvertakingScore,
  1 / (stddev_samp(pos) OVER (PARTITION BY Series, DriverName) + 1) AS ConsistencyScore,
  {_roll('gain', 5)} AS SprintRacePace,
  avg(CASE WHEN gain > 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY Series, DriverName) AS AggressiveScore,
  1.5 * GridPosition AS GridPosition_Weighted,
  Year - min(Year) OVER (PARTITION BY Series, DriverName) AS Experience,
  avg(pos) OVER (PARTITION BY Series, DriverName) AS CareerAvgPosition,
  {_roll('pos', 3)} AS Position_Rolling_3,
  {_roll('pos', 5)} AS Position_Rolling_5
FROM g)
SELECT * FROM m WHERE Position IS NOT NULL AND GridPosition IS NOT NULL"""

SPRINT_TEAM_CIRCUIT_SQL = f"""WITH {_ROWS_CTE},
m AS (SELECT Series, Year, Round, RaceName, DriverCode, pos, GridPosition,
  avg(pos) OVER (PARTITION BY Series, Year, Team) AS TeamYearAvgPosition,
  coalesce(sum(Points) OVER (PARTITION BY Series, Year, Team), 0) AS TeamYearPoints,
  avg(pos) OVER (PARTITION BY Series, DriverName, RaceName) AS CircuitAvgPosition,
  CASE Year WHEN 2025 THEN 2.5 WHEN 2024 THEN 1.5 WHEN 2023 THEN 0.5 ELSE 1.0 END AS RecencyWeight
FROM r)
SELECT Series, Year, Round, RaceName, DriverCode, TeamYearAvgPosition, TeamYearPoints, CircuitAvgPosition,
       RecencyWeight
FROM m WHERE pos IS NOT NULL AND GridPosition IS NOT NULL"""


def _sprint_table_sql() -> str:
    def whole(expr: str, part: str = "Series, DriverName") -> str:
        return f"{expr} OVER (PARTITION BY {part})"

    features = {
        "GridPosition_Weighted": "1.5 * GridPosition",
        "QualifyingPerformance": "11 - GridPosition / (" + whole("avg(GridPosition)") + " + 0.1)",
        "FirstLapGain_Rolling3": _roll("gain", 3),
        "OvertakingScore": "2 * " + whole("avg(gain)"),
        "ConsistencyScore": "1 / (" + whole("stddev_samp(pos)") + " + 1)",
        "SprintRacePace": _roll("gain", 5),
        "AggressiveScore": whole("avg(CASE WHEN gain > 0 THEN 1.0 ELSE 0.0 END)"),
        "GridPosition": "GridPosition",
        "QualifyingPosition": "QualifyingPosition",
        "Experience": "Year - " + whole("min(Year)"),
        "CareerAvgPosition": whole("avg(pos)"),
        "Position_Rolling_3": _roll("pos", 3),
        "Position_Rolling_5": _roll("pos", 5),
        "TeamYearAvgPosition": whole("avg(pos)", "Series, Year, Team"),
        "TeamYearPoints": "coalesce(" + whole("sum(Points)", "Series, Year, Team") + ", 0)",
        "CircuitAvgPosition": whole("avg(pos)", "Series, DriverName, RaceName"),
        "RecencyWeight": "CASE Year WHEN 2025 THEN 2.5 WHEN 2024 THEN 1.5 WHEN 2023 THEN 0.5 ELSE 1.0 END",
    }
    measured = ",\n       ".join(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in features.items())
    filled = ", ".join(f"coalesce({c}, 0) AS {c}" for c in SPRINT_FEATURES)
    return f"""WITH {_ROWS_CTE},
n AS (SELECT DISTINCT Series, DriverCode, DriverName FROM race_results),
q AS (SELECT q.Series, q.Year, q.RaceName, n.DriverName, min(q.QualifyingPosition) AS qp
      FROM quali_results q JOIN n ON q.Series = n.Series AND q.DriverCode = n.DriverCode GROUP BY ALL),
g AS (SELECT r.*, coalesce(q.qp, r.GridPosition) AS QualifyingPosition, r.GridPosition - r.pos AS gain
      FROM r LEFT JOIN q ON r.Series = q.Series AND r.Year = q.Year AND r.RaceName = q.RaceName
                        AND r.DriverName = q.DriverName),
m AS (SELECT Series, Year, Round, RaceName, DriverCode, DriverName, pos AS Position, IsSprintRace,
       {measured}
      FROM g)
SELECT Series, Year, Round, RaceName, DriverCode, IsSprintRace, Position, {filled}
FROM m WHERE Position IS NOT NULL AND GridPosition IS NOT NULL"""


SPRINT_FEATURE_TABLE_SQL = _sprint_table_sql()
