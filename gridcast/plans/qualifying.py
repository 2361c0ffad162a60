"""Qualifying: stored classification, lap-derived fallback and joins to results.

Qualifying times are stored as duration text (``'0 days 00:01:29.708000'``)
and are read into seconds. Races whose qualifying classification was never
stored get one derived from the best timed qualifying lap of every car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import duration_seconds, int_text, position_number
from gridcast.plans.results import CLASSIFIED_BASE, classified, latest_cte, latest_results
from gridcast.sources import load, read_back, run_dir

# ---------------------------------------------------------------------------
# Core transforms
# ---------------------------------------------------------------------------


def attach_quali_numbers(rows: DataFrame, quali: DataFrame) -> DataFrame:
    """``rows`` (with a numeric DriverNumber) plus QualifyingPosition, grid position as fallback.

    The qualifying side is first reduced to one row per car and round, so
    the join is many-to-one and adaptive execution can broadcast it.
    """
    best = quali.groupBy(
        "Series", "Year", "Round", int_text("DriverNumber").alias("DriverNumber")
    ).agg(F.min("QualifyingPosition").alias("__qp"))
    joined = rows.join(best, ["Series", "Year", "Round", "DriverNumber"], "left")
    return joined.withColumn("QualifyingPosition", F.coalesce(F.col("__qp"), F.col("GridPosition"))).drop("__qp")


def attach_quali(finishes: DataFrame, quali: DataFrame) -> DataFrame:
    """Classified finishes with the qualifying place of the same car and round.

    Cars are matched on Series, Year, Round and the car number read as a
    number, so a sprint finds the qualifying of its weekend. Several
    qualifying rows: the smallest place. No match: the grid position.
    """
    return attach_quali_numbers(finishes, quali).select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "DriverNumber", "DriverName", "Team",
        "GridPosition", "Position", "Points", "QualifyingPosition",
    )


def attach_quali_by_name(results: DataFrame, quali: DataFrame) -> DataFrame:
    """Sprint-table form: match on season, exact race name and driver name.

    Qualifying rows get their driver names from the results through the
    code (a code with two spellings gives both). Race rows with no numeric
    place or no grid position are dropped; no place range cut.
    """
    latest = latest_results(results).withColumn("Position", position_number("Position"))
    rows = latest.where(F.col("Position").isNotNull() & F.col("GridPosition").isNotNull())
    names = results.select("Series", "DriverCode", "DriverName").distinct()
    named = quali.select("Series", "Year", "RaceName", "DriverCode", "QualifyingPosition").join(
        names, ["Series", "DriverCode"], "inner"
    )
    best = named.groupBy("Series", "Year", "RaceName", "DriverName").agg(
        F.min("QualifyingPosition").alias("__qp")
    )
    joined = rows.join(best, ["Series", "Year", "RaceName", "DriverName"], "left")
    return joined.select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "DriverName", "GridPosition", "Position",
        F.coalesce(F.col("__qp"), F.col("GridPosition")).alias("QualifyingPosition"),
    )


def quali_seconds(quali: DataFrame) -> DataFrame:
    """Q1, Q2, Q3 in seconds and the best of them, one row per car and round."""
    q = quali.dropDuplicates()
    secs = {f"{c}s": duration_seconds(c) for c in ("Q1", "Q2", "Q3")}
    return q.select(
        "Series", "Year", "Round", "DriverCode", "QualifyingPosition",
        *[v.alias(k) for k, v in secs.items()],
        F.least(*secs.values()).alias("BestSeconds"),
    )


def best_quali_laps(laps: DataFrame) -> DataFrame:
    """Best timed qualifying lap per car with its lap row, and the order it gives.

    Deleted laps are not excluded. Ties on lap time go to the earlier lap.
    """
    timed = laps.where((F.col("Session") == "Q") & F.col("LapTime").isNotNull())
    best = timed.groupBy("Series", "Year", "Round", "Driver").agg(
        F.min(F.struct("LapTime", "LapNumber", "Compound", "Time", "Deleted")).alias("b")
    )
    order = Window.partitionBy("Series", "Year", "Round").orderBy("b.LapTime", "Driver")
    return best.select(
        "Series", "Year", "Round", "Driver", "b.LapNumber", "b.LapTime", "b.Compound", "b.Time",
        "b.Deleted", F.row_number().over(order).alias("QualiOrder"),
    )


def quali_or_laps(quali: DataFrame, laps: DataFrame) -> DataFrame:
    """Qualifying per race from stored results where the race has any, else from laps."""
    stored = quali.dropDuplicates()
    from_results = stored.select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "DriverNumber", "QualifyingPosition",
        F.least(*[duration_seconds(c) for c in ("Q1", "Q2", "Q3")]).alias("BestLap"),
        F.lit("results").alias("Source"),
    )
    covered = stored.select("Series", "Year", "Round").distinct()
    q_laps = laps.where(F.col("Session") == "Q")
    # Hash-aggregate the laps with the text attributes as keys, then fold the few rows per car.
    # Only those rows meet the stored races, so no raw lap is shuffled for the join.
    per_value = q_laps.groupBy("Series", "Year", "Round", "Driver", "DriverNumber", "RaceName").agg(
        F.min("LapTime").alias("BestLap"))
    per_car = per_value.groupBy("Series", "Year", "Round", "Driver").agg(
        F.min("BestLap").alias("BestLap"),
        F.max("DriverNumber").alias("DriverNumber"),
        F.max("RaceName").alias("RaceName"),
    ).where(F.col("BestLap").isNotNull()).join(covered, ["Series", "Year", "Round"], "left_anti")
    order = Window.partitionBy("Series", "Year", "Round").orderBy("BestLap", "Driver")
    from_laps = per_car.select(
        "Series", "Year", "Round", "RaceName", F.col("Driver").alias("DriverCode"), "DriverNumber",
        F.row_number().over(order).cast("double").alias("QualifyingPosition"),
        "BestLap", F.lit("laps").alias("Source"),
    )
    return from_results.unionByName(from_laps)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def race_quali_join(spark: SparkSession, root: str) -> DataFrame:
    """Classified finishes with their qualifying place, grid position as fallback."""
    return attach_quali(classified(load(spark, root, "race_results")), load(spark, root, "quali_results"))


def race_quali_join_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Sprint-table qualifying join on season, race name and driver name."""
    return attach_quali_by_name(load(spark, root, "race_results"), load(spark, root, "quali_results"))


def quali_times_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying session times read into seconds."""
    return quali_seconds(load(spark, root, "quali_results"))


def quali_from_laps(spark: SparkSession, root: str) -> DataFrame:
    """Best qualifying lap of every driver in every qualifying session."""
    return best_quali_laps(load(spark, root, "laps"))


def quali_with_fallback(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Qualifying classification per race, written as a table partitioned by season."""
    table = quali_or_laps(load(spark, root, "quali_results"), load(spark, root, "laps"))
    return read_back(spark, table, out or run_dir(spark, "quali_results"), ["Year"])


# ---------------------------------------------------------------------------
# SQL statements (DuckDB dialect)
# ---------------------------------------------------------------------------

_DUR = r"'^(\d+) days (\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$'"


def _seconds_sql(col: str) -> str:
    parts = [f"CAST(regexp_extract({col}, {_DUR}, {i}) AS DOUBLE)" for i in (1, 2, 3, 4)]
    return (f"CASE WHEN regexp_matches({col}, {_DUR}) THEN "
            f"{parts[0]} * 86400 + {parts[1]} * 3600 + {parts[2]} * 60 + {parts[3]} END")


RACE_QUALI_JOIN_SQL = CLASSIFIED_BASE + """,
q AS (SELECT Series, Year, Round, try_cast(trim(DriverNumber) AS BIGINT) AS num,
             min(QualifyingPosition) AS qp
      FROM (SELECT DISTINCT * FROM quali_results) GROUP BY ALL)
SELECT v.Series, v.Year, v.Round, v.RaceName, v.DriverCode, v.DriverNumber, v.DriverName, v.Team,
       v.GridPosition, v.Position, v.Points, coalesce(q.qp, v.GridPosition) AS QualifyingPosition
FROM valid v LEFT JOIN q
  ON v.Series = q.Series AND v.Year = q.Year AND v.Round = q.Round AND v.DriverNumber = q.num"""

RACE_QUALI_JOIN_BY_NAME_SQL = f"""WITH {latest_cte()},
r AS (SELECT Series, Year, Round, RaceName, DriverCode, DriverName, GridPosition,
             try_cast(trim(Position) AS DOUBLE) AS Position FROM latest),
n AS (SELECT DISTINCT Series, DriverCode, DriverName FROM race_results),
q AS (SELECT q.Series, q.Year, q.RaceName, n.DriverName, min(q.QualifyingPosition) AS qp
      FROM (SELECT DISTINCT * FROM quali_results) q JOIN n
        ON q.Series = n.Series AND q.DriverCode = n.DriverCode
      GROUP BY ALL)
SELECT r.Series, r.Year, r.Round, r.RaceName, r.DriverCode, r.DriverName, r.GridPosition, r.Position,
       coalesce(q.qp, r.GridPosition) AS QualifyingPosition
FROM r LEFT JOIN q ON r.Series = q.Series AND r.Year = q.Year AND r.RaceName = q.RaceName
                  AND r.DriverName = q.DriverName
WHERE r.Position IS NOT NULL AND r.GridPosition IS NOT NULL"""

QUALI_TIMES_SECONDS_SQL = f"""WITH q AS (SELECT DISTINCT * FROM quali_results),
s AS (SELECT Series, Year, Round, DriverCode, QualifyingPosition,
             {_seconds_sql('Q1')} AS Q1s, {_seconds_sql('Q2')} AS Q2s, {_seconds_sql('Q3')} AS Q3s
      FROM q)
SELECT *, least(Q1s, Q2s, Q3s) AS BestSeconds FROM s"""

QUALI_FROM_LAPS_SQL = """WITH l AS (SELECT DISTINCT * FROM laps WHERE Session = 'Q' AND LapTime IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY Series, Year, Round, Driver
                                   ORDER BY LapTime, LapNumber) AS rn FROM l)
SELECT Series, Year, Round, Driver, LapNumber, LapTime, Compound, Time, Deleted,
       row_number() OVER (PARTITION BY Series, Year, Round ORDER BY LapTime, Driver) AS QualiOrder
FROM b WHERE rn = 1"""

QUALI_WITH_FALLBACK_SQL = f"""WITH q AS (SELECT DISTINCT * FROM quali_results),
fr AS (SELECT Series, Year, Round, RaceName, DriverCode, DriverNumber, QualifyingPosition,
              least({_seconds_sql('Q1')}, {_seconds_sql('Q2')}, {_seconds_sql('Q3')}) AS BestLap,
              'results' AS Source FROM q),
lq AS (SELECT l.* FROM laps l WHERE Session = 'Q' AND NOT EXISTS (
         SELECT 1 FROM q WHERE q.Series = l.Series AND q.Year = l.Year AND q.Round = l.Round)),
pc AS (SELECT Series, Year, Round, Driver, min(LapTime) AS BestLap, max(DriverNumber) AS DriverNumber,
              max(RaceName) AS RaceName FROM lq GROUP BY ALL HAVING min(LapTime) IS NOT NULL)
SELECT * FROM fr
UNION ALL
SELECT Series, Year, Round, RaceName, Driver AS DriverCode, DriverNumber,
       CAST(row_number() OVER (PARTITION BY Series, Year, Round ORDER BY BestLap, Driver) AS DOUBLE),
       BestLap, 'laps' FROM pc"""
