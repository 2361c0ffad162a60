"""Venue records of drivers and teams.

Three views of a competitor's record at a venue:

* ``circuit_driver``: all seasons, later ones included (a summary);
* ``driver_track_past``: strictly earlier results only (a training feature
  that cannot see the future);
* ``track_profile_ladder``: for scoring an upcoming race, with a fallback
  from the exact venue name to a loose name match to the career record.

The ladder never pairs raw result rows: results are first folded into one
row per competitor and venue name (count, sum, sum of squares, minimum), and
only those few dozen rows per competitor are matched against the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import deal_by_key, expanding_past
from gridcast.plans.drivers import CAREER_STATS_CTE, RESULT_ORDER_SQL, career_stats_from_latest, result_order
from gridcast.plans.results import CLASSIFIED_BASE, classified, classified_from_latest, latest_results
from gridcast.schemas import CURRENT_SEASON
from gridcast.sources import checkpointed, load

NO_HISTORY_BEST = 20.0
NO_HISTORY_SPREAD = 5.0
NEUTRAL_PLACE = 11.0
MIN_RESULTS_FOR_SPREAD = 3


def venue_records(finishes: DataFrame) -> DataFrame:
    """Per (Series, RaceName, DriverName): mean and best place and number of results."""
    return finishes.groupBy("Series", "RaceName", "DriverName").agg(
        F.avg("Position").alias("CircuitAvgPosition"),
        F.min("Position").alias("CircuitBestPosition"),
        F.count(F.lit(1)).alias("CircuitRacesCount"),
    )


def spread(n: Column, sd: Column) -> Column:
    """Sample standard deviation when there are enough results, else the neutral spread."""
    return F.when(n >= MIN_RESULTS_FOR_SPREAD, sd).otherwise(F.lit(NO_HISTORY_SPREAD))


def driver_venue_past(finishes: DataFrame, stats: DataFrame) -> DataFrame:
    """Driver's record at the venue from strictly earlier results, with no-history fallbacks."""
    past = expanding_past(["Series", "DriverCode", "RaceName"], result_order())
    n = F.count("Position").over(past)
    with_past = finishes.select(
        "Series", "Year", "Round", "RaceName", "DriverCode", "DriverName",
        F.avg("Position").over(past).alias("__avg"),
        F.min("Position").over(past).alias("__best"),
        n.alias("DriverTrackRaces"),
        spread(n, F.stddev_samp("Position").over(past)).alias("DriverTrackConsistency"),
    )
    joined = with_past.join(stats.select("Series", "DriverName", "AvgFinishPosition"),
                            ["Series", "DriverName"], "left")
    return joined.select(
        "Series", "Year", "Round", "RaceName", "DriverCode",
        F.coalesce("__avg", "AvgFinishPosition").alias("DriverTrackAvg"),
        F.coalesce(F.col("__best"), F.lit(NO_HISTORY_BEST)).alias("DriverTrackBest"),
        "DriverTrackRaces", "DriverTrackConsistency",
    )


def fold_results(finishes: DataFrame) -> DataFrame:
    """Classified finishes folded to one row per (Series, code, name, team, venue).

    Count, sum, sum of squares and best place are additive, so every
    driver, team and venue record the ladder needs is a re-aggregation of
    this much smaller table. It is checkpointed to the shared folder: its
    consumers push different filters into their plans, which would otherwise
    stop Spark from sharing one computation of it, so the finishes would be
    read and shuffled once per consumer.
    """
    return checkpointed(finishes.groupBy("Series", "DriverCode", "DriverName", "Team", "RaceName").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Position").alias("s"),
        F.sum(F.col("Position") * F.col("Position")).alias("ss"),
        F.min("Position").alias("lo"),
    ))


def _sums(folded: DataFrame, keys: list[str]) -> DataFrame:
    return folded.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"),
                                     F.sum("ss").alias("ss"), F.min("lo").alias("lo"))


def _ladder_match(races: DataFrame, sums: DataFrame, who: str) -> DataFrame:
    """Per (competitor, race): venue sums by exact name, by loose name, and over all venues.

    Each race is paired with every venue the competitor has a record at (a
    few dozen per competitor) and one aggregation picks the three views. The
    pairs are many times the races, so those few rows are dealt to many tasks first.
    """
    hist = sums.withColumnRenamed("RaceName", "__venue")
    exact = F.col("__venue") == F.col("RaceName")
    loose = F.lower("__venue").contains(F.lower("__key"))

    def agg(cond, prefix):
        return [F.sum(F.when(cond, F.col("n"))).alias(f"{prefix}n"), F.sum(F.when(cond, F.col("s"))).alias(f"{prefix}s"),
                F.sum(F.when(cond, F.col("ss"))).alias(f"{prefix}ss"), F.min(F.when(cond, F.col("lo"))).alias(f"{prefix}lo")]

    return deal_by_key(races, "Series", who, "RaceName").join(hist, ["Series", who], "left").groupBy("Series", who, "RaceName").agg(
        *agg(exact, "e_"), *agg(loose, "l_"), *agg(F.lit(True), "a_"))


def _pick(prefix_exact: str, prefix_loose: str, field: str):
    has_exact = F.coalesce(F.col(f"{prefix_exact}n"), F.lit(0)) > 0
    return F.when(has_exact, F.col(f"{prefix_exact}{field}")).otherwise(F.col(f"{prefix_loose}{field}"))


def venue_ladder(drivers: DataFrame, calendar: DataFrame, finishes: DataFrame,
                 season: int = CURRENT_SEASON, folded: DataFrame | None = None) -> DataFrame:
    """Driver and team venue record for every roster driver and race of ``season``.

    ``folded`` may pass a :func:`fold_results` table already computed.
    """
    folded = folded if folded is not None else fold_results(finishes)
    roster = drivers.select("Series", F.col("code").alias("DriverCode"), F.col("team").alias("Team")) \
        .dropDuplicates(["Series", "DriverCode"])
    races = calendar.where(F.col("Year") == season).select(
        "Series", F.col("name").alias("RaceName"),
    ).distinct().withColumn("__key", F.trim(F.replace(F.col("RaceName"), F.lit(" Grand Prix"), F.lit(""))))
    pairs = roster.join(races, "Series", "inner")

    drv = _ladder_match(pairs.select("Series", "DriverCode", "RaceName", "__key"),
                        _sums(folded, ["Series", "DriverCode", "RaceName"]), "DriverCode")
    team = _ladder_match(pairs.select("Series", "Team", "RaceName", "__key").distinct(),
                         _sums(folded, ["Series", "Team", "RaceName"]), "Team")
    out = pairs.join(drv, ["Series", "DriverCode", "RaceName"], "left").join(
        team.select("Series", "Team", "RaceName",
                    (_pick("e_", "l_", "s") / _pick("e_", "l_", "n")).alias("__t_venue"),
                    (F.col("a_s") / F.col("a_n")).alias("__t_all")),
        ["Series", "Team", "RaceName"], "left")
    n = F.coalesce(_pick("e_", "l_", "n"), F.lit(0)).cast("bigint")
    s, ss = _pick("e_", "l_", "s"), _pick("e_", "l_", "ss")
    var = (ss - s * s / n) / (n - 1)
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    return out.select(
        "Series", "DriverCode", "RaceName",
        F.coalesce(s / n, F.col("a_s") / F.col("a_n"), F.lit(NEUTRAL_PLACE)).alias("DriverTrackAvg"),
        F.coalesce(_pick("e_", "l_", "lo"), F.col("a_lo"), F.lit(NO_HISTORY_BEST)).alias("DriverTrackBest"),
        n.alias("DriverTrackRaces"),
        spread(n, sd).alias("DriverTrackConsistency"),
        F.coalesce(F.col("__t_venue"), F.col("__t_all"), F.lit(NEUTRAL_PLACE)).alias("TeamTrackAvg"),
    )


def circuit_driver(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's record at each venue over all seasons."""
    return venue_records(classified(load(spark, root, "race_results")))


def driver_track_past(spark: SparkSession, root: str) -> DataFrame:
    """Each result with the driver's record at the venue from strictly earlier results."""
    latest = latest_results(load(spark, root, "race_results"))
    return driver_venue_past(classified_from_latest(latest), career_stats_from_latest(latest))


def track_profile_ladder(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    """Venue record with fallbacks for every roster driver and race of the current season."""
    return venue_ladder(load(spark, root, "drivers"), load(spark, root, "calendar"),
                        classified(load(spark, root, "race_results")), season)


# SQL statements (DuckDB dialect)

CIRCUIT_DRIVER_SQL = CLASSIFIED_BASE + """
SELECT Series, RaceName, DriverName, avg(Position) AS CircuitAvgPosition,
       min(Position) AS CircuitBestPosition, count(*) AS CircuitRacesCount
FROM valid GROUP BY Series, RaceName, DriverName"""

_PAST = (f"OVER (PARTITION BY Series, DriverCode, RaceName ORDER BY {RESULT_ORDER_SQL} "
         "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")

DRIVER_TRACK_PAST_SQL = CLASSIFIED_BASE + ",\n" + CAREER_STATS_CTE + f""",
p AS (SELECT *, avg(Position) {_PAST} AS a, min(Position) {_PAST} AS b, count(Position) {_PAST} AS n,
             stddev_samp(Position) {_PAST} AS sd FROM valid)
SELECT p.Series, p.Year, p.Round, p.RaceName, p.DriverCode,
       coalesce(p.a, s.AvgFinishPosition) AS DriverTrackAvg, coalesce(p.b, 20) AS DriverTrackBest,
       p.n AS DriverTrackRaces, CASE WHEN p.n >= 3 THEN p.sd ELSE 5.0 END AS DriverTrackConsistency
FROM p LEFT JOIN stats s ON p.Series = s.Series AND p.DriverName = s.DriverName"""

TRACK_PROFILE_LADDER_SQL = CLASSIFIED_BASE + """,
roster AS (SELECT DISTINCT ON (Series, code) Series, code AS DriverCode, team AS Team FROM drivers),
races AS (SELECT DISTINCT Series, name AS RaceName, trim(replace(name, ' Grand Prix', '')) AS k
          FROM calendar WHERE Year = 2026),
pairs AS (SELECT r.*, c.RaceName, c.k FROM roster r JOIN races c ON r.Series = c.Series),
dex AS (SELECT p.Series, p.DriverCode, p.RaceName, count(v.Position) AS n, avg(v.Position) AS a,
               min(v.Position) AS b, stddev_samp(v.Position) AS sd
        FROM pairs p JOIN valid v ON v.Series = p.Series AND v.DriverCode = p.DriverCode
                                 AND v.RaceName = p.RaceName GROUP BY ALL),
dlo AS (SELECT p.Series, p.DriverCode, p.RaceName, count(v.Position) AS n, avg(v.Position) AS a,
               min(v.Position) AS b, stddev_samp(v.Position) AS sd
        FROM pairs p JOIN valid v ON v.Series = p.Series AND v.DriverCode = p.DriverCode
                                 AND contains(lower(v.RaceName), lower(p.k)) GROUP BY ALL),
tex AS (SELECT p.Series, p.Team, p.RaceName, avg(v.Position) AS a
        FROM (SELECT DISTINCT Series, Team, RaceName FROM pairs) p
        JOIN valid v ON v.Series = p.Series AND v.Team = p.Team AND v.RaceName = p.RaceName GROUP BY ALL),
tlo AS (SELECT p.Series, p.Team, p.RaceName, avg(v.Position) AS a
        FROM (SELECT DISTINCT Series, Team, RaceName, k FROM pairs) p
        JOIN valid v ON v.Series = p.Series AND v.Team = p.Team
                    AND contains(lower(v.RaceName), lower(p.k)) GROUP BY ALL),
dall AS (SELECT Series, DriverCode, avg(Position) AS a, min(Position) AS b FROM valid GROUP BY ALL),
tall AS (SELECT Series, Team, avg(Position) AS a FROM valid GROUP BY ALL)
SELECT p.Series, p.DriverCode, p.RaceName,
       coalesce(CASE WHEN dex.n > 0 THEN dex.a ELSE dlo.a END, dall.a, 11.0) AS DriverTrackAvg,
       coalesce(CASE WHEN dex.n > 0 THEN dex.b ELSE dlo.b END, dall.b, 20.0) AS DriverTrackBest,
       coalesce(CASE WHEN dex.n > 0 THEN dex.n ELSE dlo.n END, 0) AS DriverTrackRaces,
       CASE WHEN coalesce(CASE WHEN dex.n > 0 THEN dex.n ELSE dlo.n END, 0) >= 3
            THEN CASE WHEN dex.n > 0 THEN dex.sd ELSE dlo.sd END ELSE 5.0 END AS DriverTrackConsistency,
       coalesce(CASE WHEN tex.a IS NOT NULL THEN tex.a ELSE tlo.a END, tall.a, 11.0) AS TeamTrackAvg
FROM pairs p
LEFT JOIN dex ON dex.Series = p.Series AND dex.DriverCode = p.DriverCode AND dex.RaceName = p.RaceName
LEFT JOIN dlo ON dlo.Series = p.Series AND dlo.DriverCode = p.DriverCode AND dlo.RaceName = p.RaceName
LEFT JOIN tex ON tex.Series = p.Series AND tex.Team = p.Team AND tex.RaceName = p.RaceName
LEFT JOIN tlo ON tlo.Series = p.Series AND tlo.Team = p.Team AND tlo.RaceName = p.RaceName
LEFT JOIN dall ON dall.Series = p.Series AND dall.DriverCode = p.DriverCode
LEFT JOIN tall ON tall.Series = p.Series AND tall.Team = p.Team"""
