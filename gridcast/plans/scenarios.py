"""What-if starting grids: parsing, validation, model inputs, ranking, responses.

A request names a race and a grid (driver code -> starting slot). Requests
are a table, scored together in one job rather than one call at a time:

1. :func:`grid_entries` explodes each JSON body into one row per grid entry;
2. :func:`validate` gives every request one reason (``'ok'`` when valid);
3. :func:`history_features` / :func:`stats_features` build model inputs for
   every entry of a valid request;
4. :func:`rank_scored` turns predicted places into a finishing order;
5. :func:`responses` serialises each ranked request into its response.

Bodies are parsed into Spark's VARIANT type, so a value that is not an
integer, a cut-off body or a grid that is not an object yields nulls and a
rejection reason instead of a failed task. Every per-request group is a
single grid, bounded by the roster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import clip, json_value
from gridcast.plans.drivers import career_stats
from gridcast.plans.results import classified
from gridcast.plans.venues import fold_results, venue_ladder
from gridcast.schemas import CURRENT_SEASON, NON_TRACK_FEATURES, RACE_FEATURES
from gridcast.sources import checkpointed, load

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Rejection reasons, in the order they are checked.
REASONS = ["malformed", "race", "empty", "code", "count", "duplicate", "range"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """One typed row per request: object flag, race text and its grid entries.

    Each body is parsed once into VARIANT; the grid becomes an array of
    (DriverCode, GridPosition) with GridPosition null for a value that is
    not an integer. Entries keep the body's keys as given.
    """
    with_v = requests.select("request_id", "Series", json_value("Body").alias("__v"))
    grid = F.try_variant_get("__v", "$.grid_positions", "map<string,variant>")

    def entry(e):
        value = e["value"]
        slot = F.when(F.schema_of_variant(value).isin(*INTEGER_TYPES), F.try_variant_get(value, "$", "int"))
        return F.struct(e["key"].alias("DriverCode"), slot.alias("GridPosition"))

    return with_v.select(
        "request_id", "Series",
        F.coalesce(F.schema_of_variant("__v").startswith("OBJECT"), F.lit(False)).alias("IsObject"),
        F.try_variant_get("__v", "$.race", "string").alias("Race"),
        F.transform(F.map_entries(grid), entry).alias("Grid"),
    )


def entries_of(parsed: DataFrame) -> DataFrame:
    """One row per grid entry of each well-formed request."""
    return parsed.where("IsObject").select("request_id", "Series", "Race", F.explode("Grid").alias("e")).select(
        "request_id", "Series", "Race", "e.DriverCode", "e.GridPosition")


def grid_entries(requests: DataFrame) -> DataFrame:
    """One row per grid entry of each well-formed request: race text, code, slot (null if not an integer)."""
    return entries_of(parse_requests(requests))


def _roster(drivers: DataFrame) -> DataFrame:
    return drivers.dropDuplicates(["Series", "code"])


def validate(requests: DataFrame, drivers: DataFrame, calendar: DataFrame,
             season: int = CURRENT_SEASON, parsed: DataFrame | None = None) -> DataFrame:
    """One row per request: matched calendar race name, number of entries, first failing check.

    ``parsed`` may pass the :func:`parse_requests` of ``requests`` already built.
    """
    parsed = parsed if parsed is not None else parse_requests(requests)
    entries = entries_of(parsed)
    roster = _roster(drivers)
    sizes = roster.groupBy("Series").agg(F.count(F.lit(1)).alias("__roster"))
    names = calendar.where(F.col("Year") == season).groupBy("Series", F.lower("name").alias("__key")) \
        .agg(F.min("name").alias("RaceName"))
    checked = entries.join(
        roster.select("Series", F.col("code").alias("DriverCode"), F.lit(True).alias("__known")),
        ["Series", "DriverCode"], "left",
    ).join(sizes, "Series", "left")
    per_request = checked.groupBy("request_id").agg(
        F.count_if(F.col("__known").isNull()).alias("__unknown"),
        F.count("GridPosition").alias("__slots"),
        F.count_distinct("GridPosition").alias("__distinct"),
        F.count_if(F.col("GridPosition").isNull() | (F.col("GridPosition") < 1)
                   | (F.col("GridPosition") > F.col("__roster"))).alias("__out_of_range"),
    )
    req = parsed.withColumn("__key", F.lower(F.trim("Race"))) \
        .join(names, ["Series", "__key"], "left") \
        .join(sizes, "Series", "left") \
        .join(per_request, "request_id", "left")
    n = F.coalesce(F.size("Grid"), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n)
    reason = (F.when(~F.col("IsObject"), "malformed")
              .when(F.col("RaceName").isNull(), "race")
              .when(n == 0, "empty")
              .when(F.col("__unknown") > 0, "code")
              .when(n != F.coalesce(F.col("__roster"), F.lit(0)), "count")
              .when(F.col("__slots") != F.col("__distinct"), "duplicate")
              .when(F.col("__out_of_range") > 0, "range")
              .otherwise("ok"))
    return req.select("request_id", "Series", "RaceName", n.cast("int").alias("Entries"), reason.alias("Reason"))


def valid_entries(requests: DataFrame, drivers: DataFrame, calendar: DataFrame,
                  season: int = CURRENT_SEASON) -> DataFrame:
    """Entries of 'ok' requests with the matched race and the roster's name, team and number.

    The bodies are parsed once and checkpointed; validation and the entries
    both read that copy.
    """
    parsed = checkpointed(parse_requests(requests))
    entries = entries_of(parsed)
    ok = validate(requests, drivers, calendar, season, parsed).where(F.col("Reason") == "ok") \
        .select("request_id", "RaceName")
    roster = _roster(drivers).select("Series", F.col("code").alias("DriverCode"), F.col("name").alias("DriverName"),
                                     F.col("team").alias("Team"), F.col("number").alias("DriverNumber"))
    return entries.join(ok, "request_id").join(roster, ["Series", "DriverCode"]).select(
        "request_id", "Series", "RaceName", "DriverCode", "DriverName", "Team", "DriverNumber",
        F.col("GridPosition").cast("double").alias("g"),
    )


def default_grids(drivers: DataFrame, calendar: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """For every race of ``season``, the roster ordered by championships (desc), then number."""
    order = Window.partitionBy("Series").orderBy(F.col("championships").desc(), "number")
    ranked = _roster(drivers).select("Series", F.col("code").alias("DriverCode"),
                                     F.row_number().over(order).alias("GridPosition"))
    races = calendar.where(F.col("Year") == season).select("Series", F.col("round").alias("Round"),
                                                            F.col("name").alias("RaceName"))
    return races.join(ranked, "Series").select("Series", "Round", "RaceName", "DriverCode", "GridPosition")


def _tier(g: Column, small: float, middle: float, large: float) -> Column:
    return F.when(g <= 5, small).when(g <= 10, middle).otherwise(large)


def history_features(entries: DataFrame, drivers: DataFrame, calendar: DataFrame, finishes: DataFrame,
                     season: int = CURRENT_SEASON) -> DataFrame:
    """The 30 race inputs per entry from race history, the venue ladder and neutral values.

    History is the driver's classified finishes by code, else by roster
    name. Without history, mean and best place and points follow the grid
    slot: up to 5 -> (5, 1, 100), up to 10 -> (8, 5, 50), else (14, 10, 10).
    """
    folded = fold_results(finishes)
    by_code = folded.groupBy("Series", "DriverCode").agg(
        (F.sum("s") / F.sum("n")).alias("__a_code"), F.min("lo").alias("__b_code"))
    by_name = folded.groupBy("Series", "DriverName").agg(
        (F.sum("s") / F.sum("n")).alias("__a_name"), F.min("lo").alias("__b_name"))
    ladder = venue_ladder(drivers, calendar, finishes, season, folded)
    e = entries.join(by_code, ["Series", "DriverCode"], "left").join(by_name, ["Series", "DriverName"], "left") \
        .join(ladder, ["Series", "DriverCode", "RaceName"], "left")
    has_code = F.col("__a_code").isNotNull()
    has_hist = has_code | F.col("__a_name").isNotNull()
    g = F.col("g")
    a = F.when(has_code, F.col("__a_code")).when(has_hist, F.col("__a_name")).otherwise(_tier(g, 5.0, 8.0, 14.0))
    b = F.when(has_code, F.col("__b_code")).when(has_hist, F.col("__b_name")).otherwise(_tier(g, 1.0, 5.0, 10.0))
    total = F.when(has_hist, 0.0).otherwise(_tier(g, 100.0, 50.0, 10.0))
    per_race = F.when(has_hist, 0.0).otherwise(total / 20)
    values = {
        "GridPosition": g, "QualifyingPosition": g,
        "Position_Rolling_3": a, "Position_Rolling_5": a, "Position_Rolling_10": a,
        "GridPosition_Rolling_3": g, "GridPosition_Rolling_5": g,
        "Points_Rolling_3": per_race, "Points_Rolling_5": per_race,
        "PositionsGained_Rolling_3": F.lit(0.0), "PositionsGained_Rolling_5": F.lit(0.0),
        "RecentForm": a, "AvgFinishPosition": a, "AvgGridPosition": g, "TotalPoints": total, "BestFinish": b,
        "TeamYearPoints": F.lit(200.0), "TeamYearAvgPosition": F.lit(11.0), "TeamRaceAvgPosition": F.lit(11.0),
        "ChampionshipsWon": F.lit(0.0), "YearsInSeries": F.lit(10.0),
        "CircuitAvgPosition": F.lit(11.0), "CircuitBestPosition": F.lit(6.0), "CircuitRacesCount": F.lit(3.0),
        "DriverTrackAvg": F.col("DriverTrackAvg"), "DriverTrackBest": F.col("DriverTrackBest"),
        "DriverTrackRaces": F.col("DriverTrackRaces"), "TeamTrackAvg": F.col("TeamTrackAvg"),
        "DriverTrackConsistency": F.col("DriverTrackConsistency"), "RecencyWeight": F.lit(2.0),
    }
    return e.select("request_id", "DriverCode", *[values[c].cast("double").alias(c) for c in RACE_FEATURES])


def stats_features(entries: DataFrame, stats: DataFrame, teams: DataFrame) -> DataFrame:
    """The 25 non-track race inputs per entry from career statistics and team records."""
    s = stats.select("Series", "DriverName", "AvgFinishPosition", "AvgGridPosition", "TotalPoints", "BestFinish",
                     F.lit(True).alias("__has_stats"))
    t = teams.dropDuplicates(["Series", "Team"]).select("Series", "Team", "ChampionshipsWon", "YearsInSeries",
                                                         F.lit(True).alias("__has_team"))
    e = entries.join(s, ["Series", "DriverName"], "left").join(t, ["Series", "Team"], "left")
    has_s, has_t = F.col("__has_stats").isNotNull(), F.col("__has_team").isNotNull()
    g = F.col("g")
    a = F.when(has_s, F.col("AvgFinishPosition")).otherwise(15.0)
    ag = F.when(has_s, F.col("AvgGridPosition")).otherwise(15.0)
    tot = F.when(has_s, F.col("TotalPoints")).otherwise(0.0)
    b = F.when(has_s, F.col("BestFinish")).otherwise(20.0)
    per_race = F.when(tot > 0, tot / 20).otherwise(0.0)
    values = {
        "GridPosition": g, "QualifyingPosition": g,
        "Position_Rolling_3": a, "Position_Rolling_5": a, "Position_Rolling_10": a,
        "GridPosition_Rolling_3": ag, "GridPosition_Rolling_5": ag,
        "Points_Rolling_3": per_race, "Points_Rolling_5": per_race,
        "PositionsGained_Rolling_3": F.lit(0.0), "PositionsGained_Rolling_5": F.lit(0.0),
        "RecentForm": a, "AvgFinishPosition": a, "AvgGridPosition": ag, "TotalPoints": tot, "BestFinish": b,
        "TeamYearPoints": F.lit(300.0), "TeamYearAvgPosition": F.lit(10.0), "TeamRaceAvgPosition": F.lit(10.0),
        "ChampionshipsWon": F.when(has_t, F.col("ChampionshipsWon")).otherwise(0),
        "YearsInSeries": F.when(has_t, F.col("YearsInSeries")).otherwise(5),
        "CircuitAvgPosition": a, "CircuitBestPosition": b, "CircuitRacesCount": F.lit(0.0),
        "RecencyWeight": F.lit(2.0),
    }
    return e.select("request_id", "DriverCode", *[values[c].cast("double").alias(c) for c in NON_TRACK_FEATURES])


def stand_in_score(features: DataFrame) -> DataFrame:
    """A fixed linear stand-in for a trained model: half recent form, half grid slot."""
    return features.withColumn("prediction", 0.5 * F.col("Position_Rolling_3") + 0.5 * F.col("GridPosition"))


def rank_scored(scored: DataFrame, entries: DataFrame) -> DataFrame:
    """Clip predictions to the field, order each request, add places gained and a +/-2 interval."""
    e = entries.select("request_id", "DriverCode", "DriverNumber", "Series", "DriverName", "Team")
    s = scored.select("request_id", "DriverCode", "GridPosition", clip("prediction").alias("PredictedPosition"))
    order = Window.partitionBy("request_id").orderBy("PredictedPosition", "GridPosition", "DriverNumber")
    ranked = s.join(e, ["request_id", "DriverCode"]).withColumn("FinalPosition", F.row_number().over(order))
    return ranked.select(
        "request_id", "Series", "DriverCode", "DriverNumber", "DriverName", "Team", "GridPosition",
        "PredictedPosition", "FinalPosition",
        (F.col("GridPosition") - F.col("FinalPosition")).alias("PositionChange"),
        F.greatest(F.lit(1.0), F.col("PredictedPosition") - 2).alias("IntervalLow"),
        F.least(F.lit(22.0), F.col("PredictedPosition") + 2).alias("IntervalHigh"),
    )


def responses(ranked: DataFrame) -> DataFrame:
    """One JSON document per request: its ranked entries in finishing order."""
    item = F.struct(
        F.col("FinalPosition").cast("int").alias("position"),
        F.round("PredictedPosition", 2).alias("predictedPosition"),
        F.col("DriverNumber").alias("driverNumber"),
        F.col("DriverCode").alias("driverCode"),
        F.col("DriverName").alias("driverName"),
        F.col("Team").alias("team"),
        F.col("GridPosition").cast("int").alias("gridPosition"),
        F.col("PositionChange").cast("int").alias("positionsGained"),
    )
    docs = ranked.groupBy("request_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return docs.select("request_id", F.to_json("items").alias("Response"))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def request_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Requests, roster and calendar tables under ``root``."""
    return (load(spark, root, "scenario_requests"), load(spark, root, "drivers"), load(spark, root, "calendar"))


def scenario_from_json(spark: SparkSession, root: str) -> DataFrame:
    """One row per grid entry of each what-if request body."""
    return grid_entries(load(spark, root, "scenario_requests"))


def scenario_validation(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    """One reason per what-if request, 'ok' for valid ones."""
    req, drv, cal = request_inputs(spark, root)
    return validate(req, drv, cal, season, checkpointed(parse_requests(req)))


def default_grid(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    """Default what-if grid of every current-season race: the roster by championships won."""
    return default_grids(load(spark, root, "drivers"), load(spark, root, "calendar"), season)


def scenario_history_inputs(spark: SparkSession, root: str, season: int = CURRENT_SEASON
                            ) -> tuple[DataFrame, DataFrame]:
    """Entries of the valid requests under ``root`` and their 30 history-based model inputs."""
    req, drv, cal = request_inputs(spark, root)
    entries = valid_entries(req, drv, cal, season)
    feats = history_features(entries, drv, cal, classified(load(spark, root, "race_results")), season)
    return entries, feats


def scenario_features_history(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    """30 model inputs for every driver of every valid what-if grid, from history."""
    return scenario_history_inputs(spark, root, season)[1]


def scenario_features_stats(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    """25 non-track model inputs for every driver of every valid what-if grid, from statistics."""
    req, drv, cal = request_inputs(spark, root)
    entries = valid_entries(req, drv, cal, season)
    return stats_features(entries, career_stats(load(spark, root, "race_results")), load(spark, root, "teams"))


def rank_predictions(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    """Ranked finishing order of every valid what-if grid from the stand-in score."""
    entries, feats = scenario_history_inputs(spark, root, season)
    return rank_scored(stand_in_score(feats), entries).select(
        "request_id", "DriverCode", "DriverNumber", "GridPosition", "PredictedPosition", "FinalPosition",
        "PositionChange", "IntervalLow", "IntervalHigh")


def scenario_response_json(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    """The response document of every valid what-if request, stand-in score."""
    entries, feats = scenario_history_inputs(spark, root, season)
    return responses(rank_scored(stand_in_score(feats), entries))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB dialect)
# ---------------------------------------------------------------------------

SCENARIO_ENTRIES_CTE = """obj AS (SELECT request_id, Series, Body FROM scenario_requests
        WHERE CASE WHEN json_valid(Body) THEN json_type(Body) = 'OBJECT' ELSE false END),
ent AS (SELECT request_id, Series, json_extract_string(Body, '$.race') AS Race, k AS DriverCode,
               json_extract(json_extract(Body, '$.grid_positions'), '$."' || k || '"') AS val
        FROM (SELECT *, unnest(json_keys(json_extract(Body, '$.grid_positions'))) AS k FROM obj
              WHERE json_type(json_extract(Body, '$.grid_positions')) = 'OBJECT')),
entries AS (SELECT request_id, Series, Race, DriverCode,
                   CASE WHEN json_type(val) IN ('BIGINT', 'UBIGINT')
                        THEN try_cast(val::VARCHAR AS INTEGER) END AS GridPosition FROM ent)"""

SCENARIO_FROM_JSON_SQL = "WITH " + SCENARIO_ENTRIES_CTE + "\nSELECT * FROM entries"

SCENARIO_VALIDATION_CTE = SCENARIO_ENTRIES_CTE + """,
roster AS (SELECT DISTINCT ON (Series, code) * FROM drivers),
sizes AS (SELECT Series, count(*) AS rs FROM roster GROUP BY Series),
names AS (SELECT Series, lower(name) AS k, min(name) AS RaceName FROM calendar WHERE Year = 2026 GROUP BY ALL),
agg AS (SELECT e.request_id, count(*) FILTER (WHERE r.code IS NULL) AS unknown,
               count(e.GridPosition) AS slots, count(DISTINCT e.GridPosition) AS dist,
               count(*) FILTER (WHERE e.GridPosition IS NULL OR e.GridPosition < 1 OR e.GridPosition > s.rs) AS bad
        FROM entries e LEFT JOIN roster r ON r.Series = e.Series AND r.code = e.DriverCode
        LEFT JOIN sizes s ON s.Series = e.Series GROUP BY e.request_id),
req0 AS (SELECT q.request_id, q.Series, q.Body,
                CASE WHEN json_valid(q.Body) THEN json_type(q.Body) = 'OBJECT' ELSE false END AS is_obj
         FROM scenario_requests q),
req AS (SELECT request_id, Series, is_obj,
               CASE WHEN is_obj THEN json_extract_string(Body, '$.race') END AS Race,
               CASE WHEN NOT is_obj THEN 0
                    WHEN json_type(json_extract(Body, '$.grid_positions')) = 'OBJECT'
                    THEN len(json_keys(json_extract(Body, '$.grid_positions'))) ELSE 0 END AS n
        FROM req0),
validation AS (
  SELECT req.request_id, req.Series, names.RaceName, CAST(req.n AS INTEGER) AS Entries,
         CASE WHEN NOT req.is_obj THEN 'malformed'
              WHEN names.RaceName IS NULL THEN 'race'
              WHEN req.n = 0 THEN 'empty'
              WHEN agg.unknown > 0 THEN 'code'
              WHEN req.n <> coalesce(sizes.rs, 0) THEN 'count'
              WHEN agg.slots <> agg.dist THEN 'duplicate'
              WHEN agg.bad > 0 THEN 'range'
              ELSE 'ok' END AS Reason
  FROM req LEFT JOIN names ON names.Series = req.Series AND names.k = lower(trim(req.Race))
  LEFT JOIN sizes ON sizes.Series = req.Series LEFT JOIN agg ON agg.request_id = req.request_id)"""

SCENARIO_VALIDATION_SQL = "WITH " + SCENARIO_VALIDATION_CTE + "\nSELECT * FROM validation"

DEFAULT_GRID_SQL = """WITH roster AS (SELECT DISTINCT ON (Series, code) * FROM drivers),
ranked AS (SELECT Series, code AS DriverCode,
                  row_number() OVER (PARTITION BY Series ORDER BY championships DESC, number) AS GridPosition
           FROM roster)
SELECT c.Series, c.round AS Round, c.name AS RaceName, r.DriverCode, r.GridPosition
FROM calendar c JOIN ranked r ON c.Series = r.Series WHERE c.Year = 2026"""


def _ladder_cte() -> str:
    from gridcast.plans.venues import TRACK_PROFILE_LADDER_SQL

    return f"ladder AS ({TRACK_PROFILE_LADDER_SQL})"


def _ok_entries_sql() -> str:
    from gridcast.plans.results import VALID_CTE, latest_cte

    return ("WITH " + SCENARIO_VALIDATION_CTE + ",\n" + latest_cte() + ",\n" + VALID_CTE + """,
ok_entries AS (
  SELECT e.request_id, e.Series, v.RaceName, e.DriverCode, r.name AS DriverName, r.team AS Team,
         r.number AS DriverNumber, CAST(e.GridPosition AS DOUBLE) AS g
  FROM entries e JOIN validation v ON v.request_id = e.request_id AND v.Reason = 'ok'
  JOIN roster r ON r.Series = e.Series AND r.code = e.DriverCode)""")


_HISTORY_BODY = """,
""" + "{ladder}" + """,
bycode AS (SELECT Series, DriverCode, avg(Position) AS a, min(Position) AS b FROM valid GROUP BY ALL),
byname AS (SELECT Series, DriverName, avg(Position) AS a, min(Position) AS b FROM valid GROUP BY ALL),
h AS (SELECT o.*, l.DriverTrackAvg, l.DriverTrackBest, l.DriverTrackRaces, l.TeamTrackAvg,
             l.DriverTrackConsistency,
             (bc.a IS NOT NULL OR bn.a IS NOT NULL) AS has_hist,
             CASE WHEN bc.a IS NOT NULL THEN bc.a WHEN bn.a IS NOT NULL THEN bn.a
                  WHEN o.g <= 5 THEN 5 WHEN o.g <= 10 THEN 8 ELSE 14 END AS A,
             CASE WHEN bc.a IS NOT NULL THEN bc.b WHEN bn.a IS NOT NULL THEN bn.b
                  WHEN o.g <= 5 THEN 1 WHEN o.g <= 10 THEN 5 ELSE 10 END AS B
      FROM ok_entries o
      LEFT JOIN bycode bc ON bc.Series = o.Series AND bc.DriverCode = o.DriverCode
      LEFT JOIN byname bn ON bn.Series = o.Series AND bn.DriverName = o.DriverName
      LEFT JOIN ladder l ON l.Series = o.Series AND l.DriverCode = o.DriverCode AND l.RaceName = o.RaceName),
hp AS (SELECT *, CASE WHEN has_hist THEN 0 WHEN g <= 5 THEN 100 WHEN g <= 10 THEN 50 ELSE 10 END AS T FROM h),
features AS (
  SELECT request_id, DriverCode, g AS GridPosition, g AS QualifyingPosition,
         A AS Position_Rolling_3, A AS Position_Rolling_5, A AS Position_Rolling_10,
         g AS GridPosition_Rolling_3, g AS GridPosition_Rolling_5,
         T / 20.0 AS Points_Rolling_3, T / 20.0 AS Points_Rolling_5,
         0.0 AS PositionsGained_Rolling_3, 0.0 AS PositionsGained_Rolling_5,
         A AS RecentForm, A AS AvgFinishPosition, g AS AvgGridPosition, T AS TotalPoints, B AS BestFinish,
         200.0 AS TeamYearPoints, 11.0 AS TeamYearAvgPosition, 11.0 AS TeamRaceAvgPosition,
         0.0 AS ChampionshipsWon, 10.0 AS YearsInSeries,
         11.0 AS CircuitAvgPosition, 6.0 AS CircuitBestPosition, 3.0 AS CircuitRacesCount,
         DriverTrackAvg, DriverTrackBest, DriverTrackRaces, TeamTrackAvg, DriverTrackConsistency,
         2.0 AS RecencyWeight,
         DriverNumber, DriverName, Team
  FROM hp)"""


def _history_sql() -> str:
    return _ok_entries_sql() + _HISTORY_BODY.replace("{ladder}", _ladder_cte())


SCENARIO_FEATURES_HISTORY_SQL = _history_sql() + "\nSELECT " + ", ".join(
    ["request_id", "DriverCode", *RACE_FEATURES]) + " FROM features"

_RANKED = """,
ranked AS (
  SELECT request_id, DriverCode, DriverNumber, DriverName, Team, GridPosition,
         least(greatest(0.5 * Position_Rolling_3 + 0.5 * GridPosition, 1), 22) AS PredictedPosition
  FROM features),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY PredictedPosition, GridPosition, DriverNumber) AS FinalPosition
  FROM ranked)"""

RANK_PREDICTIONS_SQL = _history_sql() + _RANKED + """
SELECT request_id, DriverCode, DriverNumber, GridPosition, PredictedPosition, FinalPosition,
       GridPosition - FinalPosition AS PositionChange,
       greatest(1, PredictedPosition - 2) AS IntervalLow, least(22, PredictedPosition + 2) AS IntervalHigh
FROM placed"""

SCENARIO_RESPONSE_JSON_SQL = _history_sql() + _RANKED + """
SELECT request_id, to_json(list({'position': FinalPosition::INTEGER,
                                 'predictedPosition': round(PredictedPosition, 2),
                                 'driverNumber': DriverNumber, 'driverCode': DriverCode,
                                 'driverName': DriverName, 'team': Team,
                                 'gridPosition': GridPosition::INTEGER,
                                 'positionsGained': (GridPosition - FinalPosition)::INTEGER}
                                ORDER BY FinalPosition))::VARCHAR AS Response
FROM placed GROUP BY request_id"""

SCENARIO_FEATURES_STATS_SQL = _ok_entries_sql() + """,
stats AS (SELECT Series, DriverName, avg(pos) AS a, avg(GridPosition) AS ag,
                 coalesce(sum(Points), 0) AS t, min(pos) AS b
          FROM (SELECT *, try_cast(trim(Position) AS DOUBLE) AS pos FROM latest) GROUP BY ALL),
tm AS (SELECT DISTINCT ON (Series, Team) * FROM teams),
j AS (SELECT o.request_id, o.DriverCode, o.g,
             s.DriverName IS NOT NULL AS hs, t.Team IS NOT NULL AS ht,
             CASE WHEN s.DriverName IS NOT NULL THEN s.a ELSE 15 END AS A,
             CASE WHEN s.DriverName IS NOT NULL THEN s.ag ELSE 15 END AS AG,
             CASE WHEN s.DriverName IS NOT NULL THEN s.t ELSE 0 END AS T,
             CASE WHEN s.DriverName IS NOT NULL THEN s.b ELSE 20 END AS B,
             CASE WHEN t.Team IS NOT NULL THEN t.ChampionshipsWon ELSE 0 END AS CW,
             CASE WHEN t.Team IS NOT NULL THEN t.YearsInSeries ELSE 5 END AS YS
      FROM ok_entries o
      LEFT JOIN stats s ON s.Series = o.Series AND s.DriverName = o.DriverName
      LEFT JOIN tm t ON t.Series = o.Series AND t.Team = o.Team)
SELECT request_id, DriverCode, g AS GridPosition, g AS QualifyingPosition,
       A AS Position_Rolling_3, A AS Position_Rolling_5, A AS Position_Rolling_10,
       AG AS GridPosition_Rolling_3, AG AS GridPosition_Rolling_5,
       CASE WHEN T > 0 THEN T / 20 ELSE 0 END AS Points_Rolling_3,
       CASE WHEN T > 0 THEN T / 20 ELSE 0 END AS Points_Rolling_5,
       0.0 AS PositionsGained_Rolling_3, 0.0 AS PositionsGained_Rolling_5,
       A AS RecentForm, A AS AvgFinishPosition, AG AS AvgGridPosition, T AS TotalPoints, B AS BestFinish,
       300.0 AS TeamYearPoints, 10.0 AS TeamYearAvgPosition, 10.0 AS TeamRaceAvgPosition,
       CAST(CW AS DOUBLE) AS ChampionshipsWon, CAST(YS AS DOUBLE) AS YearsInSeries,
       A AS CircuitAvgPosition, B AS CircuitBestPosition, 0.0 AS CircuitRacesCount, 2.0 AS RecencyWeight
FROM j"""
