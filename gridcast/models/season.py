"""The current season: updating store and model after a weekend, and forecasts of what is left of it."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import clip, date_value, points_for_place
from gridcast.models.stacking import RACE_STACK, StackedModel, StackSpec
from gridcast.models.training import SEED, current_race_model, ranked_grids, retrain_after_ingest
from gridcast.operators import deal_by_key
from gridcast.plans.calendar import DEFAULT_NOW, DEFAULT_TODAY, rounds_to_fetch
from gridcast.plans.incremental import due_new_rows
from gridcast.plans.qualifying import quali_or_laps
from gridcast.plans.results import classified, merge_feed, scored_rows
from gridcast.plans.scenarios import default_grids, history_features
from gridcast.schemas import CURRENT_SEASON, POINTS_BY_PLACE
from gridcast.sources import checkpointed, load, read_back, run_dir

ROUND = ["Series", "Year", "Round"]


def season_update(spark: SparkSession, root: str, season: int = CURRENT_SEASON, now: dt.datetime = DEFAULT_NOW,
                  spec: StackSpec = RACE_STACK) -> DataFrame:
    """Add the rounds that became available and retrain only if there are any; what was done, per championship.

    The updated results are written to the shared folder. The retrained model
    becomes the current one for all later scoring; without new rounds nothing is
    written or trained and the current model stays.
    """
    store, feed, calendar = (load(spark, root, name) for name in ("race_results", "round_feed", "calendar"))
    added = checkpointed(due_new_rows(store, feed, calendar, season, now).select("Series", "Round"))
    retrained = bool(added.limit(1).count())
    if retrained:
        retrain_after_ingest(spark, root, spec, season, now)
    due = rounds_to_fetch(calendar, store, now, season).groupBy("Series").agg(F.count_distinct("Round").alias("DueRounds"))
    new = added.groupBy("Series").agg(F.count_distinct("Round").alias("AddedRounds"), F.count(F.lit(1)).alias("AddedResults"))
    last = store.where(F.col("Year") == season).select("Series", "Round").unionByName(added).groupBy("Series").agg(
        F.max("Round").alias("LastRound"))
    out = calendar.where(F.col("Year") == season).select("Series").distinct()
    for part in (due, new, last):
        out = out.join(part, "Series", "left")
    return out.na.fill(0).withColumn("Retrained", F.lit(retrained))


def remaining_races(calendar: DataFrame, season: int, today: dt.date) -> DataFrame:
    """Rounds of the season dated after ``today``."""
    return calendar.where((F.col("Year") == season) & (date_value("date") > F.lit(today)))


def forecast_races(spark: SparkSession, root: str, season: int, today: dt.date, spec: StackSpec = RACE_STACK) -> DataFrame:
    """Every remaining race run from its default grid, scored with the current race model."""
    drivers, calendar = load(spark, root, "drivers"), load(spark, root, "calendar")
    roster = drivers.dropDuplicates(["Series", "code"]).select("Series", F.col("code").alias("DriverCode"), F.col(
        "name").alias("DriverName"), F.col("team").alias("Team"), F.col("number").alias("DriverNumber"))
    grids = default_grids(drivers, remaining_races(calendar, season, today), season).join(roster, ["Series", "DriverCode"])
    entries = checkpointed(grids.withColumns({
        "request_id": F.concat_ws("/", "Series", "Round"), "g": F.col("GridPosition").cast("double")}))
    feats = history_features(entries, drivers, calendar, classified(load(spark, root, "race_results")), season)
    model = StackedModel.load(spark, current_race_model(spark, root, spec))
    return checkpointed(ranked_grids(model, entries, feats))


def _standing(spark: SparkSession, root: str, season: int, today: dt.date) -> DataFrame:
    """Every rostered driver with the points so far and the number of races left."""
    scored = scored_rows(merge_feed(load(spark, root, "race_results"), load(spark, root, "round_feed")))
    points = scored.where(F.col("Year") == season).groupBy("Series", "DriverCode").agg(F.sum("Points").alias("PointsSoFar"))
    left = remaining_races(load(spark, root, "calendar"), season, today).groupBy("Series").agg(F.count(F.lit(1)).alias("RacesLeft"))
    drivers = load(spark, root, "drivers").select("Series", F.col("code").alias("DriverCode"), F.col(
        "name").alias("DriverName"), F.col("team").alias("Team"))
    return drivers.join(points, ["Series", "DriverCode"], "left").join(left, "Series", "left").na.fill(0, ["PointsSoFar", "RacesLeft"])


def championship_forecast(spark: SparkSession, root: str, season: int = CURRENT_SEASON, today: dt.date = DEFAULT_TODAY,
                          spec: StackSpec = RACE_STACK) -> DataFrame:
    """The final standings if every remaining race ends as forecast."""
    races = forecast_races(spark, root, season, today, spec)
    won = races.groupBy("Series", "DriverCode").agg(F.sum(points_for_place("FinalPosition")).alias("ForecastPoints"))
    table = _standing(spark, root, season, today).join(won, ["Series", "DriverCode"], "left").na.fill(0.0, ["ForecastPoints"])
    order = Window.partitionBy("Series").orderBy(F.desc("TotalPoints"), F.desc("PointsSoFar"), "DriverCode")
    return table.withColumn("TotalPoints", F.col("PointsSoFar") + F.col("ForecastPoints")).select(
        "Series", "DriverCode", "DriverName", "Team", "PointsSoFar", "RacesLeft", "ForecastPoints", "TotalPoints",
        F.row_number().over(order).alias("Rank"))


def simulate_titles(entries: pd.DataFrame, errors: np.ndarray, simulations: int, seed: int) -> pd.DataFrame:
    """Title chances and mean points of one championship's drivers.

    ``entries`` has a row per driver (code, points so far) with the list of places predicted for the races left.
    """
    table = entries.sort_values(["PointsSoFar", "DriverCode"], ascending=[False, True])
    rng = np.random.default_rng([seed, int(table["Series"].iloc[0]) & 0xFFFFFFFF])
    predicted, n = np.stack(table["places"].to_numpy()), len(table)
    prizes = np.zeros(max(n, len(POINTS_BY_PLACE)))
    prizes[:len(POINTS_BY_PLACE)] = POINTS_BY_PLACE
    total = np.repeat(table["PointsSoFar"].to_numpy()[None], simulations, axis=0)
    # The quantiles are evenly spaced, so the one below a drawn share is found without a search.
    steps = np.linspace(0, 1, len(errors))
    slopes = np.diff(errors) / np.diff(steps)
    for places in predicted.T:
        share = rng.random((simulations, n))
        below = (share * len(slopes)).astype(np.int64)
        run = places + (slopes[below] * (share - steps[below]) + errors[below])
        np.put_along_axis(total, order := run.argsort(axis=1), np.take_along_axis(total, order, 1) + prizes[:n], 1)
    # The first of equal totals has more points so far, then the smaller code.
    champions = np.bincount((total > total.max(axis=1, keepdims=True) - 1e-9).argmax(axis=1), minlength=n)
    return table[["Series", "DriverCode"]].assign(ExpectedPoints=total.mean(axis=0), TitleProbability=champions / simulations)


def simulated_odds(asked: DataFrame, errors: np.ndarray, simulations: int, seed: int) -> DataFrame:
    """:func:`simulate_titles` of every championship in ``asked``, spread over many tasks."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        return simulate_titles(group, errors, simulations, seed)

    return deal_by_key(asked, "Series").groupBy("Series").applyInPandas(
        run, "Series bigint, DriverCode string, ExpectedPoints double, TitleProbability double")


def title_odds(spark: SparkSession, root: str, season: int = CURRENT_SEASON, today: dt.date = DEFAULT_TODAY,
               simulations: int = 10_000, seed: int = SEED, spec: StackSpec = RACE_STACK) -> DataFrame:
    """Each driver's chance to win the season, from many runs of the remaining races.

    A run adds to each predicted place an error like those the model made on its
    test rows. A group is one championship's roster, so it stays small.
    """
    races = forecast_races(spark, root, season, today, spec)
    quantiles = spark.read.parquet(f"{current_race_model(spark, root, spec)}/errors").orderBy("step").toArrow()
    errors = quantiles["error"].to_numpy()
    places = races.groupBy("Series", "DriverCode").agg(F.transform(F.array_sort(F.collect_list(F.struct(
        "request_id", "PredictedPosition"))), lambda r: r["PredictedPosition"]).alias("places"))
    standing = checkpointed(_standing(spark, root, season, today))
    asked = standing.dropDuplicates(["Series", "DriverCode"]).join(places, ["Series", "DriverCode"], "left").select(
        "Series", "DriverCode", "PointsSoFar", F.coalesce("places", F.array().cast("array<double>")).alias("places"))
    made = simulated_odds(asked, errors, simulations, seed)
    return standing.join(made, ["Series", "DriverCode"]).select(
        "Series", "DriverCode", "DriverName", "Team", "PointsSoFar", "RacesLeft", "ExpectedPoints", "TitleProbability")


def race_weekend_forecast(spark: SparkSession, root: str, season: int = CURRENT_SEASON, spec: StackSpec = RACE_STACK) -> DataFrame:
    """The finishing order of every qualified race of the season without a stored result, from its real grid."""
    results, drivers, calendar = (load(spark, root, name) for name in ("race_results", "drivers", "calendar"))
    due = calendar.where(F.col("Year") == season).select("Series", "Year", F.col("round").alias("Round"), F.col(
        "name").alias("RaceName")).join(results.select(*ROUND).distinct(), ROUND, "left_anti")
    tried = quali_or_laps(load(spark, root, "quali_results"), load(spark, root, "laps")).select(
        *ROUND, "DriverCode", "QualifyingPosition")
    roster = drivers.dropDuplicates(["Series", "code"]).select("Series", F.col("code").alias("DriverCode"), F.col(
        "name").alias("DriverName"), F.col("team").alias("Team"))
    entries = checkpointed(tried.join(due, ROUND).join(roster, ["Series", "DriverCode"], "left").withColumns({
        "request_id": F.concat_ws("/", "Series", "Round"), "g": F.col("QualifyingPosition").cast("double")}))
    feats = history_features(entries, drivers, calendar, classified(results), season)
    model = StackedModel.load(spark, current_race_model(spark, root, spec))
    scored = model.transform(feats).select("request_id", "DriverCode", clip("prediction").alias("PredictedPosition"))
    order = Window.partitionBy("request_id").orderBy("PredictedPosition", "QualifyingPosition", "DriverCode")
    made = entries.join(scored, ["request_id", "DriverCode"]).withColumn("PredictedPlace", F.row_number().over(order))
    return read_back(spark, made.select(*ROUND, "RaceName", "DriverCode", "DriverName", "Team", F.col("g").alias("QualifyingPosition"),
                                        "PredictedPosition", "PredictedPlace"), run_dir(spark, "weekend_forecast"))
