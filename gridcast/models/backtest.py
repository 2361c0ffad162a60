"""Forecasts of past races from what was known before each round, with models of earlier seasons.

Every input but the row's own grid and qualifying place comes from earlier
rounds: the windows leave out the whole current round, so a race never sees its
sprint. One aggregate gives the sums that a linear fit needs, per season; adding them
up season by season yields the model of every year in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import clip, position_number, season_weight
from gridcast.models.linear import linear_prediction, moments_by, solve_ridge, solve_standardised
from gridcast.operators import regression_metrics
from gridcast.plans.results import latest_results
from gridcast.plans.testing import testing_measures
from gridcast.schemas import MAX_POSITION, RACE_DEFAULT_WEIGHT, RESULT_KEY, YEAR_WEIGHTS
from gridcast.sources import checkpointed, load, read_back, run_dir, write_table

MIDDLE = 11.0  # the place of an unknown car
SEASON = 100  # rounds are numbered 100 * year + round
INPUTS = ["Grid", "Qualifying", "FromPits", "DriverForm", "DriverCareer", "TeamForm", "VenueForm"]
# Testing measures and their values for drivers without testing laps.
TESTING = {"TestingPaceRank": MIDDLE, "NormalizedPace": 0.5, "ReliabilityScore": 0.5}


def forecast_inputs(results: DataFrame, quali: DataFrame) -> DataFrame:
    """The latest row of every car and session with inputs known before its round."""
    best = quali.groupBy("Series", "Year", "Round", "DriverCode").agg(F.min("QualifyingPosition").alias("qualified"))
    latest = latest_results(results).withColumns({
        "Position": position_number("Position"), "when": F.col("Year") * SEASON + F.col("Round")})
    finish = F.when(F.col("Position").between(1, MAX_POSITION), F.col("Position"))

    def before(keys: list[str], seasons: int | None = None) -> Column:
        start = Window.unboundedPreceding if seasons is None else -seasons * SEASON
        return F.avg(finish).over(Window.partitionBy(*keys).orderBy("when").rangeBetween(start, -1))

    driver, grid = ["Series", "DriverCode"], F.when(F.col("GridPosition") > 0, F.col("GridPosition"))
    rows = latest.join(best, ["Series", "Year", "Round", "DriverCode"], "left").withColumns({
        "DriverForm": before(driver, 1), "DriverCareer": before(driver), "TeamForm": before(["Series", "Team"], 1),
        "VenueForm": before([*driver, "RaceName"])})
    known = F.coalesce(grid, "qualified", F.lit(MIDDLE))
    career = F.coalesce("DriverCareer", "TeamForm", known)
    return rows.withColumns({
        "Grid": known, "Qualifying": F.coalesce("qualified", known), "FromPits": (F.col("GridPosition") == 0).cast("double"),
        "DriverForm": F.coalesce("DriverForm", career), "DriverCareer": career, "TeamForm": F.coalesce("TeamForm", career),
        "VenueForm": F.coalesce("VenueForm", career)}).na.fill(0.0, ["FromPits"]).drop("qualified", "when")


def forecasts_by_season(rows: DataFrame, inputs: list[str], alpha: float = 1.0, weight: str | None = None) -> Column:
    """The clipped forecast of every row by the model of all seasons before its own; its grid place without one."""
    known = rows.where(F.col("Position").between(1, MAX_POSITION))
    seasons = sorted(moments_by(known, "Position", inputs, "Year", weight).items())
    cases, total = [], None
    years = [year for year, _ in seasons] + [None]
    for (_, moments), until in zip(seasons, years[1:], strict=True):
        total = moments if total is None else total + moments
        # This model serves the seasons up to and including the next one with results.
        fits = F.col("Year") > years[len(cases)]
        cases.append((fits if until is None else fits & (F.col("Year") <= until),
                      linear_prediction(inputs, *solve_standardised(solve_ridge, total, alpha))))
    made = reduce(lambda out, case: F.when(case[0], case[1]).otherwise(out), cases, F.col("Grid"))
    return clip(made)


def backtest(results: DataFrame, quali: DataFrame) -> DataFrame:
    """Forecast and predicted place of every row after the first season."""
    rows = checkpointed(forecast_inputs(results, quali))
    first = rows.agg(F.min("Year")).first()[0]
    order = Window.partitionBy("Series", "Year", "Round", "RaceName").orderBy(
        "PredictedPosition", F.col("GridPosition").asc_nulls_last(), "DriverCode")
    made = rows.withColumn("PredictedPosition", forecasts_by_season(rows, INPUTS)).where(F.col("Year") > F.lit(first))
    return made.select(*RESULT_KEY, "GridPosition", "Position", "PredictedPosition",
                       F.row_number().over(order).alias("PredictedPlace"))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of all past races, written beside their accuracy per season."""
    path = run_dir(spark, "backtest")
    made = read_back(spark, backtest(load(spark, root, "race_results"), load(spark, root, "quali_results")), f"{path}/forecasts")
    finished = made.where(F.col("Position").between(1, MAX_POSITION))
    write_table(regression_metrics(finished, ["Year"], "Position", "PredictedPosition"), f"{path}/accuracy")
    return made


def option_errors(results: DataFrame, quali: DataFrame, testing: DataFrame) -> DataFrame:
    """Errors of last season's forecasts with and without season weights and testing measures."""
    neutral = {c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in TESTING.items()}
    measured = testing_measures(testing).select("Series", "Year", F.col("Driver").alias("DriverName"), *TESTING)
    rows = checkpointed(forecast_inputs(results, quali).join(measured, ["Series", "Year", "DriverName"], "left").withColumns(
        neutral | {"Weight": season_weight("Year", YEAR_WEIGHTS, RACE_DEFAULT_WEIGHT)}))
    last = rows.agg(F.max("Year")).first()[0]
    asked = rows.where((F.col("Year") == F.lit(last)) & F.col("Position").between(1, MAX_POSITION))
    errors = []
    for weights in (False, True):
        for tests in (False, True):
            made = forecasts_by_season(rows, INPUTS + list(TESTING) * tests, weight="Weight" if weights else None)
            scored = regression_metrics(asked.withColumn("made", made).withColumn("all", F.lit(1)), ["all"], "Position", "made")
            errors.append(scored.select(F.lit(weights).alias("SeasonWeights"), F.lit(tests).alias("TestingFeatures"),
                                        "Rows", "MAE", "RMSE", "Hit3"))
    table = checkpointed(reduce(DataFrame.unionByName, errors))
    options = F.col("SeasonWeights").cast("int") + F.col("TestingFeatures").cast("int")
    best = table.agg(F.min(F.struct("MAE", options.alias("n"), (~F.col("SeasonWeights")).alias("plain"))).alias("b")).first()
    if best["b"] is None:
        return table.withColumn("Best", F.lit(False))
    mae, n, plain = best["b"]
    return table.withColumn("Best", (F.col("MAE") == mae) & (options == n) & (F.col("SeasonWeights") != F.lit(plain)))


def training_options_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether season weights and testing measures make forecasts of the newest season better."""
    return option_errors(load(spark, root, "race_results"), load(spark, root, "quali_results"), load(spark, root, "testing_laps"))
