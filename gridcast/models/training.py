"""Training jobs: split, base-model fits, the stacked race and sprint models, scoring.

The training tables are written to the shared folder and read back before
any model sees them: fits pass over their input several times, and a
short lineage (a parquet scan) keeps every pass, and any recomputation
after a lost executor, cheap.

The split is exact and reproducible: per season, ``ceil(20%)`` of the rows
are held out, chosen by a seeded hash of each row's key (see
:mod:`gridcast.operators.ranking`).

Trained models stay in the shared folder and are found again by the data they
were fitted on (see :mod:`gridcast.models.versions`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import clip
from gridcast.models.linear import coefficient_table, moments_by, solve_lasso, solve_ridge
from gridcast.models.stacking import (
    BASES,
    RACE_STACK,
    SPRINT_STACK,
    StackedModel,
    StackSpec,
    fit_stack,
    fit_tree_bases,
    out_of_fold,
)
from gridcast.models.trees import predictions
from gridcast.models.versions import digest, newest, remember
from gridcast.operators import regression_metrics, stratified_split
from gridcast.plans import scenarios as SC
from gridcast.plans.calendar import DEFAULT_NOW
from gridcast.plans.drivers import career_stats
from gridcast.plans.incremental import ingest
from gridcast.plans.race_table import build_race_table, standardise
from gridcast.plans.results import classified
from gridcast.plans.sprint_table import build_sprint_table
from gridcast.schemas import CURRENT_SEASON, NON_TRACK_FEATURES, RACE_FEATURES, RESULT_KEY, SPRINT_FEATURES
from gridcast.sources import checkpointed, load, read_back, run_dir, write_table

LABEL = "Position"
SEED = 42
TEST_SHARE = 0.2
# Quoted test error of the main race model; the sprint model is compared with it.
QUOTED_MAIN_MAE = 1.27
STANDARDISED_INPUTS = ["GridPosition_z", "QualifyingPosition_z", "Points_z"]


def split_rows(table: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``Split`` ('train'/'test'): per season exactly ceil(20%) test rows, by a seeded key hash."""
    return stratified_split(table, ["Year"], RESULT_KEY, seed, TEST_SHARE)


def clipped_predictions(model: StackedModel, table: DataFrame) -> DataFrame:
    """Split, finishing place and clipped prediction of every row, kept because applying the model is the costly part."""
    return checkpointed(model.transform(table).select("Split", LABEL, clip("prediction").alias("prediction")))


def metrics_by_split(scored: DataFrame) -> DataFrame:
    """Rows, MAE, RMSE, R2 and hit rates of the clipped prediction, per split."""
    out = regression_metrics(scored, ["Split"], LABEL, "prediction")
    return out.select("Split", "Rows", "MAE", "RMSE", "R2", "Hit1", "Hit2", "Hit3")


def error_quantiles(scored: DataFrame, steps: int = 200) -> DataFrame:
    """Evenly spaced quantiles of how far test rows finished behind their prediction."""
    error = F.col(LABEL) - F.col("prediction")
    shares = F.array(*[F.lit(i / steps) for i in range(steps + 1)])
    made = scored.where("Split = 'test'").agg(F.percentile(error, shares).alias("error"))
    return made.select(F.posexplode("error").alias("step", "error"))


def grid_baseline_mae(table: DataFrame, split: str = "test") -> float:
    """MAE of predicting the grid slot (11 when unknown) on one split."""
    guess = F.coalesce(F.col("GridPosition"), F.lit(11.0))
    return table.where(F.col("Split") == split).agg(F.avg(F.abs(guess - F.col(LABEL)))).first()[0]


# ---------------------------------------------------------------------------
# Training tables
# ---------------------------------------------------------------------------


def race_training_table(spark: SparkSession, root: str, results: DataFrame | None = None) -> DataFrame:
    """The race table with its split, written to the shared folder and read back."""
    res = results if results is not None else load(spark, root, "race_results")
    table = split_rows(build_race_table(res, load(spark, root, "quali_results"), load(spark, root, "teams")))
    return read_back(spark, table, run_dir(spark, "race_training"))


def sprint_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The sprint table with its split, written to the shared folder and read back."""
    table = split_rows(build_sprint_table(load(spark, root, "race_results"), load(spark, root, "quali_results")))
    return read_back(spark, table, run_dir(spark, "sprint_training"))


def train_stack(spark: SparkSession, table: DataFrame, features: list[str], spec: StackSpec,
                name: str) -> tuple[StackedModel, str]:
    """Fit the stack on the table's training rows and save model, scaler and feature list together."""
    model, oof = fit_stack(table.where(F.col("Split") == "train"), features, LABEL, RESULT_KEY, spec)
    path = model.save(spark, run_dir(spark, name))
    write_table(oof.select(*RESULT_KEY, "Fold", *BASES), f"{path}/out_of_fold")
    imp = spark.createDataFrame(model.importances(), "Feature string, Importance double")
    write_table(imp.coalesce(1), f"{path}/importances")
    return model, path


def _trained(spark: SparkSession, name: str, features: list[str], spec: StackSpec, inputs: list[DataFrame],
             table: Callable[[], DataFrame], serves: str | None = None, again: bool = False) -> str:
    """Folder of model ``name`` fitted on ``inputs``: the saved one, or a new one if there is none or ``again``."""
    fitted_on = digest((spec, features), *inputs)
    path = None if again else newest(spark, name, FittedOn=fitted_on)
    if not path:
        rows = table()
        model, path = train_stack(spark, rows, features, spec, name)
        scored = clipped_predictions(model, rows)
        write_table(metrics_by_split(scored).coalesce(1), f"{path}/metrics")
        write_table(error_quantiles(scored).coalesce(1), f"{path}/errors")
        remember(spark, name, serves or fitted_on, fitted_on, path)
    return path


def _race_inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return [load(spark, root, name) for name in ("race_results", "quali_results", "teams")]


def trained_race_model(spark: SparkSession, root: str, spec: StackSpec = RACE_STACK, again: bool = False) -> str:
    """Folder of the race model of the stored tables, trained if none is saved or ``again`` is set."""
    return _trained(spark, "race_model", RACE_FEATURES, spec, _race_inputs(spark, root),
                    lambda: race_training_table(spark, root), again=again)


def current_race_model(spark: SparkSession, root: str, spec: StackSpec = RACE_STACK) -> str:
    """Folder of the newest race model that serves the stored tables, one retrained on new rounds included."""
    serves = digest((spec, RACE_FEATURES), *_race_inputs(spark, root))
    return newest(spark, "race_model", Serves=serves) or trained_race_model(spark, root, spec)


def trained_sprint_model(spark: SparkSession, root: str, spec: StackSpec = SPRINT_STACK, again: bool = False) -> str:
    """Folder of the sprint model of the stored tables, trained if none is saved or ``again`` is set."""
    return _trained(spark, "sprint_model", SPRINT_FEATURES, spec, _race_inputs(spark, root)[:2],
                    lambda: sprint_training_table(spark, root), again=again)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def saved_metrics(spark: SparkSession, model_path: str) -> DataFrame:
    """Hold-out metrics stored with a model."""
    return spark.read.parquet(f"{model_path}/metrics").select(
        "Split", "Rows", "MAE", "RMSE", "R2", "Hit1", "Hit2", "Hit3")


def stratified_split_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Reproducible 80/20 split of the classified finishes, stratified by season."""
    rows = classified(load(spark, root, "race_results"))
    return split_rows(rows, seed).select("Series", "Year", "Round", "RaceName", "DriverCode", "Split")


def _linear_fit(spark: SparkSession, root: str, solver, alpha: float) -> DataFrame:
    z = standardise(spark, root)
    coef, icpt = solver(moments_by(z, LABEL, STANDARDISED_INPUTS)[None], alpha)
    return coefficient_table(spark, STANDARDISED_INPUTS, coef, icpt)


def ridge_fit(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients of finishing place on the standardised grid, qualifying and points."""
    return _linear_fit(spark, root, solve_ridge, alpha)


def lasso_fit(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """Lasso coefficients of finishing place on the standardised grid, qualifying and points."""
    return _linear_fit(spark, root, solve_lasso, alpha)


def _tree_fits(spark: SparkSession, root: str, bases: list[str]) -> DataFrame:
    """Fit tree bases on the race and sprint tables' training rows; their size and errors."""
    results = []
    for name, table, features, spec in [
        ("race", race_training_table(spark, root), RACE_FEATURES, RACE_STACK),
        ("sprint", sprint_training_table(spark, root), SPRINT_FEATURES, SPRINT_STACK),
    ]:
        fitted = fit_tree_bases(table.where("Split = 'train'"), features, LABEL, RESULT_KEY, spec, folds=False, bases=bases)
        scored = table.select("Split", LABEL, predictions(fitted, features).alias("made"))
        for base in bases:
            error = F.abs(clip(F.col(f"made.{base}")) - F.col(LABEL))
            results.append(scored.agg(
                F.lit(name).alias("Table"), F.lit(base).alias("Model"), F.lit(len(fitted[base][0].roots)).alias("Trees"),
                F.lit(spec.trees()[base].depth).alias("MaxDepth"), F.count_if(F.col("Split") == "train").alias("TrainRows"),
                F.avg(F.when(F.col("Split") == "train", error)).alias("TrainMAE"),
                F.avg(F.when(F.col("Split") == "test", error)).alias("TestMAE")))
    return reduce(DataFrame.unionByName, results)


def boosted_trees_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit both boosted-tree bases of the race and sprint models; their size and hold-out error."""
    return _tree_fits(spark, root, ["PredBoostA", "PredBoostB"])


def random_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the random-forest base of the race and sprint models; its size and hold-out error."""
    return _tree_fits(spark, root, ["PredForest"])


def stacked_predictions(spark: SparkSession, root: str, spec: StackSpec = RACE_STACK) -> DataFrame:
    """Out-of-fold predictions of the five bases over the race table's training rows.

    When a race model of the same rows is saved, the predictions stored with
    it are returned; otherwise only the fold fits run.
    """
    path = newest(spark, "race_model", FittedOn=digest((spec, RACE_FEATURES), *_race_inputs(spark, root)))
    if path:
        oof = spark.read.parquet(f"{path}/out_of_fold")
    else:
        table = race_training_table(spark, root)
        oof = out_of_fold(table.where(F.col("Split") == "train"), RACE_FEATURES, LABEL, RESULT_KEY, spec)
    return oof.select("Series", "Year", "Round", "RaceName", "DriverCode", "Fold", *BASES)


def train_race_model(spark: SparkSession, root: str, spec: StackSpec = RACE_STACK) -> DataFrame:
    """Train the stacked race model and make it the current one; hold-out metrics per split."""
    return saved_metrics(spark, trained_race_model(spark, root, spec, again=True))


def train_sprint_model(spark: SparkSession, root: str, spec: StackSpec = SPRINT_STACK) -> DataFrame:
    """Train the stacked sprint model and make it the current one; hold-out metrics per split."""
    return saved_metrics(spark, trained_sprint_model(spark, root, spec, again=True))


def feature_importance_top15(spark: SparkSession, root: str, spec: StackSpec = RACE_STACK) -> DataFrame:
    """The fifteen most important inputs of the race model's boosted base, and the track share."""
    path = trained_race_model(spark, root, spec)
    imp = spark.read.parquet(f"{path}/importances")
    share = imp.where(F.col("Feature").contains("Track")).agg(F.coalesce(F.sum("Importance"), F.lit(0.0)))
    track_share = share.first()[0]
    ranked = imp.orderBy(F.col("Importance").desc(), "Feature").limit(15)
    rows = [(i + 1, r["Feature"], r["Importance"], float(track_share)) for i, r in enumerate(ranked.collect())]
    return spark.createDataFrame(rows, "Rank int, Feature string, Importance double, TrackShare double")


def model_comparison(spark: SparkSession, root: str, spec: StackSpec = SPRINT_STACK) -> DataFrame:
    """Sprint model test error against the main model's quoted error."""
    metrics = saved_metrics(spark, trained_sprint_model(spark, root, spec))
    test = metrics.where(F.col("Split") == "test").select("MAE")
    return test.select(
        F.col("MAE").alias("SprintTestMAE"), F.lit(QUOTED_MAIN_MAE).alias("MainModelMAE"),
        (F.col("MAE") - QUOTED_MAIN_MAE).alias("Difference"), (F.col("MAE") < QUOTED_MAIN_MAE).alias("SprintBetter"))


def score_scenarios(spark: SparkSession, root: str, model_path: str | None = None,
                    spec: StackSpec = RACE_STACK) -> DataFrame:
    """Score every valid what-if grid with the current race model into a ranked finishing order.

    Rejected requests and their reasons, and the ranked predictions, are
    written next to each other in one run folder.
    """
    path = model_path or current_race_model(spark, root, spec)
    model = StackedModel.load(spark, path)
    req, drv, cal = SC.request_inputs(spark, root)
    out = run_dir(spark, "scenario_scores")
    write_table(SC.validate(req, drv, cal).where(F.col("Reason") != "ok"), f"{out}/rejected")
    entries, feats = SC.scenario_history_inputs(spark, root)
    return read_back(spark, ranked_grids(model, entries, feats), f"{out}/ranked")


def ranked_grids(model: StackedModel, entries: DataFrame, feats: DataFrame) -> DataFrame:
    """Every entry with its predicted place and its rank within its grid."""
    ranked = SC.rank_scored(model.transform(feats.select("request_id", "DriverCode", *model.features)), entries)
    return ranked.select(
        "request_id", "Series", "DriverCode", "DriverNumber", "DriverName", "Team",
        F.col("GridPosition").cast("int").alias("GridPosition"), "PredictedPosition",
        F.col("FinalPosition").cast("int").alias("FinalPosition"),
        F.col("PositionChange").cast("int").alias("PositionChange"), "IntervalLow", "IntervalHigh")


def stats_model_scoring(spark: SparkSession, root: str, spec: StackSpec = RACE_STACK) -> DataFrame:
    """Score every valid what-if grid from career and team statistics alone, whatever the race.

    The model knows only those inputs. It is saved with its hold-out metrics
    like the race model, and trained if none of the stored tables is saved.
    """
    path = _trained(spark, "stats_model", NON_TRACK_FEATURES, spec, _race_inputs(spark, root),
                    lambda: race_training_table(spark, root))
    entries = checkpointed(SC.valid_entries(*SC.request_inputs(spark, root)))
    feats = SC.stats_features(entries, career_stats(load(spark, root, "race_results")), load(spark, root, "teams"))
    return read_back(spark, ranked_grids(StackedModel.load(spark, path), entries, feats), run_dir(spark, "stats_scores"))


def predicted_podium(spark: SparkSession, root: str, spec: StackSpec = RACE_STACK) -> DataFrame:
    """The predicted top three of every valid what-if grid, scored with the current race model."""
    return score_scenarios(spark, root, spec=spec).where(F.col("FinalPosition") <= 3).select(
        "request_id", "Series", "FinalPosition", "DriverCode", "DriverName", "Team", "GridPosition",
        "PredictedPosition")


def retrain_after_ingest(spark: SparkSession, root: str, spec: StackSpec = RACE_STACK, season: int = CURRENT_SEASON,
                         now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Ingest newly available rounds and retrain the race model on all results; scoring uses it from then on.

    Without new rounds, or when a model of the same results is saved already, nothing is trained.
    """
    stored = _race_inputs(spark, root)
    updated = read_back(spark, ingest(stored[0], load(spark, root, "round_feed"), load(spark, root, "calendar"), season, now),
                        run_dir(spark, "race_results"), ["Year"])
    path = _trained(spark, "race_model", RACE_FEATURES, spec, [updated, *stored[1:]],
                    lambda: race_training_table(spark, root, results=updated),
                    serves=digest((spec, RACE_FEATURES), *stored))
    return saved_metrics(spark, path).withColumn("ModelPath", F.lit(path))


__all__ = [
    "boosted_trees_fit", "feature_importance_top15", "lasso_fit", "model_comparison", "random_forest_fit",
    "predicted_podium", "retrain_after_ingest", "ridge_fit", "score_scenarios", "stacked_predictions", "stats_model_scoring", "stratified_split_job",
    "train_race_model", "train_sprint_model", "grid_baseline_mae",
]
