"""A complete results history: gaps filled from laps, and corrections merged and reported."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import is_sprint_name, position_number
from gridcast.plans.incremental import COLUMNS, replace
from gridcast.plans.laps import classify_from_laps
from gridcast.plans.results import latest_results, merge_feed
from gridcast.schemas import RESULT_KEY, RESULTS
from gridcast.sources import load, read_back, run_dir

SESSION = ["Series", "Year", "Round", "sprint"]


def backfilled(results: DataFrame, feed: DataFrame, laps: DataFrame) -> DataFrame:
    """Stored or fetched results of every session that has any, and classifications from laps for the others."""
    known = merge_feed(results, feed).withColumn("sprint", is_sprint_name("RaceName"))
    # The latest name of a code; of several, the smallest.
    names = known.groupBy("Series", "DriverCode", "FetchedAt").agg(F.min("DriverName").alias("name")).groupBy(
        "Series", "DriverCode").agg(F.max_by("name", "FetchedAt").alias("DriverName"))
    raced = classify_from_laps(laps).withColumn("sprint", is_sprint_name("RaceName"))
    lacking = raced.join(known.select(*SESSION).distinct(), SESSION, "left_anti").join(names, ["Series", "DriverCode"], "left")
    own = {"Position": F.col("Position").cast("int").cast("string"), "Time": F.lit(None), "FetchedAt": F.lit(None)}
    typed = [own.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in RESULTS]
    return known.select(*COLUMNS, F.lit("results").alias("Source")).unionByName(lacking.select(*typed, F.lit("laps").alias("Source")))


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every car and session whose place or points differ between two versions of the results."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return latest_results(df).select(*RESULT_KEY, position_number("Position").alias(f"{name}Position"),
                                         F.col("Points").alias(f"{name}Points"), F.lit(True).alias(name))

    both = side(before, "Old").join(side(after, "New"), RESULT_KEY, "full")
    same = F.col("OldPosition").eqNullSafe(F.col("NewPosition")) & F.col("OldPoints").eqNullSafe(F.col("NewPoints"))
    change = F.when(F.col("Old").isNull(), "added").when(F.col("New").isNull(), "removed").when(~same, "changed")
    return both.withColumn("Change", change).where("Change is not null").select(
        *RESULT_KEY, "Change", "OldPosition", "NewPosition", "OldPoints", "NewPoints")


def merge_version(spark: SparkSession, store: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """The store with the feed's rounds merged in, as a new plain table in a folder of its own under ``path``.

    Folders are numbered by the clock and never changed, so jobs that read an
    older version finish on it, and reading costs the same after any number of merges.
    """
    return read_back(spark, replace(store, feed), f"{path}/{time.time_ns()}", ["Year"])


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The completed results history, written to the shared folder."""
    table = backfilled(load(spark, root, "race_results"), load(spark, root, "round_feed"), load(spark, root, "laps"))
    return read_back(spark, table, run_dir(spark, "history"))


def results_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into a new version of the results and report every place or points change."""
    store = load(spark, root, "race_results")
    return corrections(store, merge_version(spark, store, load(spark, root, "round_feed"), run_dir(spark, "results_versions")))
