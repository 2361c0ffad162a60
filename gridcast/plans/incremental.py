"""Keeping the results store current as new rounds are fetched.

Three ways to apply a feed of freshly fetched rounds to the stored results:

* ``ingest``: add current-season rounds that are due (calendar date plus
  three hours) and newer than anything stored; rows without a numeric
  place are not taken;
* ``append_missing``: add any round the store lacks;
* ``replace``: swap stored rounds for their freshest fetched version.

Of a fetched round only the rows of its latest fetch are used. Each
operation is idempotent: applied again to its own output with the same feed
it changes nothing. The ``*_store`` functions apply an operation to a
parquet store in place: additions are appended as new files of the
Year folders, replaced rounds as a new batch in a folder of the store, which
``read_store`` reads in place of the store's older rows of those rounds.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import position_number
from gridcast.plans.calendar import DEFAULT_NOW, available_at, utc_instant
from gridcast.schemas import CURRENT_SEASON, RESULTS
from gridcast.sources import load, load_optional, read_back, run_dir, write_table
from gridcast.sources.tables import table_path

ROUND_KEY = ["Series", "Year", "Round"]
COLUMNS = RESULTS.fieldNames()
# Folders of a store, which plain table scans skip: replaced rounds by batch,
# and the path of the table that the store builds on, if any.
BATCHES, BASE = "_replaced/batches", "_replaced/base"


def latest_fetch_rows(feed: DataFrame) -> DataFrame:
    """Rows of each fetched round that carry the round's latest FetchedAt."""
    newest = feed.groupBy(*ROUND_KEY).agg(F.max("FetchedAt").alias("FetchedAt"))
    return feed.join(newest, [*ROUND_KEY, "FetchedAt"], "left_semi")


def due_new_rows(store: DataFrame, feed: DataFrame, calendar: DataFrame,
                 season: int = CURRENT_SEASON, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Feed rows to add: due, newer than the store's last round, latest fetch, numeric place."""
    due = calendar.where((F.col("Year") == season) & (available_at() <= utc_instant(now))).select(
        "Series", "Year", F.col("round").alias("Round")).distinct()
    stored = store.where(F.col("Year") == season).groupBy("Series").agg(F.max("Round").alias("__max_round"))
    candidates = feed.where(F.col("Year") == season).join(due, ROUND_KEY, "left_semi")
    fresh = latest_fetch_rows(candidates).join(stored, "Series", "left")
    return fresh.where(
        (F.col("Round") > F.coalesce(F.col("__max_round"), F.lit(0))) & position_number("Position").isNotNull()
    ).select(*COLUMNS)


def missing_round_rows(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Latest-fetch feed rows of rounds the store has no row of."""
    absent = feed.join(store.select(*ROUND_KEY).distinct(), ROUND_KEY, "left_anti")
    return latest_fetch_rows(absent).select(*COLUMNS)


def ingest(store: DataFrame, feed: DataFrame, calendar: DataFrame, season: int = CURRENT_SEASON,
           now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Store rows unchanged (repeats kept) plus the due new rounds' rows."""
    return store.select(*COLUMNS).unionByName(due_new_rows(store, feed, calendar, season, now))


def append_missing(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Store rows unchanged plus the latest fetch of every round the store lacks."""
    return store.select(*COLUMNS).unionByName(missing_round_rows(store, feed))


def replace(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Store rows of rounds not in the feed, plus the latest fetch of every feed round."""
    kept = store.join(feed.select(*ROUND_KEY).distinct(), ROUND_KEY, "left_anti")
    return kept.select(*COLUMNS).unionByName(latest_fetch_rows(feed).select(*COLUMNS))


def added_rounds(added: DataFrame) -> DataFrame:
    """Which rounds an operation added, with their row counts."""
    return added.groupBy(*ROUND_KEY).agg(F.count(F.lit(1)).alias("Rows"))


# In-place operations on a parquet store partitioned by Year.


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store at ``path``, each replaced round as its newest batch has it."""
    store = spark.read.schema(RESULTS).parquet(path).select(*COLUMNS)
    for base in load_optional(spark, f"{path}/{BASE}", T.StructType().add("path", "string")).collect():
        store = store.unionByName(read_store(spark, base["path"]))
    batches = load_optional(spark, f"{path}/{BATCHES}", T.StructType([*RESULTS.fields, T.StructField("Batch", T.LongType())]))
    newest = batches.groupBy(*ROUND_KEY).agg(F.max("Batch").alias("Batch"))
    return replace(store, batches.join(newest, [*ROUND_KEY, "Batch"], "left_semi"))


def ingest_store(spark: SparkSession, path: str, feed: DataFrame, calendar: DataFrame,
                 season: int = CURRENT_SEASON, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Append the due new rounds to the store at ``path``; returns the rounds added.

    The report (one row per added round) is written first, to a folder of
    the store whose name starts with an underscore, which table scans skip;
    the rows are then appended as new files of their Year folders.
    Run again, the store already holds those rounds and nothing is added.
    """
    new_rows = due_new_rows(read_store(spark, path), feed, calendar, season, now)
    report_path = f"{path}/_ingest_reports/{uuid.uuid4().hex}"
    write_table(added_rounds(new_rows), report_path)
    write_table(new_rows, path, ["Year"], mode="append")
    return spark.read.parquet(report_path)


def replace_store(spark: SparkSession, store: DataFrame, path: str, feed: DataFrame) -> DataFrame:
    """Write the freshest fetch of the feed's rounds to ``path``; returns the store as it now reads.

    The store's own files stay as they are: readers leave out its rows of the
    rounds that the new batch holds.
    """
    fresh = read_back(spark, latest_fetch_rows(feed).select(*COLUMNS), path)
    return replace(store, fresh)


def replace_rounds(spark: SparkSession, path: str, feed: DataFrame) -> DataFrame:
    """Replace the feed's rounds in the store at ``path``; returns the store as it now reads.

    Only the replaced rounds are written, as a batch numbered by the clock.
    """
    replace_store(spark, read_store(spark, path), f"{path}/{BATCHES}/Batch={time.time_ns()}", feed)
    return read_store(spark, path)


# Jobs: the given stored tables are the store; the updated store is written
# to a fresh folder and read back.


def round_ingest(spark: SparkSession, root: str, season: int = CURRENT_SEASON,
                 now: dt.datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Stored results plus newly available current-season rounds from the feed, added once.

    The feed is read with its declared schema. The updated table is written
    to ``<out>/results`` and the rounds it added, with their row counts, to
    ``<out>/added_rounds``.
    """
    store, feed, cal = load(spark, root, "race_results"), load(spark, root, "round_feed"), load(spark, root, "calendar")
    base = out or run_dir(spark, "round_ingest")
    added = due_new_rows(store, feed, cal, season, now)
    write_table(added_rounds(added), f"{base}/added_rounds")
    updated = store.select(*COLUMNS).unionByName(added)
    return read_back(spark, updated, f"{base}/results", ["Year"])


def idempotent_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored results plus the latest fetch of every feed round the store lacks."""
    updated = append_missing(load(spark, root, "race_results"), load(spark, root, "round_feed"))
    return read_back(spark, updated, out or run_dir(spark, "race_results"), ["Year"])


def round_replace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored results with every feed round replaced by its freshest fetch.

    The updated store is at ``out``, for ``read_store``. Only the replaced
    rounds are written there, beside the path of the stored table, which stays
    as it is. Run again with the same ``out``, the first batch is written anew.
    """
    path, stored = out or run_dir(spark, "race_results"), table_path(root, "race_results")
    write_table(spark.createDataFrame([(stored,)], "path string"), f"{path}/{BASE}")
    replace_store(spark, load(spark, root, "race_results"), f"{path}/{BATCHES}/Batch=0", load(spark, root, "round_feed"))
    return read_store(spark, path)


# SQL statements (DuckDB dialect), clock parameters at their defaults.

_LATEST_FEED = """lf AS (SELECT f.* FROM {src} f JOIN (
      SELECT Series, Year, Round, max(FetchedAt) AS mf FROM {src} GROUP BY ALL) m
    ON f.Series = m.Series AND f.Year = m.Year AND f.Round = m.Round AND f.FetchedAt = m.mf)"""

ROUND_INGEST_SQL = """WITH due AS (SELECT DISTINCT Series, Year, round AS Round FROM calendar
             WHERE Year = 2026 AND CAST(date AS DATE) + INTERVAL 3 HOUR <= TIMESTAMP '2026-07-15 00:00:00'),
cand AS (SELECT f.* FROM round_feed f SEMI JOIN due d
           ON f.Series = d.Series AND f.Year = d.Year AND f.Round = d.Round WHERE f.Year = 2026),
""" + _LATEST_FEED.format(src="cand") + """,
m AS (SELECT Series, max(Round) AS mr FROM race_results WHERE Year = 2026 GROUP BY Series)
SELECT * FROM race_results
UNION ALL
SELECT lf.* FROM lf LEFT JOIN m ON lf.Series = m.Series
WHERE lf.Round > coalesce(m.mr, 0) AND try_cast(trim(lf.Position) AS DOUBLE) IS NOT NULL"""

IDEMPOTENT_APPEND_SQL = """WITH absent AS (SELECT f.* FROM round_feed f ANTI JOIN race_results s
               ON f.Series = s.Series AND f.Year = s.Year AND f.Round = s.Round),
""" + _LATEST_FEED.format(src="absent") + """
SELECT * FROM race_results UNION ALL SELECT * FROM lf"""

ROUND_REPLACE_SQL = "WITH " + _LATEST_FEED.format(src="round_feed") + """
SELECT s.* FROM race_results s ANTI JOIN round_feed f
  ON f.Series = s.Series AND f.Year = s.Year AND f.Round = s.Round
UNION ALL SELECT * FROM lf"""
