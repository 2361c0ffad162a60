"""Finishing ranges from bootstrapped models.

Every iteration draws as many training rows as there are, with replacement, and
fits a ridge model. How many draws fall into each part of the table is drawn
first; each task then deals its share among its own rows. So the draws are those of one
big lottery, yet no row leaves its task, and all models come from one pass.

A second pass predicts every training row from the models that did not draw it.
The spread of these errors, which no model has seen, gives the range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import clip
from gridcast.models.linear import Moments, linear_prediction, solve_ridge, solve_standardised
from gridcast.models.training import LABEL, SEED, race_training_table
from gridcast.plans.scenarios import scenario_history_inputs
from gridcast.schemas import CLIP_HIGH, CLIP_LOW, RACE_FEATURES, RESULT_KEY
from gridcast.sources import checkpointed

PART_ROWS = 50_000


def _by_part(rows: DataFrame, iterations: int, seed: int, schema: str,
             work: Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``work`` on every part's rows (target first) and on how often each iteration draws them."""
    sizes = {r["part"]: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    parts = sorted(sizes)
    share = np.array([sizes[p] for p in parts], float)
    drawn = np.random.default_rng(seed).multinomial(int(share.sum()), share / share.sum(), iterations) if parts else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches if b.num_rows]
        if held:
            table, part = np.nan_to_num(np.concatenate(held)), TaskContext.get().partitionId()
            rng = np.random.default_rng([seed, part])
            times = np.array([np.bincount(rng.integers(0, len(table), n), minlength=len(table))
                              for n in drawn[:, parts.index(part)]])
            yield from work(table, times)

    return rows.mapInArrow(run, schema)


def bootstrap_models(train: DataFrame, features: Sequence[str], label: str, keys: Sequence[str], iterations: int,
                     seed: int) -> tuple[tuple[np.ndarray, float], DataFrame]:
    """The mean coefficients of all iterations, and the ``error`` of each row under the models that did not draw it."""
    parts = max(1, -(-train.count() // PART_ROWS))
    rows = checkpointed(train.repartition(parts, *keys).sortWithinPartitions(*keys, label).select(
        *[F.col(c).cast("double") for c in (label, *features)]))
    size = len(features) + 2

    def sums(table: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        x = np.column_stack([np.ones(len(table)), table])
        for i, w in enumerate(times):
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "cells": [((x * w[:, None]).T @ x).ravel()]})

    cells = _by_part(rows, iterations, seed, "i int, cells array<double>", sums).select("i", F.posexplode("cells").alias("at", "cell"))
    found = np.zeros((iterations, size * size))
    total = cells.groupBy("i", "at").agg(F.sum("cell").alias("cell")).toArrow()
    found[total["i"].to_numpy(), total["at"].to_numpy()] = total["cell"].to_numpy()
    fits = []
    for m in found.reshape(iterations, size, size):
        fits.append(solve_standardised(solve_ridge, Moments(m[0, 0], m[0, 2:], m[0, 1], m[2:, 2:], m[2:, 1]), 1.0))
    coef, intercept = np.array([b for b, _ in fits]), np.array([c for _, c in fits])

    def errors(table: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        made, unseen = coef @ table[:, 1:].T + intercept[:, None], times == 0
        count = unseen.sum(axis=0)
        mean = (made * unseen).sum(axis=0) / np.maximum(count, 1)
        yield pa.RecordBatch.from_pydict({"error": (table[:, 0] - np.clip(mean, CLIP_LOW, CLIP_HIGH))[count > 0]})

    return (coef.mean(axis=0), float(intercept.mean())), _by_part(rows, iterations, seed, "error double", errors)


def with_ranges(df: DataFrame, features: Sequence[str], model: tuple[np.ndarray, float], below: float, above: float) -> DataFrame:
    """``df`` with PredictedPosition, ConfidenceLower and ConfidenceUpper."""
    made: Column = clip(linear_prediction([f"_x.{f}" for f in features], *model))
    filled = df.withColumn("_x", F.struct(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]))
    return filled.withColumn("PredictedPosition", made).withColumns({
        "ConfidenceLower": clip(F.col("PredictedPosition") + min(below, 0.0)),
        "ConfidenceUpper": clip(F.col("PredictedPosition") + max(above, 0.0))}).drop("_x")


def bootstrap_intervals(spark: SparkSession, root: str, iterations: int = 100, level: float = 0.9, seed: int = SEED) -> DataFrame:
    """A finishing range for each driver of every valid what-if grid, and how often such ranges hold on unseen rows."""
    table = race_training_table(spark, root)
    model, errors = bootstrap_models(table.where("Split = 'train'"), RACE_FEATURES, LABEL, RESULT_KEY, iterations, seed)
    below, above = errors.agg(F.percentile("error", F.lit((1 - level) / 2)), F.percentile("error", F.lit((1 + level) / 2))).first()
    held = with_ranges(table.where("Split = 'test'"), RACE_FEATURES, model, below, above)
    covered = held.agg(F.avg(F.col(LABEL).between(F.col("ConfidenceLower"), F.col("ConfidenceUpper")).cast("double"))).first()[0]
    scored = with_ranges(scenario_history_inputs(spark, root)[1], RACE_FEATURES, model, below, above)
    return scored.select("request_id", "DriverCode", "GridPosition", "PredictedPosition", "ConfidenceLower", "ConfidenceUpper",
                         F.lit(covered).cast("double").alias("Coverage"))
