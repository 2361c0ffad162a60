"""Exact ridge and lasso fits from a distributed Gram-matrix aggregate.

One aggregation computes the sufficient statistics of a least-squares fit:
``n``, the column sums and the sums of cross products of the inputs and the
target. They have a fixed size (p*p for p inputs) whatever the number of
rows, so the solve that follows runs on p x p numbers:

* ridge: ``(G + alpha I) b = r`` (sum of squared errors + alpha * |b|^2);
* lasso: coordinate descent on ``G`` (covariance updates) for
  ``1/(2n) * SSE + alpha * |b|_1``, giving exact zeros.

``G`` and ``r`` are the centred Gram matrix and cross products, so the
intercept is not penalised: ``c = mean(y) - mean(x) . b``.

Grouping the aggregate by a fold column yields the statistics of every fold
at once; those of "all folds but k" are the total minus fold k, so k-fold
fits cost one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Moments:
    """Sufficient statistics of a least-squares fit of ``y`` on ``x``."""

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy,
                       self.sxx + other.sxx, self.sxy + other.sxy)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.sx - other.sx, self.sy - other.sy,
                       self.sxx - other.sxx, self.sxy - other.sxy)

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        mx, my = self.sx / self.n, self.sy / self.n
        gram = self.sxx - self.n * np.outer(mx, mx)
        cross = self.sxy - self.n * mx * my
        return gram, cross, mx, my


def moments_by(df: DataFrame, label: str, features: Sequence[str], group: str | None = None,
               weight: str | None = None) -> dict[object, Moments]:
    """Sufficient statistics per value of ``group`` (or one entry under ``None``).

    With ``weight``, a row of weight 2 counts like the row stored twice.
    Missing values count as 0. Each task multiplies its rows into one matrix per
    group; the matrices' cells are then summed.
    """
    size = len(features) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[object, np.ndarray] = {}
        for batch in batches:
            columns = [np.nan_to_num(c.to_numpy(zero_copy_only=False).astype(np.float64)) for c in batch.columns[1:]]
            coded = batch.column(0).dictionary_encode(null_encoding="encode")
            place = coded.indices.to_numpy()
            rows = np.column_stack([np.ones(len(place)), *columns[1:]])
            for at, name in enumerate(coded.dictionary.to_pylist()):
                part = place == at
                sums[name] = sums.get(name, 0) + (rows[part] * columns[0][part, None]).T @ rows[part]
        if sums:
            yield pa.RecordBatch.from_pydict({"name": pa.array(sums, pa.string()), "cells": [m.ravel() for m in sums.values()]})

    name = (F.lit(None) if group is None else F.col(group)).cast("string")
    w = F.lit(1.0) if weight is None else F.col(weight)
    rows = df.select(name.alias("name"), *[c.cast("double").alias(f"_{i}") for i, c in enumerate(
        [w, F.col(label), *map(F.col, features)])])
    cells = rows.mapInArrow(run, "name string, cells array<double>").select("name", F.posexplode("cells").alias("at", "cell"))
    found: dict[str | None, np.ndarray] = {}
    for r in cells.groupBy("name", "at").agg(F.sum("cell").alias("cell")).toArrow().to_pylist():
        found.setdefault(r["name"], np.zeros(size * size))[r["at"]] = r["cell"]
    kind = int if group is not None and isinstance(df.schema[group].dataType, T.IntegralType) else str
    out = {}
    for key, flat in found.items():
        m = flat.reshape(size, size)
        out[None if key is None else kind(key)] = Moments(m[0, 0], m[0, 2:], float(m[0, 1]), m[2:, 2:], m[2:, 1])
    return out


def solve_ridge(m: Moments, alpha: float) -> tuple[np.ndarray, float]:
    """Minimiser of SSE + alpha * |b|^2 with an unpenalised intercept."""
    gram, cross, mx, my = m.centred()
    b = np.linalg.solve(gram + alpha * np.eye(len(cross)), cross)
    return b, float(my - mx @ b)


def solve_lasso(m: Moments, alpha: float, tol: float = 1e-13, max_iter: int = 100000
                ) -> tuple[np.ndarray, float]:
    """Minimiser of SSE / (2n) + alpha * |b|_1 with an unpenalised intercept (coordinate descent)."""
    gram, cross, mx, my = m.centred()
    p = len(cross)
    b = np.zeros(p)
    threshold = alpha * m.n
    for _ in range(max_iter):
        largest = 0.0
        for j in range(p):
            if gram[j, j] <= 0:
                continue
            rho = cross[j] - gram[j] @ b + gram[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - threshold, 0.0) / gram[j, j]
            largest = max(largest, abs(new - b[j]))
            b[j] = new
        if largest <= tol * max(1.0, float(np.max(np.abs(b)))):
            break
    return b, float(my - mx @ b)


def solve_standardised(solve, m: Moments, alpha: float) -> tuple[np.ndarray, float]:
    """``solve`` on inputs standardised by ``m``'s own mean and spread, for the inputs as given.

    A fit on some folds then depends on no row outside them, however the
    inputs were scaled before.
    """
    mean = m.sx / m.n
    spread = np.sqrt(np.maximum(np.diag(m.sxx) / m.n - mean * mean, 0))
    spread[spread < 1e-12] = np.inf
    scaled = Moments(m.n, np.zeros_like(mean), m.sy, (m.sxx - m.n * np.outer(mean, mean)) / np.outer(spread, spread),
                     (m.sxy - mean * m.sy) / spread)
    coef, intercept = solve(scaled, alpha)
    coef = coef / spread
    return coef, float(intercept - mean @ coef)


def linear_prediction(features: Sequence[str], coef: Sequence[float], intercept: float) -> Column:
    """``intercept + sum(coef * feature)`` as a column expression."""
    expr = F.lit(float(intercept))
    for f, c in zip(features, coef):
        expr = expr + F.lit(float(c)) * F.col(f)
    return expr


def coefficient_table(spark, features: Sequence[str], coef: Sequence[float], intercept: float) -> DataFrame:
    """One row per input with its coefficient, then the intercept."""
    rows = [(f, float(c)) for f, c in zip(features, coef)] + [("intercept", float(intercept))]
    return spark.createDataFrame(rows, "Feature string, Coefficient double")
