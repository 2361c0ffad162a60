"""Regression error measures as one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, group: Sequence[str], actual: str, predicted: str | Column,
                       hits: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Rows, MAE, RMSE, R2 and the share of rows within N places, per ``group``.

    R2 = 1 - SSE / SST with SST = n * population variance of ``actual``,
    null when SST is 0.
    """
    pred = F.col(predicted) if isinstance(predicted, str) else predicted
    err = pred - F.col(actual)
    sst = F.var_pop(actual) * F.count(F.lit(1))
    sse = F.sum(err * err)
    aggs = [
        F.count(F.lit(1)).alias("Rows"),
        F.avg(F.abs(err)).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        F.when(sst != 0, 1 - sse / sst).alias("R2"),
    ]
    aggs += [F.avg((F.abs(err) <= n).cast("double")).alias(f"Hit{n}") for n in hits]
    return df.groupBy(*group).agg(*aggs)
