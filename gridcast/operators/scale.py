"""Standardising model inputs with population statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column.

    The columns are read as rows of one long column: Spark compiles an
    aggregate of two measures well, but not one of two for every column.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "name", "value")
    found = {r["name"]: (r["m"], r["s"]) for r in values.groupBy("name").agg(
        F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()}
    return {c: found.get(c, (None, None)) for c in columns}


def standardise_columns(df: DataFrame, columns: Sequence[str], suffix: str = "_z",
                        moments: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Add ``(x - mean) / std`` per column, 0 where the std is 0 or undefined."""
    moments = moments or column_moments(df, columns)
    out = {}
    for c in columns:
        m, s = moments[c]
        if m is None or not s:
            out[f"{c}{suffix}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[f"{c}{suffix}"] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(out)
