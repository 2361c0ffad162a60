"""Spreading few but costly rows over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, in as many parts as ``spark.sql.shuffle.partitions``.

    Adaptive execution joins small parts by their bytes. Rows that are small but
    take long, or grow manyfold in the next step, would then meet in one task;
    parts of a fixed number stay apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
