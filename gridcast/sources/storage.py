"""Durable outputs in the cluster's shared folder.

Jobs that must leave a table behind write it as parquet. Large ones are
partitioned by ``Year``, so the number of folders does not grow with the
number of championships; small ones have no partitions. Reading
the written table back also cuts the lineage of long plans, which keeps a
lost executor from replaying the whole history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return configured.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (written and read back) in the shared folder, cutting its lineage."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/gridcast/{name}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> str:
    """Write ``df`` as parquet at ``path``.

    With ``mode='overwrite'`` and partition columns, only the partitions that
    ``df`` holds are replaced (dynamic partition overwrite), so rewriting one
    round leaves every other season folder untouched.
    """
    if partition_by:
        # Rebalance groups each folder's rows into few, right-sized files and
        # lets adaptive execution split a folder that holds a hot key.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, df: DataFrame, path: str,
              partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table in ``df``'s column order."""
    write_table(df, path, partition_by)
    # The declared schema keeps partition columns at their own types.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
