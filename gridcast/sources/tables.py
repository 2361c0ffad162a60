"""Scans of the stored tables with declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parquet
parts). Declaring the schema keeps the scan free of inference and lets
Catalyst prune columns and push filters into the parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridcast.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed frame without rows, for optional inputs that are absent."""
    return spark.createDataFrame([], schema)


def load_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` when it exists, else an empty frame of ``schema``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_table(spark, schema)
        raise


def load_paths(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """One table from several stored parts (rounds into a season, seasons into a history)."""
    return spark.read.schema(schema).parquet(*paths)
