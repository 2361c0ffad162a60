"""Saved models, found again by the data they were fitted on.

Every training adds one line to a small table in the shared folder: which
model, a digest of the stored tables it serves, a digest of the rows it was
fitted on, and its folder. Later runs, in this process or another, look a
model up there, so scoring does not train and changed tables never meet an
old model.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.storage import shared_dir, write_table
from gridcast.sources.tables import load_optional

VERSIONS = T.StructType([
    *[T.StructField(name, T.StringType()) for name in ("Model", "Serves", "FittedOn", "Path")],
    T.StructField("SavedAt", T.TimestampType()),
])


def digest(settings: object, *tables: DataFrame) -> str:
    """A digest of ``settings`` and of the rows of ``tables``, in whatever order they come."""
    found = hashlib.sha256(repr(settings).encode())
    for table in tables:
        # The hash of a row passes over nulls, so their places are hashed as well.
        row = F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns])
        total = table.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(28,0)"))).first()
        found.update(repr(tuple(total)).encode())
    return found.hexdigest()


def _versions_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/gridcast/model_versions"


def remember(spark: SparkSession, model: str, serves: str, fitted_on: str, path: str) -> None:
    """Make the model in ``path`` the newest one for these digests."""
    line = spark.createDataFrame([(model, serves, fitted_on, path, dt.datetime.now(dt.UTC))], VERSIONS)
    write_table(line.coalesce(1), _versions_path(spark), mode="append")


def newest(spark: SparkSession, model: str, **digests: str) -> str | None:
    """Folder of the newest saved ``model`` with the given ``Serves`` or ``FittedOn``; None without one."""
    found = load_optional(spark, _versions_path(spark), VERSIONS).where(F.col("Model") == model)
    for column, value in digests.items():
        found = found.where(F.col(column) == value)
    line = found.orderBy(F.col("SavedAt").desc()).first()
    return line["Path"] if line else None
