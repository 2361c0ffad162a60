"""Tables from CSV exports whose columns differ in number and order from file to file.

Spark applies one column order to all files of a scan. So the header line of
every file is read first, files with equal headers are scanned together, and the parts
are united by column name. Exports come in few versions, however many files
there are.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.tables import empty_table

# Text keeps its blanks and line breaks; quotes within text are doubled.
OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "FAILFAST", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by their header line."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found = first.groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files"))
    return {r["header"].lstrip("\ufeff"): r["files"] for r in found.collect()}


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All CSV files under ``path`` as one table of ``schema``, matched by header name.

    Columns that a file lacks are null, columns that ``schema`` lacks are left
    out, and empty text is null. A value that does not fit its type stops the job.
    """
    parts = []
    for header, files in sorted(headers(spark, path).items()):
        names = next(csv.reader([header]))
        types = {f.name: f.dataType for f in schema}
        found = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
        part = spark.read.schema(found).options(**OPTIONS).csv(files)
        parts.append(part.select(*[F.col(f"`{n}`") if n in names else F.lit(None).cast(types[n]).alias(n) for n in types]))
    return reduce(DataFrame.unionByName, parts) if parts else empty_table(spark, schema)


def write_csv(df: DataFrame, path: str) -> str:
    """``df`` as CSV files with a header line, readable back with :func:`load_csv`."""
    df.write.mode("overwrite").options(**OPTIONS | {"escapeQuotes": True}).csv(path)
    return path


def history_tables(spark: SparkSession, folders: dict[str, str], schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """The tables exported to ``folders`` by name: results, qualifying, drivers and teams."""
    return {name: load_csv(spark, folder, schemas[name]) for name, folder in folders.items()}
