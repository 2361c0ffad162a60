"""Shared helpers of the text operators: scans, words and Arrow-batched text functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridcast.sources.storage import run_dir
from gridcast.sources.tables import table_path

# A word is a maximal run of characters other than ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

# Texts are handed to Python functions in slices of about this many bytes,
# so a batch of very long texts does not have to fit in memory as objects.
SLICE_BYTES = 4 << 20
BATCH_ROWS = 1000


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus table under ``tables``."""
    return spark.read.parquet(table_path(tables, "documents"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the cluster's shared store and read back."""
    path = f"{run_dir(df.sparkSession, name)}/part"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``most_rows`` rows, else as it is.

    For narrow, stored tables; without the mark a join shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def map_texts(df: DataFrame, keep: Sequence[str], fields: str,
              setup: Callable[[], Callable[[list], Sequence[Sequence]]], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``df`` beside ``fields`` computed from each whole text.

    ``setup`` runs once per task and returns the function that turns a list of
    texts (null texts come as None) into one sequence of values per field.
    Texts travel to Python in batches of ``BATCH_ROWS``, a setting of the session,
    as a batch is held by the executor and by Python at once.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    new = T.StructType.fromDDL(fields)
    schema = T.StructType([df.schema[c] for c in keep] + new.fields)
    arrow = to_arrow_schema(schema)
    width = len(keep)
    sent = list(keep) if text in keep else [*keep, text]
    place = sent.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        for whole in batches:
            for batch in _slices(whole):
                made = work(batch.column(place).to_pylist())
                columns = [batch.column(i).cast(arrow.field(i).type) for i in range(width)]
                columns += [pa.array(v, type=arrow.field(width + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.select(*sent).mapInArrow(run, schema)


class Memo(dict):
    """Results of ``make(key)``, kept for repeated keys and emptied at ``limit`` entries."""

    def __init__(self, make: Callable, limit: int = 250_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
