"""From raw documents to token ids: grade, remove near copies, remove benchmark text, redact, encode.

Each stage is a function of the session, the documents and the folder of
tables. All but the last return the columns of documents, and each works on
what the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import benchmark_leaks, graded_quality, near_copies, personal_data, pieces
from gridcast.llm.text import documents, saved, small
from gridcast.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _any_columns(stage: Stage) -> Stage:
    """``stage`` for documents with any further columns: it sees them under names that nothing else uses."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        other = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
        names = {c: f"column {i}" for i, c in enumerate(other)}
        made = stage(spark, docs.withColumnsRenamed(names), tables)
        return made.withColumnsRenamed({n: c for c, n in names.items()}).select(*[f"`{c}`" for c in docs.columns])

    return run


@_any_columns
def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the graded-quality model selects."""
    ratings = graded_quality.ratings(spark, tables)
    return graded_quality.grade_documents(docs, ratings, docs.columns).where("selected").select(*[f"`{c}`" for c in docs.columns])


@_any_columns
def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies; a repeated row stays once.

    Rows that share an id but not a text stay together, if one of them names
    its group. Documents without an id cannot be named and all stay.
    """
    groups = near_copies.near_copies(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") == F.col("doc_id")).alias("first"))
    copies = small(saved(groups.where("not first").select("doc_id"), "corpus_pipeline"))
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    # Only rows that do repeat are worth sorting by their texts.
    repeated = small(saved(docs.where("doc_id is not null").groupBy("doc_id", F.xxhash64("text").alias("_text"))
                           .count().where("count > 1").select("doc_id", "_text"), "corpus_pipeline"))
    once = kept.join(repeated, ["doc_id", "_text"], "left_semi").dropDuplicates(["doc_id", "_text"])
    return kept.join(repeated, ["doc_id", "_text"], "left_anti").unionByName(once).drop("_text")


@_any_columns
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")))


@_any_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and the new text length in ``n_chars``."""
    clean = personal_data.redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit numbers."""
    return pieces.encode_documents(docs, pieces.default_model(), ["doc_id"])


STAGES = [
    ("keep_good", keep_good),
    ("keep_one_copy", keep_one_copy),
    ("drop_benchmark_text", drop_benchmark_text),
    ("redact_personal_data", redact_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents under ``tables``, each written before the next reads it."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), f"corpus_pipeline/{name}")
    return docs
