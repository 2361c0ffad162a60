"""Benchmark passages inside training documents.

Documents are searched with windows as long as each benchmark item. A window
can only reach the similarity if it holds most of the item's word shingles, in
whatever order, so the places of shared shingles tell where windows have to be
laid: at each from which enough of them follow within the item's length, and
where the item would begin if its words stood in their own order.
Each window gets a SimHash of its shingles. Fingerprints are cut into one block
more than the allowed number of differing bits, so any two within that radius
agree in a block and meet in an equality join. A window meets only the item it
was laid for, so pairs grow with the shared passages; their weighted shingle
similarity is then computed exactly. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import documents, saved, small
from gridcast.sources.tables import table_path

SHINGLE = 5
BITS = 64
# Weighted sets 80 % alike differ in 10 of 64 SimHash bits on average, and in
# more than 20 about once in five thousand times.
RADIUS = 20


def shingles(text: Column) -> Column:
    """Hashes of the consecutive five-word shingles of a text, in order.

    Words are runs of letters and digits, compared without case. A null text,
    or one with fewer than five words, has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    # The words are bound to a variable, so they are split once per text.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])))
        .otherwise(F.array().cast("array<bigint>"))))


def simhash(hashes: Column) -> Column:
    """64-bit SimHash of a list of hashes; a repeated hash counts each time."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda s, h: s + F.getbit(h, b))
        return F.when(2 * ones > F.size(hashes), 1).otherwise(0).cast("bigint")

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("bigint"),
                       lambda s, b: F.shiftleft(s, 1).bitwiseOR(bit(b)))


def blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """(number, bits) of the ``radius`` + 1 blocks a fingerprint is cut into."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("part")) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))])


def weighted_similarity(left: Column, right: Column) -> Column:
    """Sum of smaller over sum of larger counts of the hashes in two lists."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    common = F.aggregate(F.array_intersect(left, right), F.lit(0),
                         lambda s, h: s + F.least(times(left, h), times(right, h)))
    return common / (F.size(left) + F.size(right) - common)


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80, radius: int = RADIUS) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``text_hash``, ``item_id``, ``word`` and ``similarity``.

    One row per document and item, for the best window; ``word`` is where it
    begins. ``docs`` holds doc_id and text, ``benchmark`` item_id and text.
    Items and texts under five words match nothing. Repeated items and rows
    give one result. Null ids are kept apart by the hash of the text.
    """
    items = saved(benchmark.select("item_id", shingles(F.col("text")).alias("hashes")).where(F.size("hashes") > 0)
                  .withColumn("item", F.xxhash64("item_id", "hashes")).dropDuplicates(["item"])
                  .withColumn("fingerprint", simhash(F.col("hashes"))), "benchmark_leaks")
    known = items.select("item", F.size("hashes").alias("m"), F.posexplode("hashes").alias("at", "hash"))
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    places = text.select("doc_id", "text_hash", F.posexplode(shingles(F.col("text"))).alias("place", "hash"))
    shared = places.join(small(known), "hash").groupBy("doc_id", "text_hash", "item", "m").agg(
        F.sort_array(F.collect_set("place")).alias("places"), F.collect_set(F.col("place") - F.col("at")).alias("starts"))
    # A window that reaches the similarity can begin at its first shared shingle and loses none.
    last = F.ceil(percent * F.col("m") / 100).cast("int") - 1
    dense = F.filter("places", lambda place, i: F.get("places", i + last) < place + F.col("m"))
    starts = shared.withColumn("dense", dense).where(F.size("dense") > 0).withColumn(
        "starts", F.array_union("starts", "dense"))
    wanted = saved(starts.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("item", "m", "starts")).alias("laid")), "benchmark_leaks")

    def same(a: str, b: str) -> Column:
        return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))

    # Most texts go by their narrow keys, before the places join the few that stay.
    hit = text.alias("t").join(small(wanted.select("doc_id", "text_hash")).alias("k"), same("t", "k"), "left_semi")
    again = hit.alias("t").join(wanted.alias("w"), same("t", "w"))
    found = again.select("t.doc_id", "t.text_hash", shingles(F.col("text")).alias("all"), F.explode("laid").alias("laid"))
    begin = F.greatest(F.lit(0), F.least(F.col("start"), F.size("all") - F.col("m")))
    windows = (found.select("doc_id", "text_hash", "all", "laid.item", "laid.m", F.explode("laid.starts").alias("start"))
               .select("doc_id", "text_hash", "item", begin.alias("word"), F.slice("all", begin + 1, F.col("m")).alias("window"))
               .dropDuplicates(["doc_id", "text_hash", "item", "word"]))
    windows = saved(windows.withColumn("print", simhash(F.col("window"))), "benchmark_leaks")

    left = windows.select("*", F.inline(blocks(F.col("print"), radius)))
    right = items.select("item_id", "item", "hashes", "fingerprint",
                         F.inline(blocks(F.col("fingerprint"), radius)))
    near = left.join(right, ["item", "block", "part"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= radius)
    # A pair meets in every block it agrees in; the first one stands for all.
    agreed = F.filter(F.zip_with(blocks(F.col("print"), radius), blocks(F.col("fingerprint"), radius),
                                 lambda x, y: F.when(x == y, x["block"])), lambda b: b.isNotNull())
    scored = near.where(F.get(agreed, F.lit(0)) == F.col("block")).withColumn(
        "similarity", weighted_similarity(F.col("window"), F.col("hashes")))
    return scored.where(F.col("similarity") >= percent / 100).groupBy("doc_id", "text_hash", "item_id").agg(
        F.min_by("word", F.struct(-F.col("similarity"), "word")).alias("word"), F.max("similarity").alias("similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns stay."""
    leaks = saved(find_leaks(docs, benchmark).select("doc_id", "text_hash").distinct(), "benchmark_leaks")
    return docs.alias("d").join(small(leaks).alias("leak"), F.col("d.doc_id").eqNullSafe(F.col("leak.doc_id")) & (
        F.xxhash64("d.text") == F.col("leak.text_hash")), "left_anti")


def benchmark_leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the corpus, by document."""
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    return find_leaks(documents(spark, tables), benchmark).select("doc_id", "item_id", "word", "similarity")
