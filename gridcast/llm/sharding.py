"""Shards of equal row count that keep linked documents together.

Balanced label propagation: every document starts in a shard given by a hash;
in each round the linked documents ask to move to the shard most of their
neighbours are in, and as many moves are granted as the target's quota allows.
Each link group then takes the shard most of its documents are in, whole.
Afterwards the documents are put in order of shard and link group and cut into
shards whose counts differ by at most one, so only groups across a cut, or
larger than a shard, are divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import documents, saved

SHARDS = 16


def _draw(*parts: Column | str | int) -> Column:
    """A fixed pseudo-random number in [0, 1) of its arguments."""
    return F.pmod(F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts]), F.lit(1 << 20)) / (1 << 20)


def propagate(nodes: DataFrame, shards: int, rounds: int = 3, slack: float = 0.25) -> DataFrame:
    """Add ``label``, the shard most nodes of a hub are in after ``rounds`` of label propagation.

    All nodes of a hub get the same label, also those whose moves were refused.
    ``nodes`` holds node, ``hub`` (nodes with the same hub are linked through
    it; null: no links) and nothing larger. Every round joins the nodes with
    the shard counts around their hub, which hold at most ``shards`` rows each.
    """
    linked = nodes.where("hub is not null").withColumn(
        "label", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    total = linked.count()
    quota = (1 + slack) * total / shards

    def most(labelled: DataFrame, name: str) -> DataFrame:
        return labelled.groupBy("hub", "label").count().groupBy("hub").agg(
            F.max_by("label", F.struct("count", F.xxhash64("hub", "label"))).alias(name))

    for turn in range(rounds if total else 0):
        asked = saved(linked.join(most(linked, "wanted"), "hub"), "sharding")
        flows = asked.groupBy("label", "wanted").count().collect()
        size, inflow, outflow = [0.0] * shards, [0.0] * shards, [0.0] * shards
        for f in flows:
            size[f["label"]] += f["count"]
            if f["label"] != f["wanted"]:
                outflow[f["label"]] += f["count"]
                inflow[f["wanted"]] += f["count"]
        # Outflow may itself be held back, so only the part sure to leave makes room.
        grant = [min(1.0, max(0.0, quota - size[s] + 0.9 * outflow[s]) / inflow[s]) if inflow[s] else 0.0
                 for s in range(shards)]
        granted = F.get(F.array(*map(F.lit, grant)), F.col("wanted"))
        linked = asked.withColumn("label", F.when(_draw("hub", turn) * 0.5 + _draw("node", turn) * 0.5 < granted,
                                                  F.col("wanted")).otherwise(F.col("label"))).drop("wanted")
    linked = linked.drop("label").join(most(linked, "label"), "hub")
    alone = nodes.where("hub is null").withColumn("label", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    return linked.unionByName(alone)


def in_order(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with ``place``, its gapless position from 0 in the order of ``keys``.

    Rows are dealt out by ranges of the keys and numbered within each part;
    only the row count of each part reaches the driver.
    """
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = saved(dealt.withColumn("_at", F.monotonically_increasing_id()), "sharding")
    part = F.shiftright("_at", 33)
    before, sums = 0, {}
    for r in dealt.groupBy(part.alias("part")).count().orderBy("part").collect():
        sums[r["part"]] = before
        before += r["count"]
    starts = dealt.sparkSession.createDataFrame(list(sums.items()) or [(0, 0)], "_part bigint, _start bigint")
    return dealt.join(F.broadcast(starts), part == F.col("_part")).withColumn(
        "place", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_start")


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document (doc_id, text); equal texts are linked.

    Counts per shard differ by at most one. A null text has size 1 and no
    links; repeated rows are placed each. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64(text, F.octet_length(text))).alias("same")), "sharding")
    copies = rows.where("same is not null").groupBy("same").count().where("count > 1").select(F.col("same").alias("hub"))
    nodes = rows.join(copies, rows["same"] == copies["hub"], "left").withColumn(
        "node", F.xxhash64("doc_id", "same")).drop("same")
    placed = in_order(propagate(nodes, shards), "label", "hub", "doc_id", "node")
    total = placed.count()
    if not total:
        return placed.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"), "hub")
    shard = F.expr(f"(place * {shards}) div {total}")
    first = F.expr(f"((shard * {total}) + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place") - first).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "hub")


def sharding_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot, with row counts at most one apart."""
    return balanced_shards(documents(spark, tables)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), F.col("hub").alias("link_group"))
