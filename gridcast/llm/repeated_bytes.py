"""Passages that occur before, anywhere in a corpus, found by suffix sorting and removed.

Every string of ``length`` bytes (a window) that also starts earlier goes, so
of each passage only the first copy stays. The work is dealt out by content:

1. A window's key is its smallest hash among the short strings in it. Equal
   windows have equal keys, and neighbouring windows mostly share one, so a
   text falls into pieces of windows with one key. Strings that many documents
   hold are taken last, so no key gathers the surroundings of a common passage.
2. Equal pieces are reduced to the first of them; all windows of the others
   repeat. Pieces whose key occurs nowhere else hold no repeated window.
3. What is left, different pieces with one key, is dealt into shards by key.
   Each shard's suffixes are sorted (:mod:`gridcast.llm.suffix_sorting`);
   neighbours that share ``length`` bytes start with the same window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridcast.llm.suffix_sorting import sorted_suffixes
from gridcast.llm.text import documents, saved, small

MIX = np.uint64(0x9E3779B97F4A7C15)
TABLE = 1 << 20
COMMON = np.uint64(1 << 63)
FIRST = -(1 << 63)  # where documents without an id stand
# Bytes that no UTF-8 text holds: one ends a piece, one stands for the zero byte, as zero ends the shard.
PIECE_END, ZERO = b"\xff", b"\xc0"
PLACE = ["doc", "version", "start"]
LISTS = 400_000  # most documents whose lists of pieces are broadcast


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * MIX + right
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _span(length: int) -> int:
    """How many short strings a window holds: a power of two, up to two thirds of its bytes."""
    return 1 << max(0, (2 * length // 3).bit_length() - 1)


def _grams(text: bytes, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes, from those of their halves."""
    code, span = np.frombuffer(text, np.uint8).astype(np.uint64), 1
    while 2 * span <= size:
        code, span = _joined(code[:-span], code[span:]), 2 * span
    return _joined(code[:len(code) - size + span], code[size - span:]) if span < size else code


def pieces(text: bytes, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, key, content hash and whether windows may repeat inside, of every piece."""
    span = _span(length)
    low = _grams(text, length - span + 1)
    low = (low >> np.uint64(1)) | np.where(common[(low & np.uint64(TABLE - 1)).astype(np.int64)], COMMON, np.uint64(0))
    twice, half = np.zeros(len(low), bool), 1
    while half < span:
        left, right = low[:-half], low[half:]
        twice = np.where(left < right, twice[:-half], twice[half:]) | (left == right)
        low, half = np.minimum(left, right), 2 * half
    start = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    count = np.diff(np.append(start, len(low)))
    inside = np.logical_or.reduceat(twice, start) | (count > span)
    digest = xxhash.xxh3_64_intdigest
    content = np.fromiter((digest(text[a:b]) for a, b in zip(start.tolist(), (start + count + length - 1).tolist(), strict=True)),
                          np.uint64, len(start))
    return start, count, low[start].view(np.int64), content.view(np.int64), inside


def _flat(df: DataFrame, keep: list[str], fields: str, make: Callable[[bytes], tuple | None]) -> DataFrame:
    """Columns ``keep`` repeated beside the arrays that ``make`` returns for each text."""
    schema = T.StructType([df.schema[c] for c in keep] + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, made, size = [], [], 0
            texts = batch.column(len(keep))
            for i in range(batch.num_rows):
                found = make(texts[i].as_py())
                if found is not None:
                    rows.append(i)
                    made.append(found)
                    size += len(found[0])
                if made and (size > 200_000 or i == batch.num_rows - 1):
                    yield flat(batch, rows, made)
                    rows, made, size = [], [], 0
            if made:
                yield flat(batch, rows, made)

    def flat(batch: pa.RecordBatch, rows: list[int], made: list[tuple]) -> pa.RecordBatch:
        repeated = np.repeat(rows, [len(m[0]) for m in made])
        columns = [batch.column(i).take(pa.array(repeated)) for i in range(len(keep))]
        columns += [pa.array(np.concatenate(c)) for c in zip(*made, strict=True)]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.select(*keep, "text").mapInArrow(run, schema)


def common_strings(docs: DataFrame, length: int, sample: int = 2000, share: float = 0.005) -> np.ndarray:
    """Marks for the hashes of short strings that at least ``share`` of ``sample`` documents hold.

    They only decide which task compares which windows, never the result.
    """
    some = docs.orderBy(F.xxhash64("doc", "version")).limit(sample)
    size = length - _span(length) + 1
    grams = _flat(some, ["doc"], "gram bigint", lambda text: (
        (np.unique(_grams(text, size)) & np.uint64(TABLE - 1)).view(np.int64),) if len(text) >= size else None)
    marks = np.zeros(TABLE, bool)
    found = grams.groupBy("gram").count().where(F.col("count") >= max(2, int(share * sample))).select("gram").toArrow()
    marks[found["gram"].to_numpy()] = True
    return marks


def _repeats_in_shard(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, start and end of the runs of windows that start earlier in the shard, whose pieces come in order of their places."""
    text = b"".join(part for piece in texts for part in (piece.replace(b"\0", ZERO), PIECE_END)) + b"\0"
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(sizes) - sizes
    repeated, first = np.ones(len(text), bool), None
    for places, shared in sorted_suffixes(text, length):
        # Equal windows are neighbours; the first group of an array may go on from the one before.
        cuts = np.flatnonzero(shared < length)
        if not len(cuts) or cuts[0]:
            rest = places[:cuts[0] if len(cuts) else None].min()
            repeated[max(first, rest)] = True
            first = min(first, rest)
            repeated[first] = False
        if len(cuts):
            firsts = np.minimum.reduceat(places, cuts)
            repeated[firsts] = False
            first = firsts[-1]
    # Strings that reach beyond their piece are no windows, nor is the end of the text.
    repeated[-1] = False
    for end in (starts + sizes).tolist():
        repeated[end - length:end] = False
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    first, end = edges[::2], edges[1::2]
    piece = np.searchsorted(starts, first, "right") - 1
    return piece, first - starts[piece], end - starts[piece]


def _compare(shards: DataFrame, length: int) -> DataFrame:
    """(doc, version, start, count) of the repeated windows in every partition's pieces."""
    fields = "doc bigint, version int, start bigint, count bigint"
    arrow = to_arrow_schema(T.StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(batch.num_rows for batch in held):
            rows = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in PLACE])
            piece, start, end = _repeats_in_shard(rows["text"].to_pylist(), length)
            found = rows.select(PLACE).take(pa.array(piece))
            columns = [found["doc"], found["version"], pa.array(found["start"].to_numpy() + start), pa.array(end - start)]
            table = pa.table([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)
            yield from table.combine_chunks().to_batches()

    return shards.select(*PLACE, "text").mapInArrow(run, fields)


def repeated_windows(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """(doc, version, start, count): stretches of ``count`` windows that all start earlier elsewhere."""
    marks = common_strings(docs, length)
    long = docs.where(F.octet_length("text") >= length)
    every = _flat(long, ["doc", "version"], "start bigint, count int, key bigint, content bigint, inside boolean",
                  lambda text: pieces(text, length, marks) if len(text) >= length else None)
    # Both windows use one shuffle by key and one sort. A document rarely has a key twice, so no key outweighs a task.
    alike = Window.partitionBy("key")
    found = every.withColumn("later", F.rank().over(Window.partitionBy("key", "content").orderBy(*PLACE)) > 1).withColumn(
        "differ", F.max("inside").over(alike) | (F.min("content").over(alike) != F.max("content").over(alike)))
    shared = saved(found.where("later or differ").select(*PLACE, "count", "key", "later"), "repeated_bytes")
    later = shared.where("later").select(*PLACE, "count")

    unsure = saved(shared.where("not later").groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "count", "key")).alias("pieces"), F.sum(F.col("count") + length).alias("bytes")),
        "repeated_bytes")
    shards = 1 + (unsure.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes
    cut = docs.join(small(unsure.select("doc", "version", "pieces"), LISTS), ["doc", "version"]).dropDuplicates(["doc", "version"]).select(
        "doc", "version", "text", F.explode("pieces").alias("piece")).select(
        "doc", "version", "piece.start", "piece.key",
        F.expr(f"substring(text, cast(piece.start as int) + 1, piece.count + {length - 1})").alias("text"))
    return later.unionByName(_compare(cut.repartition(shards, "key"), length))


def without_repeats(docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 20) -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document (doc_id, text).

    A byte is removed if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    Texts count as UTF-8; strings do not cross documents and are judged on the
    texts as given. ``kept`` may end inside a character and is binary.

    Null texts count as empty. Documents without an id come before all others.
    Rows that share an id come in an order set by their texts; if their texts are equal
    too, they are one document and get the same result.
    """
    named = docs.select("doc_id", F.coalesce("doc_id", F.lit(FIRST)).alias("doc"), F.hash("text").alias("version"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    found = repeated_windows(named.drop("doc_id"), length, shard_bytes)
    spans = saved(found.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "count")).alias("spans")), "repeated_bytes")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def cut(text: bytes, spans: list[dict] | None) -> tuple:
        if not spans:
            return len(text), 0, 0, text
        kept, end, count = [], 0, 0
        for start, stop in sorted((s["start"], s["start"] + s["count"] + length - 1) for s in spans):
            if start > end or not count:
                kept.append(text[end:start])
                count += 1
            end = max(end, stop)
        kept = b"".join([*kept, text[end:]])
        return len(text), len(text) - len(kept), count, kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [cut(t.as_py(), s.as_py()) for t, s in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(
                pa.array(c, f.type) for c, f in zip(zip(*made, strict=True), list(arrow)[1:], strict=True))], schema=arrow)

    return named.join(small(spans, LISTS), ["doc", "version"], "left").select(
        F.col("doc_id").cast("bigint"), "text", "spans").mapInArrow(run, schema)


def repeated_bytes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Sizes, removed spans and a checksum of what is left of every document."""
    return without_repeats(documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
