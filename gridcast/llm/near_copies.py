"""Near copies by word-shingle similarity, found with parity sketches.

A document is the set of its hashed word shingles. XOR-ing every shingle into
one of k blocks gives a sketch in which one differing shingle changes one
block. Sets that reach the similarity differ in at most d shingles, so with
more than d blocks at least one block agrees: sets that agree in no block need
never be compared. k follows from the size of the smaller set, so sets are
sketched per size band, once for their own band and once for the one below.

Agreeing sets are filtered with a fixed-size parity sketch, whose Hamming
distance never exceeds the number of differing shingles, and then compared
exactly. Each set is first compared with the most central member of each of its
block groups; the groups that still hold several components are then searched in
full, leaving out pairs already connected. So a group of copies costs a few
comparisons per member, and no link between components is lost.
Keys with the same members count once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.text import Memo, documents, map_texts, saved, small

SKETCH = tuple(f"s{i}" for i in range(8))  # 512 parity bits
WIDE_FROM = 500  # larger sets fill those up, and get 8192 more
FREQUENT_KEYS = 10_000  # at most so many block keys are broadcast
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingler(size: int):
    """A function from a text to the sorted distinct hashes of its ``size``-word shingles.

    A-Z are lower-cased; words end at ASCII white space. A text with fewer
    words is one shingle, a text without words has none.
    """
    word = Memo(xxhash.xxh3_64_intdigest)

    def shingles(text: str | None) -> np.ndarray:
        # On bytes, lower() and split() touch ASCII letters and white space only.
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        code = np.fromiter(map(word.__getitem__, words), np.uint64, len(words))
        n = min(size, len(words))
        if not n:
            return code
        value = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            value = _mixed(value * MIX + code[i:len(code) - n + 1 + i])
        return np.unique(value)

    return shingles


def bands(percent: int, top: int) -> np.ndarray:
    """Upper size limits; partners of a set are in its own band or a neighbouring one."""
    limits = [1]
    while limits[-1] < top:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array(limits)


def block_keys(shingles: np.ndarray, percent: int, limits: np.ndarray) -> np.ndarray:
    """Keys of the set's blocks; two sets that reach ``percent`` similarity share one.

    Blocks of few shingles agree by chance, so half as many spare blocks are
    laid and as many of the emptiest left out. Similar sets agree in one block
    more than that; agreeing blocks hold equally many shingles, so the fullest
    of them (by count, then place) has all the others before it in both sets
    and is left out of neither.
    """
    own = int(np.searchsorted(limits, len(shingles)))
    keys = []
    for band in (own, own - 1) if own else (own,):
        differ = int(limits[band]) * (100 - percent) // percent
        spare = (differ + 1) // 2
        count = differ + 1 + spare
        block = ((shingles >> np.uint64(11)) % np.uint64(count)).astype(np.int64)
        value = np.zeros(count, np.uint64)
        np.bitwise_xor.at(value, block, shingles)
        fullest = np.argsort(np.bincount(block, minlength=count), kind="stable")[spare:]
        keys.append(_mixed(value + np.arange(count, dtype=np.uint64) * MIX + np.uint64(band << 40))[fullest])
    return np.concatenate(keys).view(np.int64)


def sketch(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, set size ``n``, ``set_id`` (null for an empty set), parity sketch and block ``keys`` of every document.

    Of the copies within a task only the first has ``keys``, as they would all be the same.
    """
    def setup():
        shingles, limits, seen = shingler(size), bands(percent, 1 << 34), set()

        def one(text: str | None) -> tuple:
            found = shingles(text)
            if not len(found):
                return 0, None, None, None, *[0] * len(SKETCH)
            odd = np.bincount((found & np.uint64(511)).astype(np.int64), minlength=512).astype(np.uint8) & 1
            wide = keys = None
            if len(found) > WIDE_FROM:
                places = (found >> np.uint64(20) & np.uint64(8191)).astype(np.int64)
                wide = np.packbits(np.bincount(places, minlength=8192).astype(np.uint8) & 1).view(np.int64)
            name = xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)
            if name not in seen:
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(name)
                keys = block_keys(found, percent, limits)
            return len(found), name, wide, keys, *np.packbits(odd).view(np.int64).tolist()

        return lambda texts: list(zip(*map(one, texts), strict=True))

    return map_texts(docs, ["doc_id"], "n bigint, set_id bigint, wide array<bigint>, keys array<bigint>, "
                     + ", ".join(f"{s} bigint" for s in SKETCH), setup)


def block_groups(rows: DataFrame) -> DataFrame:
    """(key, set_id, n) of the sets that share block keys; ``n`` is the weight of the group.

    Long copies agree in hundreds of blocks. Keys with the same members stand for
    the same pairs, so one of them stays and carries the weight of all.
    """
    index = rows.where("keys is not null").select("set_id", F.explode("keys").alias("key"))
    # The most frequent keys are known to be shared and need no window, so none of them fills a task.
    # The sample only tells them apart: a frequent key that it misses takes the window like all others.
    frequent = F.broadcast(saved(index.where("pmod(set_id, 64) = 0").groupBy("key").agg(
        F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low <> high and n >= 100").orderBy(F.desc("n"), "key").limit(FREQUENT_KEYS).select("key"), "near_copies"))
    span = Window.partitionBy("key")
    others = index.join(frequent, "key", "left_anti").withColumns(
        {"low": F.min("set_id").over(span), "high": F.max("set_id").over(span)}).where("low <> high")
    shared = saved(others.select("key", "set_id").unionByName(
        index.join(frequent, "key", "left_semi").select("key", "set_id")).distinct(), "near_copies")
    groups = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("low"),
                                       F.max("set_id").alias("high"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    one = groups.groupBy("n", "low", "high", "members").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("keys"))
    return saved(shared.join(one.select("key", (F.col("n") * F.col("keys")).alias("n")), "key"), "near_copies")


def shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_id, shingles) of the sets in ``wanted`` (doc_id, set_id)."""
    def setup():
        shingles = shingler(size)

        def one(text: str | None) -> tuple:
            found = shingles(text)
            return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63), found.view(np.int64)

        return lambda texts: list(zip(*map(one, texts), strict=True))

    texts = docs.select("doc_id", "text").join(small(saved(wanted, "near_copies")), "doc_id")
    # A repeated doc_id may bring another text along; the set computed here tells.
    made = map_texts(texts, ["set_id"], "own bigint, shingles array<bigint>", setup)
    return made.where("own = set_id").select("set_id", "shingles").dropDuplicates(["set_id"])


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(set_id, component) of every linked set: the smallest set_id reachable through (a, b) links."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if known is not None:
        both = both.unionByName(known.select(F.col("set_id").alias("a"), F.col("component").alias("b"))) \
                   .unionByName(known.select(F.col("component").alias("a"), F.col("set_id").alias("b")))
    both = saved(both.distinct(), "near_copies")
    label = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                  .select(F.col("a").alias("set_id"), "component"), "near_copies")
    while True:
        near = both.join(label, both["b"] == label["set_id"]).groupBy("a").agg(F.min("component").alias("near"))
        better = label.join(near, label["set_id"] == near["a"]).select(
            "set_id", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        # Following the label's own label halves long chains.
        up = label.select(F.col("set_id").alias("component"), F.col("component").alias("up"))
        moved = saved(better.join(up, "component", "left").select(
            "set_id", F.least("component", F.coalesce("up", "component")).alias("component"), "old"), "near_copies")
        label = moved.select("set_id", "component")
        if not moved.where("component <> old").limit(1).count():
            return label


def _differing(a: str | Column, b: str | Column) -> Column:
    """Number of differing bits of two wide sketches; null if one is lacking."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def _folded(wide: str, parts: int = 4) -> Column:
    """The parity sketch with a ``parts``-th of the bits: its parts laid over one another."""
    size = 8192 // 64 // parts
    return F.when(F.col(wide).isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: reduce(
        Column.bitwiseXOR, [F.get(wide, i + size * k) for k in range(parts)])))


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity sketches allow the similarity."""
    distance = reduce(add, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH])
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return ((100 * n >= percent * m) & (100 * m >= percent * n)
            & (distance * (100 + percent) <= (n + m) * (100 - percent)))


def _filtered(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of large sets that their wide sketches allow, and all others."""
    wide = sketches.where("wide is not null")
    left = wide.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("wide").alias("wide_a"))
    right = wide.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("wide").alias("wide_b"))
    allowed = _differing("wide_a", "wide_b") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return pairs.join(left, "a", "left").join(right, "b", "left").where(
        F.coalesce(allowed, F.lit(True))).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return saved(pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b"),
                 "near_copies")


def _with_pivots(shared: DataFrame) -> DataFrame:
    """``shared`` (key, set_id, weight n) with the pivot of every key: its most central member.

    Copies edited in different places have less in common with each other
    than with the text they come from, and that one shares the most blocks with the most sets.
    """
    central = saved(shared.groupBy("set_id").agg(F.sum("n").alias("central")), "near_copies")
    best = shared.join(central, "set_id").groupBy("key").agg(
        F.max(F.struct("central", "set_id"))["set_id"].alias("pivot"))
    return shared.join(best, "key").select("key", "set_id", "pivot")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document (doc_id, text).

    Two documents link when 100 * common >= percent * all of their distinct
    ``size``-word shingles; the component is named by its smallest doc_id.
    Texts without words, and null texts, link with nothing and name themselves.
    """
    rows = saved(sketch(docs, size, percent), "near_copies")
    shared = saved(_with_pivots(block_groups(rows)), "near_copies")
    known_sets = shared.select("set_id").distinct()
    sketches = saved(rows.join(known_sets, "set_id").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("wide").alias("wide"),
        *[F.first(s).alias(s) for s in SKETCH]), "near_copies")

    pairs = shared.where("set_id <> pivot").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct()
    narrow = sketches.drop("doc_id", "wide")
    pairs = pairs.join(narrow.alias("x"), F.col("a") == F.col("x.set_id")).join(
        narrow.alias("y"), F.col("b") == F.col("y.set_id")).where(_may_reach("x", "y", percent)).select("a", "b")
    pairs = saved(_filtered(saved(pairs, "near_copies"), sketches, percent), "near_copies")
    ends = pairs.select("a").union(pairs.select("b")).distinct()
    sets = saved(shingle_sets(docs, sketches.join(ends, sketches["set_id"] == ends["a"]).select("doc_id", "set_id"), size),
                 "near_copies")
    label = components(_verified(pairs, sets, percent))

    # What is left: groups whose members are not yet in one component.
    members = shared.select("key", "set_id").join(label, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    several = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    # Many long texts share passages and so some keys; the folded sketch tells them apart within the join.
    mixed = saved(members.join(several.select("key"), "key").join(
        sketches.withColumn("folded", _folded("wide")).drop("doc_id", "wide"), "set_id"), "near_copies")
    allowed = _differing(F.col("x.folded"), F.col("y.folded")) * (100 + percent) <= (
        F.col("x.n") + F.col("y.n")) * (100 - percent)
    rest = mixed.alias("x").join(mixed.alias("y"), (F.col("x.key") == F.col("y.key")) & (
        F.col("x.component") < F.col("y.component")) & _may_reach("x", "y", percent) & F.coalesce(allowed, F.lit(True)))
    rest = saved(rest.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct(), "near_copies")
    rest = saved(_filtered(rest, sketches, percent), "near_copies")
    if rest.limit(1).count():
        ends = rest.select("a").union(rest.select("b")).distinct()
        missing = ends.join(sets, ends["a"] == sets["set_id"], "left_anti")
        more = shingle_sets(docs, sketches.join(missing, sketches["set_id"] == missing["a"]).select("doc_id", "set_id"), size)
        label = components(_verified(rest, sets.unionByName(more), percent), label)

    placed = rows.select("doc_id", "n", "set_id").join(label, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    names = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Shingle count and near-copy component of every document, four-word shingles, 85 % alike."""
    return near_copies(documents(spark, tables), size=4, percent=85)
