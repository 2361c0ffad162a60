"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

A score is an inner product, for which no triangle inequality holds. One more
coordinate per candidate fills all of them up to the same norm; the distance
to an anchor then falls exactly as the score rises, and a cover tree over the
filled-up vectors serves the search. Each node covers its rows with a ball, and
a level's balls are smaller than those of the level above by a fixed factor.
The distance from the anchor to the ball's centre, plus and minus its radius,
bounds every score inside.

The search opens nodes from the highest bound down. It passes over nodes
whose scores all lie outside every window still wanted, or below the rows
already found, and scores the rows of the leaves it reaches exactly. Each
Spark task builds trees over its own rows and searches them for a block of
anchors; the best rows of all trees are then merged by anchor. An exact search
costs anchors times rows where vectors have no structure for balls to grasp.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.text import saved

SHRINK = 0.9  # radius of a level's balls against the level above
LEAF_ROWS = 256
TREE_ROWS = 32_768
FOUND = "anchor int, slot int, score bigint, vec_id bigint"
FOUND_ARROW = pa.schema([("anchor", pa.int32()), ("slot", pa.int32()), ("score", pa.int64()), ("vec_id", pa.int64())])


@dataclass
class Anchors:
    """A block of anchors: ids, labels, vectors and, per anchor, the lowest and highest score of every window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: list[list[tuple[int, int]]]


class CoverTree:
    """Balls within balls over vectors of one norm; leaves hold row numbers."""

    def __init__(self, vectors: np.ndarray):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.norm = float(norms.max())
        self.vectors = vectors
        self.filled = np.column_stack([vectors, np.sqrt(self.norm - norms)])
        self.centre, self.radius, self.children, self.rows = [], [], [], []
        everything = np.arange(len(vectors))
        todo = [self._node(everything, 0, self._apart(everything, 0).max())]
        while todo:
            node = todo.pop()
            balls = self._balls(self.rows[node], SHRINK * self.radius[node])
            if balls:
                self.children[node] = np.array([self._node(*ball) for ball in balls])
                self.rows[node] = None
                todo += self.children[node].tolist()
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)

    def _apart(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(self.filled[rows] - self.filled[centre], axis=1)

    def _node(self, rows: np.ndarray, centre: int, radius: float) -> int:
        self.centre.append(centre)
        self.radius.append(float(radius))
        self.children.append(None)
        self.rows.append(rows)
        return len(self.rows) - 1

    def _balls(self, rows: np.ndarray, radius: float) -> list[tuple[np.ndarray, int, float]]:
        """Balls of ``radius`` that cover ``rows``, with centres farther apart than that; none where they hold too few."""
        made, left = [], rows
        if len(rows) <= LEAF_ROWS or radius == 0:
            return made
        while len(left):
            apart = self._apart(left, left[0])
            inside = apart <= radius
            made.append((left[inside], left[0], apart[inside].max()))
            left = left[~inside]
            if len(made) % 8 == 0 and len(rows) - len(left) < 16 * len(made):
                return []  # the rows lie too far apart for smaller balls
        return made

    def bounds(self, nodes: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that rows of ``nodes`` can have."""
        own = float(anchor @ anchor)
        to = np.sqrt(np.maximum(own + self.norm - 2 * (self.vectors[self.centre[nodes]] @ anchor), 0))
        slack = 1 + 1e-9 * (own + self.norm)  # for rounding
        low = (own + self.norm - (to + self.radius[nodes]) ** 2) / 2 - slack
        high = (own + self.norm - np.maximum(to - self.radius[nodes], 0) ** 2) / 2 + slack
        return low, high

    def search(self, anchor: np.ndarray, windows: list[tuple[int, int]], allowed: np.ndarray, ids: np.ndarray,
               most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(scores, row numbers) of the ``most`` highest allowed rows in each window, ties by smaller id."""
        lows, highs = np.array(windows, np.float64).T
        floors = lows.copy()  # the lowest score that still matters to each window
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]
        heap = [(-np.inf, 0, -np.inf)]
        while heap:
            high, node, low = heapq.heappop(heap)
            if not np.any((floors <= -high) & (highs >= low)):
                continue
            if self.children[node] is not None:
                low, high = self.bounds(self.children[node], anchor)
                for item in zip((-high).tolist(), self.children[node].tolist(), low.tolist(), strict=True):
                    heapq.heappush(heap, item)
                continue
            rows = self.rows[node][allowed[self.rows[node]]]
            scores = self.vectors[rows] @ anchor
            for slot in np.flatnonzero((floors <= scores.max(initial=-np.inf)) & (highs >= scores.min(initial=np.inf))):
                fits = (scores >= floors[slot]) & (scores <= highs[slot])
                found = np.append(best[slot][0], scores[fits]), np.append(best[slot][1], rows[fits])
                order = np.lexsort((ids[found[1]], -found[0]))[:most]
                best[slot] = found[0][order], found[1][order]
                if len(order) == most:
                    floors[slot] = max(lows[slot], best[slot][0][-1])
        return best


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _search_rows(rows: DataFrame, anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """The best rows of every tree for each anchor and window: those of its label, or of the others."""
    def tree_results(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        wide = anchors.vectors
        if vectors.shape[1] > wide.shape[1]:
            wide = np.pad(wide, ((0, 0), (0, vectors.shape[1] - wide.shape[1])))
        tree, out = CoverTree(vectors), []
        for i, windows in enumerate(anchors.windows):
            if windows:
                allowed = (labels == anchors.labels[i]) == same_label
                allowed &= ids != anchors.ids[i]
                for slot, (scores, found) in enumerate(tree.search(wide[i], windows, allowed, ids, most)):
                    out += [(i, slot, int(s), v) for s, v in zip(scores.tolist(), ids[found].tolist(), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(
            zip(*out, strict=True) if out else [[]] * 4, FOUND_ARROW, strict=True)], schema=FOUND_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= TREE_ROWS:
                yield tree_results(*columns(held))
                held, count = [], 0
        if count:
            yield tree_results(*columns(held))

    def columns(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        return (table["vec_id"].to_numpy(), table["label"].to_numpy(),
                _matrix(table["vector"].chunk(0), anchors.vectors.shape[1]))

    found = rows.select("vec_id", "label", "vector").mapInArrow(run, FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, block: int = 50_000) -> DataFrame:
    """The hardest negatives of every anchor and positive, by falling score.

    ``vectors`` has vec_id, label and vector. Each component counts as the
    whole number floor(``scale`` * component), so scores are exact (below
    2**53). An anchor's positives are its ``positives`` highest-scoring other
    rows of its label. A negative has another label and a score within
    ``window`` percent of the positive's; ties go to the smaller vec_id.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. Shorter vectors count as ending in zeros. Rows that
    repeat an id are candidates of their own; as an anchor, the smallest
    label and vector of an id is used. Anchors without positives, and positives
    without negatives, have no rows in the result.

    Anchors are handed to the tasks in blocks of about ``block``, whatever their number.
    """
    usable = vectors.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector")).where(
        "vec_id is not null and label is not null and vector is not null"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    chosen = saved(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.*"), "hard_negatives")
    parts = max(1, -(-chosen.count() // block))
    results = None
    for part in range(parts):
        table = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        if table.num_rows:
            found = _of_block(rows, table, positives, negatives, window)
            results = found if results is None else results.unionByName(found)
    if results is None:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                     "positive_score bigint, negative_score bigint")
    return results


def _of_block(rows: DataFrame, table: pa.Table, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The result for one block of anchors, written to the shared folder."""
    spark = rows.sparkSession
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    every = [(float("-inf"), float("inf"))]
    anchors = Anchors(ids, labels, _matrix(table["vector"].chunk(0)), [every] * len(ids))
    near = saved(_search_rows(rows, anchors, True, positives).select(
        "anchor", F.col("rank").alias("place"), "score", "vec_id"), "hard_negatives")
    anchors.windows = [[] for _ in ids]
    pairs = near.orderBy("anchor", "place").toArrow()
    low, high = window
    for anchor, score in zip(pairs["anchor"].to_pylist(), pairs["score"].to_pylist(), strict=True):
        # The whole scores s with low * score <= 100 * s <= high * score.
        anchors.windows[anchor].append((-(-low * score // 100), high * score // 100))
    found = _search_rows(rows, anchors, False, negatives).withColumn("place", F.col("slot") + 1)
    names = spark.createDataFrame(pa.table({"anchor": pa.array(np.arange(len(ids)), pa.int32()), "anchor_id": table["vec_id"]}))
    named = near.select("anchor", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return saved(found.join(named, ["anchor", "place"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")), "hard_negatives")
