"""Graded quality of documents by ordinal cumulative-link regression.

A document is a set of hashed features: its words, the density of words that
share a stem, its runs of punctuation and a few coarse marks of its form. One weight vector is shared by all grades and
ordered thresholds separate them: P(grade >= k) = sigmoid(w.x - threshold_k).
The model is fitted on a bounded sample of rated documents; every whole text
is scored, giving the expected grade and the probability of each grade or better.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import Memo, documents, map_texts
from gridcast.sources.tables import table_path

TOKEN = re.compile(r"[^\W\d_]+|[^\w\s.,;:'-]+")
BUCKETS = 1 << 18
BIAS = 0


def _bucket(token: str) -> int:
    return 1 + zlib.crc32(token.encode("utf-8", "surrogatepass")) % (BUCKETS - 1)


def tokens(text: str | None) -> set[str]:
    """The distinct features of a whole text; none for a null or empty text."""
    if not text:
        return set()
    words = TOKEN.findall(text)
    lines = text.split("\n")
    capitals = 8 * sum(map(str.isupper, words)) // max(len(words), 1)
    repeats = 8 * (len(lines) - len(set(lines))) // len(lines)
    found = set(map(str.lower, words))
    varied = 8 * len(found) // max(len(words), 1)
    # Words built on one stem weigh by how dense they are in the text.
    stems = Counter(w[:5] for w in found if len(w) > 5)
    dense = {f"{stem}{level}" for stem, n in stems.items() if n > 1
             for level in range(1, min(6, (250 * n // len(words)).bit_length()) + 1)}
    return found | dense | {f"capitals {capitals}", f"repeats {repeats}", f"varied {varied}",
                    f"length {len(words).bit_length()}"}


def grade_of(labels: DataFrame) -> Column:
    """Grades from the label table: 0 poor, 1 well written but toxic, 2 good."""
    return F.when(labels["quality"] == 0, 0).when(labels["toxic"] == 1, 1).otherwise(2)


def fit(rows: list[tuple[np.ndarray, int]], grades: int, steps: int = 300, ridge: float = 1e-4,
        least_telling: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by full-batch Adam on the cumulative-link likelihood.

    ``rows`` holds feature buckets and grade per document. Only features whose
    share among the grades under some threshold is off by ``least_telling``
    standard errors get a weight; most words of a text say nothing about it.
    """
    size = np.array([len(x) for x, _ in rows])
    y = np.array([g for _, g in rows])
    seen = np.concatenate([x for x, _ in rows]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), size)
    usual = np.bincount(seen, minlength=BUCKETS)
    telling = np.zeros(BUCKETS)
    for k in range(1, grades):
        under = y < k
        expected = usual * under.mean()
        spread = np.sqrt(np.maximum(expected * (1 - under.mean()) * (1 - usual / len(rows)), 1e-9))
        telling = np.maximum(telling, np.abs(np.bincount(seen, under[row], BUCKETS) - expected) / spread)
    keep = (telling[seen] >= least_telling) & (usual[seen] >= 3)
    columns, seen = np.unique(seen[keep], return_inverse=True)
    row = row[keep]
    # Rare features carry as much signal as common ones once they occur.
    scale = np.log(len(rows) / usual[columns]) + 0.1
    w, cuts = np.zeros(len(columns)), np.log(np.array(
        [(y < k).sum() + 1 for k in range(1, grades)]) / np.array([(y >= k).sum() + 1 for k in range(1, grades)]))
    share = 1 / np.bincount(y, minlength=grades)[y].clip(1)
    share = share ** 0.6 / (share ** 0.6).sum()
    state = [np.zeros(len(w) + len(cuts)) for _ in range(2)]
    value = scale[seen]
    for t in range(1, steps + 1):
        s = np.bincount(row, value * w[seen], len(rows))
        upper = np.where(y + 1 < grades, np.append(cuts, 0)[np.minimum(y, grades - 2)], np.inf)
        lower = np.where(y > 0, cuts[np.maximum(y - 1, 0)], -np.inf)
        hi, lo = 1 / (1 + np.exp(np.clip(s - upper, -40, 40))), 1 / (1 + np.exp(np.clip(s - lower, -40, 40)))
        # For logistic links, d log(hi - lo) / ds = hi + lo - 1.
        slope = share * (1 - hi - lo)
        gap = np.maximum(hi - lo, 1e-9)
        g_cuts = np.array([(share * (lo * (1 - lo) * (y == k) - hi * (1 - hi) * (y == k - 1)) / gap).sum()
                           for k in range(1, grades)])
        g = np.concatenate([np.bincount(seen, value * slope[row], len(w)) + ridge * w, g_cuts])
        state[0] = 0.9 * state[0] + 0.1 * g
        state[1] = 0.99 * state[1] + 0.01 * g * g
        move = 0.03 * (state[0] / (1 - 0.9 ** t)) / (np.sqrt(state[1] / (1 - 0.99 ** t)) + 1e-8)
        w -= move[:len(w)]
        cuts = np.sort(cuts - move[len(w):])
    weights = np.zeros(BUCKETS)
    weights[columns] = w * scale
    return weights, cuts


def learn(docs: DataFrame, ratings: DataFrame, most_rows: int = 8_000) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit on about ``most_rows`` rated documents (doc_id, grade), chosen by a hash of the id.

    Returns None when the ratings hold fewer than two grades.
    """
    rated = ratings.where("doc_id is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    total = rated.count()
    if not total:
        return None
    drawn = rated.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(1e6 * min(1.0, most_rows / total)))
    # The sample is bounded by its parameter, so its ids may be sent to every task.
    sample = docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "grade", "text")
    features = map_texts(sample, ["grade"], "features binary", lambda: lambda texts: [[
        np.fromiter(sorted(map(_bucket, tokens(t))), np.uint32).tobytes() for t in texts]])
    rows = [(np.frombuffer(r["features"], np.uint32), r["grade"]) for r in features.orderBy("grade", "features").collect()]
    grades = max((g for _, g in rows), default=0) + 1
    return fit(rows, grades) if len({g for _, g in rows}) > 1 else None


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], keep: list[str]) -> DataFrame:
    """``expected_grade`` and ``tail`` (P(grade >= 1), P(grade >= 2), ...) of every whole text.

    Both are null for null and empty texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def setup():
        weights, cuts = shared.value
        weight = Memo(lambda token: float(weights[_bucket(token)]))

        def work(texts: list) -> list:
            s = np.array([sum(map(weight.__getitem__, tokens(t))) for t in texts])
            tail = 1 / (1 + np.exp(np.clip(cuts[None, :] - s[:, None], -40, 40)))
            return [[sum(p) if t else None for p, t in zip(tail.tolist(), texts, strict=True)],
                    [p if t else None for p, t in zip(tail.tolist(), texts, strict=True)]]

        return work

    return map_texts(docs, keep, "expected_grade double, tail array<double>", setup)


def grade_documents(docs: DataFrame, ratings: DataFrame, keep: list[str], least: float = 0.5) -> DataFrame:
    """Expected grade, tail probabilities and ``selected`` for every document.

    A document is selected when its chance of the best grade is at least
    ``least``. Null and empty texts have no grade and are not selected.
    Without two rated grades there is no model, and every text is selected.
    """
    model = learn(docs, ratings)
    if model is None:
        return docs.select(*keep, F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("array<double>").alias("tail"),
                           (F.coalesce(F.length("text"), F.lit(0)) > 0).alias("selected"))
    return score(docs, model, keep).withColumn(
        "selected", F.coalesce(F.element_at("tail", -1) >= least, F.lit(False)))


def ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Graded ratings (doc_id, grade) of the labelled documents."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return labels.select("doc_id", grade_of(labels).alias("grade"))


def graded_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade, tail probabilities and selection of every document."""
    return grade_documents(documents(spark, tables), ratings(spark, tables), ["doc_id"]).select(
        "doc_id", "expected_grade", F.get("tail", F.lit(0)).alias("p_grade_1"),
        F.get("tail", F.lit(1)).alias("p_grade_2"), "selected")
