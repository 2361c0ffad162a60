"""Language identification with averaged subword embeddings.

Every word contributes the embeddings of its hashed character n-grams; their
average over the whole text goes through a linear softmax. Embeddings and
softmax are trained together by stochastic gradient descent on a bounded
sample. A temperature fitted on sampled documents outside the training part
makes the scores probabilities, and documents scoring under the level that
kept the wanted accuracy there are marked as rejected.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import Memo, documents, map_texts

LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS, WIDTH = 1 << 16, 16
UNKNOWN = "und"


def grams(word: str) -> list[int]:
    """Hashed n-grams of one to four characters of a word with its ends marked."""
    w = f"<{word.lower()}>"
    return [zlib.crc32(w[i:i + n].encode("utf-8", "surrogatepass")) % BUCKETS
            for n in (1, 2, 3, 4) for i in range(n == 1, len(w) - n + 1 - (n == 1))]


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and their shares."""
    total: Counter = Counter()
    for word, n in Counter(LETTERS.findall(text)).items():
        for g in grams(word):
            total[g] += n
    share = np.fromiter(total.values(), np.float32, len(total))
    return np.fromiter(total, np.int64, len(total)), share / max(share.sum(), 1)


def train(bags: list, target: np.ndarray, classes: int, epochs: int = 6, rate: float = 20.0, seed: int = 1
          ) -> np.ndarray:
    """Per-bucket class scores (embedding times softmax weights) after SGD over ``bags``."""
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out = np.zeros((WIDTH, classes), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(bags)):
            g, share = bags[i]
            if not len(g):
                continue
            mean = share @ embedding[g]
            p = mean @ out
            p = np.exp(p - p.max())
            p /= p.sum()
            p[target[i]] -= 1
            back = out @ p
            out -= 0.05 * step * np.outer(mean, p)
            embedding[g] -= step * share[:, None] * back
    return embedding @ out


def _softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def calibrate(scores: np.ndarray, target: np.ndarray, accuracy: float = 0.99) -> tuple[float, float]:
    """Temperature with the best likelihood, and the lowest score level that keeps ``accuracy``."""
    if not len(scores):
        return 1.0, 0.0
    rows = np.arange(len(target))
    heat = min(np.geomspace(0.05, 20, 60),
               key=lambda t: -np.log(_softmax(scores / t)[rows, target] + 1e-12).mean())
    p = _softmax(scores / heat)
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = (p.argmax(axis=1) == target)[order]
    good = np.flatnonzero(np.cumsum(right) >= accuracy * np.arange(1, len(right) + 1))
    return float(heat), float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0


def learn(examples: DataFrame, per_language: int = 250) -> tuple[list[str], np.ndarray, float, float] | None:
    """Fit on about ``per_language`` examples (text, lang) of each language; None without examples.

    Examples are chosen by a hash of the text, so repeated texts stay on one
    side of the split into training and calibration.
    """
    usable = examples.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return None
    languages = sorted(counts)
    limit = F.lit(0)
    for name, n in counts.items():
        limit = F.when(F.col("lang") == name, int(1e6 * min(1.0, per_language / n))).otherwise(limit)
    draw = F.pmod(F.xxhash64("text", F.lit(5)), F.lit(1_000_000))
    bagged = map_texts(usable.where(draw < limit), ["lang"], "grams binary, shares binary, apart boolean",
                       lambda: lambda texts: list(zip(*[
                           (g.tobytes(), s.tobytes(), zlib.crc32(t.encode()) % 5 == 0)
                           for t in texts for g, s in [_bag(t)]], strict=True)))
    rows = bagged.orderBy("lang", "grams").collect()
    bags = [(np.frombuffer(r["grams"], np.int64), np.frombuffer(r["shares"], np.float32)) for r in rows]
    target = np.array([languages.index(r["lang"]) for r in rows])
    apart = np.array([r["apart"] for r in rows], bool)
    own = [b for b, a in zip(bags, apart, strict=True) if not a]
    table = train(own, target[~apart], len(languages))
    held = [b for b, a in zip(bags, apart, strict=True) if a]
    scores = np.array([s @ table[g] for g, s in held]).reshape(len(held), len(languages))
    return languages, table, *calibrate(scores, target[apart])


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, float, float], keep: list[str]) -> DataFrame:
    """``lang_pred``, ``score`` and ``rejected`` of every whole text.

    Null texts and texts without a letter are ``und`` with score 0, rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        languages, table, heat, level = shared.value
        width = len(languages)

        def word_scores(word: str) -> int:
            g = grams(word)
            at = len(memo)  # the next free row
            if at >= len(rows):
                rows.resize((2 * len(rows), width + 1), refcheck=False)
            rows[at, :width] = table[g].sum(axis=0)
            rows[at, width] = len(g)
            return at

        rows = np.zeros((1 << 14, width + 1))
        memo = Memo(word_scores)

        def one(text: str | None) -> tuple[str, float, bool]:
            words = LETTERS.findall(text or "")
            if not any(map(str.isalpha, words)) and not any(map(str.isalpha, text or "")):
                return UNKNOWN, 0.0, True
            total = np.zeros(width + 1)
            for i in range(0, len(words), 50_000):
                # Words are looked up first: that may enlarge or restart the table.
                if len(memo) + 50_000 > memo.limit:
                    memo.clear()
                at = np.fromiter(map(memo.__getitem__, words[i:i + 50_000]), np.int64)
                total += rows[at].sum(axis=0)
            p = _softmax(total[None, :width] / max(total[width], 1) / heat)[0]
            best = int(p.argmax())
            return languages[best], float(p[best]), bool(p[best] < level)

        return lambda texts: list(zip(*map(one, texts), strict=True))

    return map_texts(docs, keep, "lang_pred string, score double, rejected boolean", setup)


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables)
    apart = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(True))
    marked = docs.select("doc_id", "text", "lang", apart.alias("held_out"))
    model = learn(marked.where("not held_out"))
    if model is None:
        return marked.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                             F.lit(True).alias("rejected"))
    return identify(marked, model, ["doc_id", "held_out"])
