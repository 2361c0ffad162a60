"""Periodic runs of words: stretches of a text that repeat themselves with a fixed period.

A run is a stretch whose words equal the words one period before them, at
least ``shortest`` words and two periods long, which no neighbouring word
extends. Lists pasted again and again, looping generators and stuck copy jobs
leave such runs; collapsing one keeps its first period.

The search reads a text once, word by word. An earlier occurrence of the last
few words, ``lag`` words back, lengthens the match of that lag (a diagonal of
the text compared with itself); when a lag finds no match at a word, its
diagonal ends there and is reported at once if it is long enough. Only few
lags are ever active:

* a run's matches hold at least half of ``shortest`` words, so words count by
  groups of that size, and texts without a repeated group are done at once;
* a lag can only be a run's period if a group as long as half the lag repeats,
  so farther occurrences wait until the repeated group has grown;
* inside a stretch that already repeats with a period p and has matched for m
  words, no other run has a period from p to m: two runs share less than
  both their periods together. Such lags are passed over, and taken up with
  their full length if they outlive the stretch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import map_texts

MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Codes of neighbouring groups, from the codes of their halves."""
    x = left * MIX + right
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _repeats(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose code occurs earlier, and all places whose code occurs twice."""
    order = np.argsort(group, kind="stable")
    same = group[order[1:]] == group[order[:-1]]
    later = order[1:][same]
    return later, np.union1d(later, order[:-1][same])


def find_runs(words: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, by start, then period."""
    size = max(1, (shortest + 1) // 2)
    if len(words) < max(shortest, 2):
        return []
    code = words.astype(np.uint64)
    group = code[size - 1:]  # group[i] ends at word i + size - 1
    for back in range(1, size):
        group = _joined(group, code[size - 1 - back:len(code) - back])
    later, places = _repeats(group)
    if not len(later):
        return []
    # How far back a period may lie at each word: twice the longest group that occurs earlier.
    reach = np.zeros(len(words), np.int64)
    wide, span = group, size
    while len(later):
        reach[later + span - 1] = 2 * span
        if 4 * span > len(words):
            break
        wide = _joined(wide[:-span], wide[span:])
        span *= 2
        later, _ = _repeats(wide)

    word, back_to = words.tolist(), reach.tolist()
    found: list[tuple[int, int, int]] = []
    seen: dict[int, list[int]] = defaultdict(list)
    active: dict[int, int] = {}  # lag: first word of its current match
    last = -1

    def ended(lags: dict[int, int], still: dict[int, int], end: int) -> None:
        for lag, first in lags.items():
            length = end - first + lag
            if lag not in still and length >= 2 * lag and length >= shortest:
                found.append((first - lag, length, lag))

    for at, name in zip((places + size - 1).tolist(), group[places].tolist(), strict=True):
        if at != last + 1:
            ended(active, {}, last + 1)
            active = {}
        earlier, now = seen[name], {}
        nth, bound = len(earlier) - 1, at - back_to[at]
        while nth >= 0 and earlier[nth] > bound:
            lag = at - earlier[nth]
            first = active.get(lag)
            if first is None:
                first = at - size + 1
                while first > lag and word[first - 1] == word[first - 1 - lag]:
                    first -= 1
            now[lag] = first
            matched = at - first + 1
            nth = bisect_left(earlier, at - matched, 0, nth) - 1 if matched > lag else nth - 1
        if active:
            ended(active, now, at)
        earlier.append(at)
        active, last = now, at
    ended(active, {}, last + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def word_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``n_words``, ``runs`` and the ``collapsed`` text of every document (doc_id, text).

    ``runs`` lists start (word number from 0), length and period. ``collapsed``
    joins by single spaces the words that remain when every run keeps only its
    first period. Words end at ASCII white space and are compared as they are.
    Null texts and texts without words have no runs and collapse to an empty
    text. Repeated rows stay, each with its own result.
    """
    def setup():
        def one(text: str | None) -> tuple:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            number: dict[bytes, int] = {}
            codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
            runs = find_runs(codes, shortest)
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                kept = [words[i] for i in np.flatnonzero(keep)]
            else:
                kept = words
            return (len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs],
                    b" ".join(kept).decode("utf-8", "replace"))

        return lambda texts: list(zip(*map(one, texts), strict=True))

    return map_texts(docs, ["doc_id"], "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                                       "collapsed string", setup)


def word_run_report(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Per document the number of runs, its longest run, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    top = word_runs(docs, shortest).withColumn("top", longest)
    return top.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("top.before")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.shorter")).alias("period"),
        F.expr("1000 * top.length div -top.shorter").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
