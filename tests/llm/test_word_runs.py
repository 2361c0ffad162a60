"""Periodic runs of words against a direct search of every period."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm.word_runs import find_runs, word_run_report, word_runs


def plain_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period and cannot grow, smallest period of each stretch only."""
    best: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(shortest, 2 * period):
                best.setdefault((at - period, length), period)
            at = max(end, at) + 1
    return sorted(((s, n, p) for (s, n), p in best.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70), st.sampled_from([2, 3, 5, 8, 12]))
def test_runs_of_few_different_words(words, shortest):
    assert find_runs(np.array(words, np.int64), shortest) == plain_runs(words, shortest)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 6)), max_size=6))
def test_runs_of_repeated_blocks(blocks):
    words = [w for block, times in blocks for w in block * times]
    assert find_runs(np.array(words, np.int64)) == plain_runs(words, 12)


def test_long_uniform_texts_stay_cheap():
    words = np.zeros(200_000, np.int64)
    assert find_runs(words) == [(0, 200_000, 1)]
    lines = np.concatenate([np.append(np.arange(29), 100 + i) for i in range(3000)])
    assert find_runs(lines) == []


@pytest.fixture(scope="module")
def docs(spark):
    loop = "Alpha beta gamma delta "
    rows = [(1, loop * 3 + "end"), (1, loop * 3 + "end"), (2, None), (3, " \t\n"), (4, "é " * 20), (None, "a b " * 8),
            (5, "one two three")]
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, runs int")


def test_runs_and_collapsed_texts(docs):
    found = {r["doc_id"]: r for r in word_runs(docs).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 12, 4)] and found[1]["collapsed"] == "Alpha beta gamma delta end"
    assert found[2]["n_words"] == 0 and found[2]["runs"] == [] and found[2]["collapsed"] == found[3]["collapsed"] == ""
    assert found[4]["collapsed"] == "é" and found[None]["collapsed"] == "a b" and found[5]["collapsed"] == "one two three"
    assert word_runs(docs).where("doc_id = 1").count() == 2 and word_runs(docs.limit(0)).count() == 0


def test_report_digests(docs):
    found = {r["doc_id"]: r for r in word_run_report(docs).collect()}
    assert tuple(found[1])[1:6] == (1, 0, 12, 4, 3000)
    assert found[1]["runs_sha256"] == hashlib.sha256(b"0,12,4\n").hexdigest()
    assert tuple(found[2])[1:6] == (0, None, None, None, None)
    assert found[2]["runs_sha256"] == found[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
