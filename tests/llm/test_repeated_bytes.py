"""Removal of repeated passages against a table of all windows, and suffix sorting against plain sorting."""

from __future__ import annotations

import os
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm.repeated_bytes import without_repeats
from gridcast.llm.suffix_sorting import suffixes_downwards


def plain(docs: list[tuple], length: int) -> list[tuple]:
    seen, out = set(), []
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


@settings(max_examples=400, deadline=None)
@given(st.binary(max_size=60).map(lambda b: bytes(1 + x % 3 for x in b) + b"\0"), st.sampled_from([2, 7, 1000]))
def test_suffixes_of_small_alphabets(text, limit):
    got = list(suffixes_downwards(text, 9, limit))
    want = sorted(range(len(text) - 1), key=lambda i: text[i:], reverse=True)
    assert [at for at, _ in got] == want
    shared = [len(os.path.commonprefix([text[a:a + 9], text[b:b + 9]])) for a, b in zip(want, want[1:], strict=False)]
    assert [n for _, n in got[1:]] == shared


@pytest.mark.parametrize("length", [8, 30, 100])
def test_equals_a_table_of_all_windows(spark, length):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdefgh ñ\0") for _ in range(n))
    shared, copy = text(300), text(700)
    docs = [(i, text(rng.randrange(200)) + shared[rng.randrange(150):][:rng.randrange(300)] + text(50)) for i in range(60)]
    docs += [(100 + i, copy[:i * 9] + "X" + copy[i * 9:]) for i in range(40)] + [(200 + i, copy) for i in range(20)]
    docs += [(300, "ab" * 400), (301, "a" * 900), (302, shared[:50] * 9), (303, "ab" * 100 + shared), (304, None), (305, ""),
             (None, copy[100:400])]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, version int, start string")
    got = {r["doc_id"]: tuple(r) for r in without_repeats(df.repartition(4), length, shard_bytes=4000).collect()}
    for row in plain(docs, length):
        assert got[row[0]][:4] == row[:4] and bytes(got[row[0]][4]) == row[4], row[0]
    assert len(got) == len(docs)


def test_repeated_rows_and_empty_tables(spark):
    line = "a line that stands in several rows of the table, once more and once again; " * 2
    df = spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id bigint, text string")
    assert sorted((r["doc_id"], r["n_removed"] == r["n_bytes"]) for r in without_repeats(df).collect()) == [
        (1, False), (1, False), (2, True)]
    assert without_repeats(df.limit(0)).count() == 0


def test_sorting_takes_microseconds_a_byte():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(3000)]
    text = " ".join(rng.choices(words, k=80_000)).encode() + b"\0"
    began = time.process_time()
    assert sum(1 for _ in suffixes_downwards(text, 100)) == len(text) - 1
    assert time.process_time() - began < 8e-6 * len(text)
