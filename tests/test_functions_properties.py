"""Column functions against plain-Python readings of the same text, on generated inputs."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.functions import duration_seconds, points_for_place, position_number

DURATION = re.compile(r"^(\d+) days (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)$")


def python_duration(text):
    m = DURATION.match(text) if text is not None else None
    if not m:
        return None
    d, h, mi, s = m.groups()
    return int(d) * 86400 + int(h) * 3600 + int(mi) * 60 + float(s)


def python_place(text):
    if text is None:
        return None
    try:
        return float(text.strip(" "))
    except ValueError:
        return None


durations = st.one_of(
    st.builds(lambda d, h, m, s, f: f"{d} days {h:02d}:{m:02d}:{s:02d}.{f:06d}",
              st.integers(0, 3), st.integers(0, 23), st.integers(0, 59), st.integers(0, 59),
              st.integers(0, 999999)),
    st.sampled_from(["NaT", "", "1:29.708", "0 days 1:2:3", None]),
)
places = st.one_of(
    st.integers(-3, 30).map(str),
    st.integers(1, 25).map(lambda i: f" {i} "),
    st.integers(1, 25).map(lambda i: f"{i}.0"),
    st.sampled_from(["DNF", "DSQ", "", "  ", None]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(durations, min_size=1, max_size=40))
def test_duration_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_seconds("t")).collect()]
    for g, t in zip(got, texts):
        want = python_duration(t)
        assert (g is None and want is None) or math.isclose(g, want, rel_tol=0, abs_tol=1e-9)


@settings(max_examples=25, deadline=None)
@given(st.lists(places, min_size=1, max_size=40))
def test_place_text_and_points(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(position_number("t").alias("p"), points_for_place(position_number("t")).alias("pts")).collect()
    table = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]
    for r, t in zip(rows, texts):
        want = python_place(t)
        assert r["p"] == want
        expected_points = float(table[int(want) - 1]) if want is not None and want == int(want) and 1 <= want <= 10 else 0.0
        assert r["pts"] == expected_points
