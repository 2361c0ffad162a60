"""Per-driver, per-team and per-venue window measures.

The windows are partitioned by a championship plus a driver, team or venue
key, so one window partition holds one competitor's history: bounded by the
number of sessions a season has, however many championships the table
holds. Frames are ROWS frames over an explicit total order, which makes the
results independent of file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def rolling_mean(col: str | Column, partition: Sequence[str], order: Sequence[Column | str],
                 rows: int, past_only: bool = False) -> Column:
    """Mean of the non-null values over the current row and the ``rows - 1`` before it.

    With ``past_only`` the window is the ``rows`` rows before the current one.
    """
    start, end = (-rows, -1) if past_only else (-(rows - 1), 0)
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(start, end)
    return F.avg(col).over(w)


def expanding_past(partition: Sequence[str], order: Sequence[Column | str]):
    """Window over every strictly earlier row of the partition."""
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
