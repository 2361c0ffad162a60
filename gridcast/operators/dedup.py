"""Removing repeated rows.

Both operators are aggregations rather than windows: Spark combines rows of
one key inside each map task before the shuffle, so a key repeated millions
of times (a round fetched again and again) costs one row per task on the
network instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame) -> DataFrame:
    """Rows repeated exactly count once."""
    return df.dropDuplicates()


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    fetched: str = "FetchedAt",
    prefer: Sequence[str] = ("Position", "Points", "Team"),
) -> DataFrame:
    """One row per ``keys``: the one with the latest ``fetched`` time.

    Rows tied on that time are ordered by ``prefer`` ascending with nulls
    last, then by every remaining column, so the pick never depends on the
    order rows arrive in. Exact copies collapse into one.
    """
    others = [c for c in df.columns if c not in keys]
    tail = list(prefer) + [c for c in others if c != fetched and c not in prefer]
    fields = [(-F.unix_micros(F.col(fetched))).alias("__newest")]
    for c in tail:
        fields += [F.col(c).isNull().alias(f"__null_{c}"), F.col(c)]
    fields.append(F.col(fetched))
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])
