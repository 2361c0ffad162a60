"""Filling missing model inputs.

Medians are computed with an aggregation per group (partial aggregation
keeps one value histogram or one quantile sketch per group and task) and
joined back on the group key. Adaptive execution broadcasts the small
statistics table when its measured size allows and falls back to a
skew-split shuffle join otherwise; no window spans a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import null_if_not_finite
from gridcast.sources import checkpointed


def fill_with_group_median(
    df: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    approximate: bool = False,
    accuracy: int = 10000,
    fill_empty_groups: bool = False,
) -> DataFrame:
    """Replace NaN/inf by null, then fill nulls.

    A column whose name contains 'Points' gets 0; every other column gets
    the median of its non-null values within ``group`` (exact, interpolating
    between the two middle values) or, with ``approximate``, a quantile
    sketch whose rank error is ``1 / accuracy``. A column without any value in
    a group stays null there, unless ``fill_empty_groups``: then it gets the
    median of the column's values in all groups, or 0 when no group has one.
    """
    clean = df.withColumns({c: null_if_not_finite(c) for c in columns})
    median_cols = [c for c in columns if "Points" not in c]
    zero_cols = [c for c in columns if "Points" in c]
    out = clean.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero_cols})
    if not median_cols:
        return out
    if approximate:
        aggs = [F.percentile_approx(c, 0.5, accuracy).cast("double").alias(f"__median_{c}") for c in median_cols]
    else:
        aggs = [F.median(c).alias(f"__median_{c}") for c in median_cols]
    stats = clean.groupBy(*group).agg(*aggs)
    usual = {c: None for c in median_cols}
    if fill_empty_groups:
        stats = checkpointed(stats)
        empty = stats.agg(*[F.count_if(F.col(f"__median_{c}").isNull()).alias(c) for c in median_cols]).first()
        lacking = [c for c in median_cols if empty[c]]
        if lacking:
            usual |= clean.agg(*[F.coalesce(F.median(c), F.lit(0.0)).alias(c) for c in lacking]).first().asDict()
    joined = out.join(stats, list(group), "left")
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"__median_{c}"), F.lit(usual[c]).cast("double")) for c in median_cols}
    ).select(*df.columns)
