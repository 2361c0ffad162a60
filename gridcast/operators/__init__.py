"""DataFrame -> DataFrame building blocks used by the jobs."""

from gridcast.operators.dealing import deal_by_key
from gridcast.operators.dedup import drop_copies, latest_per_key
from gridcast.operators.fill import fill_with_group_median
from gridcast.operators.metrics import regression_metrics
from gridcast.operators.ranking import hash_rank, stratified_split, assign_folds
from gridcast.operators.scale import standardise_columns
from gridcast.operators.windows import expanding_past, rolling_mean

__all__ = [
    "assign_folds",
    "deal_by_key",
    "drop_copies",
    "expanding_past",
    "fill_with_group_median",
    "hash_rank",
    "latest_per_key",
    "regression_metrics",
    "rolling_mean",
    "standardise_columns",
    "stratified_split",
]
