"""A SparkSession with the settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time (dates in the tables are UTC
# days), adaptive execution for runtime broadcast decisions, partition
# coalescing and skew-split joins.
RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "gridcast",
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with :data:`RECOMMENDED` plus ``extra`` settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
