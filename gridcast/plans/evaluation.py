"""Accuracy of a fixed stand-in prediction, per championship.

Before any model is trained, ranking and error reporting can be checked
against a transparent score: half the driver's 3-result form, half the grid
slot, clipped to the field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import clip
from gridcast.operators import regression_metrics
from gridcast.plans.drivers import RESULT_ORDER_SQL, rolling_form
from gridcast.plans.results import CLASSIFIED_BASE, classified
from gridcast.sources import load


def stand_in_metrics(finishes: DataFrame) -> DataFrame:
    """Per Series: rows, MAE, RMSE, R2, hit rates of ``clip(0.5 * form + 0.5 * grid)``."""
    key = ["Series", "Year", "Round", "RaceName", "DriverCode"]
    form = rolling_form(finishes).select(*key, "Position_Rolling_3")
    rows = finishes.select(*key, "GridPosition", "Position").join(form, key).where(F.col("GridPosition").isNotNull())
    pred = clip(0.5 * F.col("Position_Rolling_3") + 0.5 * F.col("GridPosition"))
    return regression_metrics(rows, ["Series"], "Position", pred)


def error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in prediction accuracy per series."""
    return stand_in_metrics(classified(load(spark, root, "race_results")))


ERROR_METRICS_SQL = CLASSIFIED_BASE + f""",
r AS (SELECT *, avg(Position) OVER (PARTITION BY Series, DriverName ORDER BY {RESULT_ORDER_SQL}
                                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS f FROM valid),
e AS (SELECT Series, Position, least(greatest(0.5 * f + 0.5 * GridPosition, 1), 22) - Position AS err
      FROM r WHERE GridPosition IS NOT NULL)
SELECT Series, count(*) AS Rows, avg(abs(err)) AS MAE, sqrt(avg(err * err)) AS RMSE,
       CASE WHEN var_pop(Position) * count(*) <> 0
            THEN 1 - sum(err * err) / (var_pop(Position) * count(*)) END AS R2,
       avg(CASE WHEN abs(err) <= 1 THEN 1.0 ELSE 0.0 END) AS Hit1,
       avg(CASE WHEN abs(err) <= 2 THEN 1.0 ELSE 0.0 END) AS Hit2,
       avg(CASE WHEN abs(err) <= 3 THEN 1.0 ELSE 0.0 END) AS Hit3
FROM e GROUP BY Series"""
