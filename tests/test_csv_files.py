"""CSV exports: round trips whatever the columns, and odd text."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.schemas import RESULTS
from gridcast.sources import load
from gridcast.sources.csv_files import load_csv, write_csv


def test_round_trip_whatever_the_columns(spark, odd, scratch):
    results = load(spark, odd, "race_results")
    old, new = results.where("Year < 2025").drop("Time"), results.where("Year >= 2025")
    write_csv(old.select(*reversed(old.columns)).repartition(3), f"{scratch}/r/old")
    write_csv(new.withColumn("Extra", F.lit(1)), f"{scratch}/r/new")
    back = load_csv(spark, f"{scratch}/r", RESULTS)
    want = results.withColumn("Time", F.when(F.col("Year") >= 2025, F.col("Time")))
    texts = [f.name for f in RESULTS if f.dataType.typeName() == "string"]
    want = want.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in texts}).select(*back.columns)
    assert back.schema == want.schema and back.count() > 0
    assert back.exceptAll(want).count() == want.exceptAll(back).count() == 0


def test_odd_text_survives(spark, scratch):
    # Made-up texts with everything that CSV uses for itself.
    texts = ["007", "  padded ", 'say "so", twice', "two\nlines", "win\r\ndows", "a,b", "ñ øœ Ł", "\\", 'end\\"', "#1", None, "'", "null", "NaN"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    write_csv(df.repartition(3), f"{scratch}/t")
    assert {r["i"]: r["t"] for r in load_csv(spark, f"{scratch}/t", df.schema).collect()} == dict(enumerate(texts))
