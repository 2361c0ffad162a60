"""Scans, optional scans and the command-line runner."""

from __future__ import annotations

import os

from gridcast.schemas import RESULTS
from gridcast.sources import load, load_optional


def test_optional_scan_gives_a_typed_empty_frame(spark, scratch):
    df = load_optional(spark, os.path.join(scratch, "missing.parquet"), RESULTS)
    assert df.count() == 0 and df.schema == RESULTS


def test_scan_uses_the_declared_schema(spark, sf0001):
    df = load(spark, sf0001, "race_results")
    assert df.schema == RESULTS


def test_command_line_runner_writes_a_table(spark, sf0001, scratch):
    from gridcast import cli

    out = os.path.join(scratch, "winners")
    cli.main(["race_winners", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and "DriverCode" in written.columns
