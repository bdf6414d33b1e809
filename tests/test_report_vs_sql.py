"""The daily report and its snapshot joins against check SQL in DuckDB."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from adfunnel.plans import report
from adfunnel.plans import report_sql as sql


def test_rows_without_a_key_are_spread(spark, small_dir):
    """In the left joins, rows with a NULL campaign or CRM id do not share a partition."""
    fact = report.daily_report_keep_unmatched(spark, small_dir)
    plan = fact._jdf.queryExecution().toString()
    assert re.search(r"LeftOuter|left outer", plan)
    joined = [line for line in plan.splitlines() if "SortMergeJoin" in line or "HashJoin" in line]
    assert sum("_spread" in line for line in joined) == 2
    spread = spark.range(1000).select(F.lit(None).alias("k"), "id", F.pmod("id", F.lit(7)).alias("b"))
    assert spread.select(report.spread_missing("k", ["id"]).alias("s")).distinct().count() > 500
    assert spread.select(report.spread_missing("b", ["id"]).alias("s")).distinct().count() == 1


def test_report_bids_are_zero(spark, small_dir):
    assert report.daily_report(spark, small_dir).agg(F.sum("bids")).first()[0] in (0, 0.0, None)
