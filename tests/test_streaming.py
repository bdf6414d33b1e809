"""Streaming jobs fed in two deliveries through a landing folder, restarted
from their checkpoints in between, compared with the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT
from adfunnel.operators.stages import fixed_labels
from adfunnel.plans import funnel
from adfunnel.plans.funnel import (hourly_funnel, hourly_funnel_from_logs, hourly_funnel_from_sums, measured_rows,
                                   partial_sums, read_logs)
from adfunnel.schemas import EVENT_PATHS
from adfunnel.sources.fact_store import HourlyFactTable
from adfunnel.sources.tables import read_log, read_table

LOGS = ["bid_log", "impression_log", "install_log", "app_event_log"]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver(spark, src, landing, part, by_dt):
    """Copy one part of each log into the landing folder. With ``by_dt`` the
    parts follow arrival-hour order; otherwise rows of any hour arrive in
    either part (late data)."""
    cut = "2023-08-21T00:00:00Z"
    for name in LOGS:
        df = read_log(spark, src, name)
        if by_dt:
            cond = F.col("dt") < cut
        else:
            cond = F.pmod(F.xxhash64(*df.columns[:3]), F.lit(2)) == 0
        df.where(cond if part == 0 else ~cond).write.mode("append") \
            .parquet(os.path.join(landing, name))


@pytest.fixture(scope="module")
def work():
    return tempfile.mkdtemp(prefix="adfunnel-stream-test-")


def _equals_batch(spark, fact, tables_dir):
    want = hourly_funnel(spark, tables_dir)
    assert_same_rows(HourlyFactTable(spark, fact).read(), want.columns, want.collect())


def test_summed_rows_are_moved_before_they_get_names(spark, small_dir):
    sums = partial_sums(measured_rows(read_logs(spark, small_dir), DEFAULT_EXPERIMENT))
    names = [read_table(spark, small_dir, name) for name in ("advertisers", "apps", "campaigns")]
    plan = hourly_funnel_from_sums(sums, *names, to_store=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RebalancePartitions") == 1
    assert plan.index("LeftOuter") < plan.index("RebalancePartitions")


def test_stored_sums_are_moved_with_numbers_for_labels(spark, small_dir, monkeypatch):
    sums = partial_sums(measured_rows(read_logs(spark, small_dir), DEFAULT_EXPERIMENT))
    names = [read_table(spark, small_dir, name) for name in ("advertisers", "apps", "campaigns")]
    moved = []
    monkeypatch.setattr(funnel, "by_partition", lambda rows: moved.append(dict(rows.dtypes)) or rows)
    assert hourly_funnel_from_sums(sums, *names, to_store=True).dtypes == hourly_funnel(spark, small_dir).dtypes
    assert {moved[0][c] for c in fixed_labels(DEFAULT_EXPERIMENT)} == {"int"}


def test_only_revenue_is_summed_by_auction(spark, small_dir, monkeypatch):
    """The cap holds for the whole revenue of an auction, however it is spread
    over stored sums. Missing auctions and revenues are made up for the test."""
    logs = read_logs(spark, small_dir)
    logs["app_event_log"] = logs["app_event_log"].withColumns(
        {f"{path}auction_id": F.when(F.col("event_id") % 3 > 0, F.col(f"{path}auction_id")) for path in EVENT_PATHS}
        | {"customer_revenue_micros": F.when(F.col("event_id") % 5 > 0, F.col("customer_revenue_micros") * 50)})
    revenue, part = F.col("customer_revenue_micros_d7"), F.col("part")
    parts = partial_sums(measured_rows(logs, DEFAULT_EXPERIMENT)).withColumn("part", F.explode(F.array(*map(F.lit, range(3)))))
    sums = parts.withColumns(
        {m: F.when(part == 0, F.col(m)).otherwise(F.col(m) * 0) for m in funnel.ADDITIVE}
        | {"customer_revenue_micros_d7": F.when(part == 0, revenue - 7).when(part == 1, revenue * 0 + 7).otherwise(revenue * 0)}).drop("part")
    names = [read_table(spark, small_dir, name) for name in ("advertisers", "apps", "campaigns")]
    summed = []
    monkeypatch.setattr(funnel, "partial_sums", lambda rows: summed.append(rows) or partial_sums(rows))
    want = hourly_funnel_from_logs(logs, *names)
    assert_same_rows(hourly_funnel_from_sums(sums, *names), want.columns, want.collect())
    assert summed[0].where(revenue != 0).count() > 0 and summed[0].where(revenue == 0).isEmpty()
