"""Readout of every A/B test that runs on the traffic, in one pass over the logs.

A request takes part in many tests, so each log row becomes one row per test. Only
in-app events keep all dimensions, at the grain of the revenue cap; everything
else is summed per test and arm before it is shuffled.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT, Experiment
from adfunnel.operators import aggregates as agg
from adfunnel.operators import stages
from adfunnel.plans.analysis import readout_stats, readout_sums
from adfunnel.plans.funnel import read_logs
from adfunnel.schemas import MEASURES

TEST = ("_assignment.id",)


def all_tests_readout_from(logs: dict[str, DataFrame], exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """One row per test and arm: volume, spend, net revenue, conversions and capped
    revenue per impression. A test listed twice in a request counts twice."""
    every = replace(exp, test_id=None)
    events = stages.event_measures(
        stages.resolved_events(logs["app_event_log"], every, hour_numbers=True, keep=TEST), every, keep=("id",))
    auctions = agg.sum_by(events, ["id", *agg.AUCTION_KEYS], agg.D7_MEASURES)
    parts = [
        stages.bid_rows(logs["bid_log"], every, TEST, hour_numbers=True),
        stages.impression_rows(logs["impression_log"], every, TEST, hour_numbers=True),
        stages.install_rows(logs["install_log"], every, TEST, hour_numbers=True),
        agg.capped_auction_rows(auctions, every, keep=("id",)),
    ]
    rows = reduce(DataFrame.unionByName, [
        p.select(F.col("id").alias("ab_test_id"), "ab_test_group_id",
                 *stages.zero_measures({m: p[m] for m in MEASURES if m in p.columns})) for p in parts])
    found = readout_stats(rows.groupBy("ab_test_id", "ab_test_group_id").agg(*readout_sums()))
    # Refunds can exceed the squared revenue of few impressions; there is no error to state then.
    return found.withColumn("std_error", F.when(F.col("revenue_variance") >= 0, F.col("std_error")))


def all_tests_readout(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
                      exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Every test in the logs of the arrival hours ``[start, end)``, all when None."""
    return all_tests_readout_from(read_logs(spark, tables_dir, start, end), exp)
