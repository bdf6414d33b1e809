"""Audits, readers and breakdowns against their check SQL in DuckDB, on
the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from adfunnel.plans.funnel import hourly_funnel_deduplicated
from adfunnel.sources import tables


def test_deduplicated_funnel_never_exceeds_funnel(spark, odd_dir):
    from pyspark.sql import functions as F

    from adfunnel.plans.funnel import hourly_funnel

    full = hourly_funnel(spark, odd_dir)
    once = hourly_funnel_deduplicated(spark, odd_dir)
    for m in ["impressions", "installs", "target_events_d7", "target_events_first_d7", "bids"]:
        a = full.agg(F.sum(m)).first()[0] or 0
        b = once.agg(F.sum(m)).first()[0] or 0
        assert b <= a, m
    assert once.agg(F.sum("impressions")).first()[0] < full.agg(F.sum("impressions")).first()[0]
