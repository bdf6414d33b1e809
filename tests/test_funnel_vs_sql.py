"""Funnel stages and the hourly funnel against their check SQL in DuckDB,
on the small tables and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from adfunnel.plans import funnel_sql as sql
from adfunnel.plans import stage_jobs
from adfunnel.plans.funnel import hourly_funnel
from adfunnel.schemas import DIMS

STAGES = [
    (stage_jobs.estimated_bids, sql.ESTIMATED_BIDS_SQL),
    (stage_jobs.delivery_totals, sql.DELIVERY_TOTALS_SQL),
    (stage_jobs.expected_conversions, sql.EXPECTED_CONVERSIONS_SQL),
    (stage_jobs.net_revenue_totals, sql.NET_REVENUE_TOTALS_SQL),
    (stage_jobs.install_counts, sql.INSTALL_COUNTS_SQL),
    (stage_jobs.target_events_d7, sql.TARGET_EVENTS_D7_SQL),
    (stage_jobs.first_target_events_d7, sql.FIRST_TARGET_EVENTS_D7_SQL),
    (stage_jobs.windowed_revenue_d7, sql.WINDOWED_REVENUE_D7_SQL),
    (stage_jobs.capped_auction_revenue, sql.CAPPED_AUCTION_REVENUE_SQL),
    (stage_jobs.downfunnel_totals, sql.DOWNFUNNEL_TOTALS_SQL),
]


@pytest.mark.parametrize("job,query", STAGES, ids=[j.__name__ for j, _ in STAGES])
def test_stage_matches_sql(spark, odd_dir, job, query):
    cols, rows = duck(odd_dir, query)
    assert_same_rows(job(spark, odd_dir), cols, rows)


def test_per_auction_matches_sql(spark, odd_dir):
    cols, rows = duck(odd_dir, sql.PER_AUCTION_SQL)
    assert_same_rows(stage_jobs.per_auction_outcomes(spark, odd_dir), cols, rows)


def test_resolved_events_match_sql(spark, odd_dir):
    cols, rows = duck(odd_dir, "SELECT event_id, dt, auction_id, impression_ms, target_event_id, "
                               "lag_ms, " + sql.DIM_LIST + " FROM (" + sql.RESOLVED_EVENTS_SQL + ")")
    assert_same_rows(stage_jobs.resolve_event_paths(spark, odd_dir), cols, rows)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_hourly_funnel_matches_sql(spark, small_dir, odd_dir, which):
    d = small_dir if which == "sf0.001" else odd_dir
    cols, rows = duck(d, sql.HOURLY_FUNNEL_SQL)
    assert_same_rows(hourly_funnel(spark, d), cols, rows)


def test_hour_range_is_union_of_single_hours(spark, small_dir):
    hours = ["2023-08-20T10:00:00Z", "2023-08-20T11:00:00Z", "2023-08-20T12:00:00Z"]
    whole = hourly_funnel(spark, small_dir, hours[0], "2023-08-20T13:00:00Z")
    parts = None
    for h, nxt in zip(hours, hours[1:] + ["2023-08-20T13:00:00Z"]):
        part = hourly_funnel(spark, small_dir, h, nxt)
        parts = part if parts is None else parts.unionByName(part)
    assert whole.count() > 0
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_dims_order(spark, small_dir):
    assert hourly_funnel(spark, small_dir).columns[:18] == DIMS
