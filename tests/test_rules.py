"""Hand-computed cases for the column rules and the event stage, on rows
built by the tests (all values are made up for the test)."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.config import DEFAULT_EXPERIMENT as EXP
from adfunnel.functions import columns as C
from adfunnel.operators import aggregates as agg
from adfunnel.operators import stages
from adfunnel.schemas import APP_EVENT_LOG, EVENT_PATHS


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def test_hour_label_is_zone_free(spark):
    df = _one_col(spark, [1704150000123, 1710036000000, None, 1693008000000], T.LongType())
    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(C.hour_label("v")).collect()]
        assert got == ["2024-01-01T23:00:00Z", "2024-03-10T02:00:00Z", None, "2023-08-26T00:00:00Z"]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_country_and_format_groups(spark):
    df = _one_col(spark, ["ZA", "JP", "CN", "us", None, "", "TR"], T.StringType())
    assert [r[0] for r in df.select(C.country_group("v")).collect()] == [
        "asia pacific", "JP", "others", "others", "others", "others", "asia pacific"]
    df = _one_col(spark, ["video", "728x90", "300x250", None, "VIDEO", "native", "320x50"], T.StringType())
    assert [r[0] for r in df.select(C.ad_format_group("v")).collect()] == [
        "VAST", "banner", "mrec", "html-interstitial", "html-interstitial", "native", "banner"]


def test_spend_arm(spark):
    df = _one_col(spark, [[2519, 2457], [2519], [], None, [7]], T.ArrayType(T.LongType()))
    assert [r[0] for r in df.select(C.spend_arm("v", EXP)).collect()] == [
        "control", "experiment", "none", "none", "none"]
    installs = df.select(C.spend_arm("v", EXP, EXP.install_treatment_label)).collect()
    assert installs[1][0] == "win-and-imp-02-98-rescaled"


def test_net_revenue_rules(spark):
    slot = "array<struct<payout:struct<payout_type:string,publisher_flat_cpm_micros:bigint," \
           "publisher_revenue_share:double>>>"
    schema = f"exchange string, slots {slot}, spend bigint, mediation bigint"
    rows = [
        ("OWNED", [{"payout": {"payout_type": "FLAT_CPM", "publisher_flat_cpm_micros": 2500999,
                               "publisher_revenue_share": None}}], 5000, None),
        ("OWNED", [{"payout": {"payout_type": "REVENUE_SHARE", "publisher_flat_cpm_micros": None,
                               "publisher_revenue_share": 0.75}}], 5000, None),
        ("OWNED", [{"payout": {"payout_type": "HEADER_BIDDING", "publisher_flat_cpm_micros": None,
                               "publisher_revenue_share": None}}], 5000, 5200),
        ("OTHER", [{"payout": {"payout_type": "FLAT_CPM", "publisher_flat_cpm_micros": 1,
                               "publisher_revenue_share": None}}], 5000, None),
        ("OWNED", [], 5000, None),
        ("OWNED", None, 5000, None),
        ("OWNED", [{"payout": None}], 5000, None),
        # Only the first slot counts, even when a later one would match.
        ("OWNED", [{"payout": {"payout_type": "OTHER", "publisher_flat_cpm_micros": 0,
                               "publisher_revenue_share": 0.0}},
                   {"payout": {"payout_type": "FLAT_CPM", "publisher_flat_cpm_micros": 0,
                               "publisher_revenue_share": 0.0}}], 5000, None),
        ("OWNED", [{"payout": {"payout_type": "HEADER_BIDDING", "publisher_flat_cpm_micros": None,
                               "publisher_revenue_share": None}}], 5000, None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(C.net_revenue("exchange", "slots", "spend", "mediation", "OWNED"))
           .collect()]
    assert got == [2500.0, 1250.0, -200.0, 0.0, 0.0, 0.0, 0.0, 0.0, None]


def test_cap_keeps_null_and_has_no_floor(spark):
    df = _one_col(spark, [600_000_000, None, -600_000_000, 300_000_000], T.LongType())
    got = df.select(C.capped_micros("v", 500_000_000), C.squared_capped_units("v", 500_000_000)).collect()
    assert [tuple(r) for r in got] == [(500_000_000, 250000.0), (None, None),
                                       (-600_000_000, 360000.0), (300_000_000, 90000.0)]


def _event_rows(spark, rows):
    """App events with only the fields the tests set; everything else NULL."""
    names = APP_EVENT_LOG.fieldNames()
    data = []
    for r in rows:
        base = {n: None for n in names}
        base.update({"is_uncredited": False, "for_reporting": True, "first_occurrence": True,
                     "custom_event_id": 7001, "dt": "2024-01-01T00:00:00Z"})
        base.update(r)
        data.append(tuple(base[n] for n in names))
    return spark.createDataFrame(data, APP_EVENT_LOG)


ARM = [{"id": 1101, "group": {"id": 2457, "name": "control"}}]
T0 = 1704067200000


def _path(p, auction, at, **extra):
    out = {p + "auction_id": auction, p + "at": at, p + "bid__campaign_target_event_id": 7001,
           p + "bid__bid_request__ab_test_assignments": ARM, p + "bid__campaign_id": 5}
    out.update({p + k: v for k, v in extra.items()})
    return out


def _downfunnel(spark, rows):
    ev = _event_rows(spark, rows)
    pa = agg.per_auction_outcomes(stages.event_measures(stages.resolved_events(ev, EXP), EXP))
    return agg.downfunnel_totals(pa, EXP)


def test_window_edges(spark):
    p = EVENT_PATHS[0]
    rows = [dict(_path(p, "a", T0), at=T0 + lag, event_id=i)
            for i, lag in enumerate([604_799_999, 604_800_000, -1])]
    out = _downfunnel(spark, rows).collect()
    assert len(out) == 1 and out[0]["target_events_d7"] == 2


def test_cap_within_one_hour_and_across_hours(spark):
    p = EVENT_PATHS[0]
    one_hour = [dict(_path(p, "a", T0), at=T0 + 1, customer_revenue_micros=300_000_000, event_id=i)
                for i in range(2)]
    r = _downfunnel(spark, one_hour).first()
    assert (r["customer_revenue_micros_d7"], r["capped_customer_revenue_micros_d7"],
            r["squared_capped_customer_revenue_d7"]) == (600_000_000, 500_000_000, 250000.0)
    two_hours = [dict(one_hour[0]), dict(one_hour[1], dt="2024-01-01T01:00:00Z")]
    rows = _downfunnel(spark, two_hours).collect()
    assert sum(x["capped_customer_revenue_micros_d7"] for x in rows) == 600_000_000
    assert sum(x["squared_capped_customer_revenue_d7"] for x in rows) == 180000.0


def test_null_revenue_stays_null(spark):
    p = EVENT_PATHS[0]
    r = _downfunnel(spark, [dict(_path(p, "a", T0), at=T0 + 1, event_id=1)]).first()
    assert r["customer_revenue_micros_d7"] is None
    assert r["capped_customer_revenue_micros_d7"] is None
    assert r["squared_capped_customer_revenue_d7"] is None


def test_paths_and_credit(spark):
    p1, p2, p3 = EVENT_PATHS
    rows = [
        # Third path only: no assignment array is consulted there, so no row.
        dict(_path(p3, "x", T0), at=T0 + 1, event_id=1),
        # Empty first array wins over a filled second one: no row.
        dict(_path(p1, "y", T0), **{p1 + "bid__bid_request__ab_test_assignments": []},
             **{k: v for k, v in _path(p2, "y2", T0).items()}, at=T0 + 1, event_id=2),
        # NULL credit flag drops the row.
        dict(_path(p1, "z", T0), at=T0 + 1, is_uncredited=None, event_id=3),
        # Mixed paths: exchange from the third path, the rest from the first.
        dict(_path(p1, "m", T0), **{p3 + "bid__bid_request__exchange": "EXCH_C"}, at=T0 + 1,
             event_id=4),
    ]
    ev = stages.resolved_events(_event_rows(spark, rows), EXP).collect()
    assert [r["event_id"] for r in ev] == [4]
    assert ev[0]["exchange"] == "EXCH_C" and ev[0]["auction_id"] == "m"


def test_bid_estimate_skips_null_rates(spark):
    from adfunnel.schemas import BID_LOG

    names = BID_LOG.fieldNames()
    data = []
    for rate in [0.5, 0.25, None]:
        base = {n: None for n in names}
        base.update({"bid_id": 1, "at": T0, "dt": "2024-01-01T00:00:00Z", "sample_rate": rate,
                     "bid_request__ab_test_assignments": ARM})
        data.append(tuple(base[n] for n in names))
    bids = spark.createDataFrame(data, BID_LOG)
    out = agg.estimated_bids(stages.bid_rows(bids, EXP)).collect()
    assert len(out) == 1 and out[0]["bids"] == 6.0 and out[0]["impression_at"] is None
    assert out[0]["is_viewthrough"] == "N/A"


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_plan_has_no_python_udf_or_cartesian(spark, small_dir):
    from adfunnel.plans.funnel import hourly_funnel
    from adfunnel.plans.report import daily_report

    for df in [hourly_funnel(spark, small_dir), daily_report(spark, small_dir)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hour_range_is_pushed_to_the_scan(spark, small_dir):
    from adfunnel.sources.tables import read_log

    df = read_log(spark, small_dir, "impression_log", "2023-08-20T00:00:00Z", "2023-08-21T00:00:00Z")
    plan = _plan(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(dt" in plan
    assert df.where(F.col("dt") < "2023-08-20").count() == 0


def test_hour_number_round_trip(spark):
    """Grouping on hour numbers and labelling afterwards gives the same label
    as labelling each row, at hour and day boundaries and before 1970."""
    values = [0, 3_599_999, 3_600_000, 86_399_999, 86_400_000, -1, -3_600_000,
              1704150000123, 1710036000000, None]
    df = _one_col(spark, values, T.LongType())
    got = df.select(C.hour_label("v").alias("a"), C.label_of_hour(C.hour_number("v")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)
    assert got[5]["a"] == "1969-12-31T23:00:00Z" and got[2]["a"] == "1970-01-01T01:00:00Z"
