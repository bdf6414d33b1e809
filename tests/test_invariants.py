"""Laws the hourly fact keeps, whatever the session settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from adfunnel.plans import audits, stage_jobs
from adfunnel.plans.funnel import hourly_funnel
from adfunnel.schemas import MEASURES


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_independent_of_time_zone_and_partitions(spark, small_dir):
    base = _rows(hourly_funnel(spark, small_dir))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _rows(hourly_funnel(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert len(base) == len(other)
    for a, b in zip(base, other):
        for x, y in zip(a, b):
            if isinstance(x, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(x))
            else:
                assert x == y


def test_lookups_preserve_totals(spark, small_dir):
    """Dimension ids are unique, so adding names changes no total."""
    fact = hourly_funnel(spark, small_dir)
    stage_totals = {
        "bids": stage_jobs.estimated_bids(spark, small_dir).agg(F.sum("bids")).first()[0],
        "impressions": stage_jobs.delivery_totals(spark, small_dir).agg(F.sum("impressions")).first()[0],
        "installs": stage_jobs.install_counts(spark, small_dir).agg(F.sum("installs")).first()[0],
        "target_events_d7": stage_jobs.target_events_d7(spark, small_dir)
        .agg(F.sum("target_events_d7")).first()[0],
    }
    fact_totals = fact.agg(*[F.sum(m).alias(m) for m in MEASURES]).first()
    for m, v in stage_totals.items():
        assert abs(fact_totals[m] - v) <= 1e-6 * max(1.0, abs(v)), m


def test_fact_keeps_its_laws(spark, odd_dir):
    got = {r["check_name"]: r["violations"] for r in audits.funnel_invariant_violations(spark, odd_dir).collect()}
    assert set(got) == {"capped_above_uncapped", "first_above_target", "negative_count",
                        "spend_without_impressions"}
    assert got["first_above_target"] == 0 and got["negative_count"] == 0
    assert got["capped_above_uncapped"] == 0


def test_repeated_dimension_ids_scale_measures(spark, small_dir):
    """Copies of the tables where one advertiser id is listed twice with the
    same name and one campaign id twice with different names (made up for
    the test): the funnel must equal the check SQL, which joins before
    summing."""
    import os
    import tempfile

    from conftest import assert_same_rows, duck

    from adfunnel.plans.funnel_sql import HOURLY_FUNNEL_SQL
    from adfunnel.schemas import TABLE_SCHEMAS

    work = tempfile.mkdtemp(prefix="adfunnel-dims-test-")
    for name in TABLE_SCHEMAS:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "advertisers":
            first = df.orderBy("id").limit(1)
            df = df.unionByName(first)
        if name == "campaigns":
            first = df.orderBy("id").limit(1).withColumn("display_name", F.lit("second name"))
            df = df.unionByName(first)
        df.coalesce(1).write.parquet(os.path.join(work, f"{name}.parquet"))
    cols, rows = duck(work, HOURLY_FUNNEL_SQL)
    assert_same_rows(hourly_funnel(spark, work), cols, rows)


def test_campaign_state_merge_is_order_free(spark, odd_dir):
    """Merging snapshot hours newest first, in uneven batches and twice gives
    the table built from all snapshots at once."""
    import os
    import tempfile

    from adfunnel.plans import campaign_state as cs
    from adfunnel.sources.tables import read_table

    snaps = read_table(spark, odd_dir, "campaign_snapshots")
    at_once = cs.reduce_state(cs.snapshot_rows(snaps))
    path = os.path.join(tempfile.mkdtemp(prefix="adfunnel-state-test-"), "state")
    cuts = ["2023-08-30", "2023-08-20", "2023-08-14"]
    parts = [snaps.where(F.col("dt") >= cuts[0]),
             snaps.where((F.col("dt") >= cuts[1]) & (F.col("dt") < cuts[0])),
             snaps.where(F.col("dt") < cuts[1])]
    for part in parts + parts[:1]:
        cs.merge_snapshots(spark, path, part)
    merged = cs.read_state(spark, path)
    assert merged.exceptAll(at_once).count() == 0 and at_once.exceptAll(merged).count() == 0
    assert cs.latest_version(spark, path) == 3


def test_lookups_fall_back_to_shuffle_joins_above_the_bound(spark, small_dir):
    """Over the size bound no broadcast is forced (and with automatic
    broadcasting off none happens); the result stays the same."""
    import contextlib
    import io

    from adfunnel.operators import aggregates as agg
    from adfunnel.operators.joins import Lookup, lookup_all
    from adfunnel.plans.funnel import funnel_stage_rows, read_logs
    from adfunnel.sources.tables import read_table

    from adfunnel.config import DEFAULT_EXPERIMENT

    logs = read_logs(spark, small_dir)
    summed = agg.sum_by(funnel_stage_rows(logs, DEFAULT_EXPERIMENT), agg.STAGE_KEYS, MEASURES)
    lookups = [Lookup(read_table(spark, small_dir, "campaigns"), "campaign_id", "id",
                      {"display_name": "campaign_name"})]
    small = lookup_all(summed, lookups, weighted=MEASURES)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = lookup_all(summed, lookups, weighted=MEASURES, max_rows=1)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            big.explain()
        assert "BroadcastHashJoin" not in out.getvalue()
        assert _rows(big) == _rows(small)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
