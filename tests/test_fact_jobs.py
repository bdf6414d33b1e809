"""The stored hourly fact: write, rerun and resumable backfill."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

from conftest import assert_same_rows
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT
from adfunnel.operators import stages
from adfunnel.plans import fact_jobs, funnel
from adfunnel.plans.funnel import hourly_funnel
from adfunnel.schemas import TABLE_SCHEMAS
from adfunnel.sources.fact_store import HourlyFactTable
from adfunnel.sources.tables import read_table

START, END = "2023-08-20T00:00:00Z", "2023-08-20T06:00:00Z"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _copy_tables(spark, src, dst, drop_hour=None):
    """Copy the tables, optionally without the log rows of one arrival hour
    (a corrected input made up for the test)."""
    for name in TABLE_SCHEMAS:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if drop_hour is not None and name.endswith("_log"):
            df = df.where(F.col("dt") != F.lit(drop_hour))
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_write_then_rerun_clears_emptied_hour(spark, small_dir):
    work = tempfile.mkdtemp(prefix="adfunnel-test-")
    fact_path = os.path.join(work, "fact")
    written = fact_jobs.write_hourly_funnel(spark, small_dir, fact_path, START, END)
    assert written, "the range has input"
    table = HourlyFactTable(spark, fact_path)
    assert _same(table.read(), hourly_funnel(spark, small_dir, START, END))
    # Rerunning is idempotent.
    before = _rows(table.read())
    fact_jobs.rerun_fact_hours(spark, small_dir, fact_path, written)
    assert before == _rows(table.read())
    # An hour whose corrected input is empty is cleared; the others stay.
    corrected = os.path.join(work, "corrected")
    gone = written[0]
    _copy_tables(spark, small_dir, corrected, drop_hour=gone)
    others_before = table.read().where(F.col("dt") != gone)
    others_rows = _rows(others_before)
    out = fact_jobs.rerun_fact_hours(spark, corrected, fact_path, [gone])
    assert out.count() == 0
    assert gone not in table.partitions()
    assert _rows(table.read()) == others_rows


def test_rerun_writes_only_the_fact(spark, small_dir, tmp_path, monkeypatch):
    """A rerun stores its rows once, without a second copy of them elsewhere, and
    moves them by hour before they get names."""
    fact_path = str(tmp_path / "fact")
    written = fact_jobs.write_hourly_funnel(spark, small_dir, fact_path, START, END)
    files = HourlyFactTable(spark, fact_path).files()
    copies = []
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: copies.append(df) or df)
    fact_jobs.rerun_fact_hours(spark, small_dir, fact_path, written)
    now = HourlyFactTable(spark, fact_path).files()
    assert not copies
    assert now.keys() == files.keys() and all(now[dt] != files[dt] for dt in written)
    plan = hourly_funnel(spark, small_dir, START, END, to_store=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftOuter") < plan.index("RebalancePartitions")


def test_labels_given_by_rules_are_moved_as_numbers(spark, small_dir, monkeypatch):
    """Two arms may have one label. Missing values are made up for the test."""
    exp = replace(DEFAULT_EXPERIMENT, no_arm_label="control")
    logs = funnel.read_logs(spark, small_dir)
    some = F.col("bid_id") % 4 > 0
    logs["bid_log"] = logs["bid_log"].withColumns({c: F.when(some, F.col(c)) for c in (
        "bid_request__non_personalized", "bid_request__device__geo__country", "creative__ad_format", stages.SPEND_GROUP_LONG)})
    names = [read_table(spark, small_dir, name) for name in ("advertisers", "apps", "campaigns")]
    moved = []
    monkeypatch.setattr(funnel, "by_partition", lambda rows: moved.append(dict(rows.dtypes)) or rows)
    stored = funnel.hourly_funnel_from_logs(logs, *names, exp, to_store=True)
    want = funnel.hourly_funnel_from_logs(logs, *names, exp)
    assert {moved[0][c] for c in stages.fixed_labels(exp)} == {"int"}
    assert stored.dtypes == want.dtypes
    assert_same_rows(stored, want.columns, want.collect())


def test_backfill_resumes_without_duplicates(spark, small_dir):
    work = tempfile.mkdtemp(prefix="adfunnel-test-")
    one_shot = os.path.join(work, "one_shot")
    resumed = os.path.join(work, "resumed")
    end = "2023-08-21T00:00:00Z"
    fact_jobs.backfill_hourly_funnel(spark, small_dir, one_shot, START, end, hours_per_batch=24)
    # A first run stops after part of the range ...
    first = fact_jobs.backfill_hourly_funnel(spark, small_dir, resumed, START, "2023-08-20T09:00:00Z",
                                             hours_per_batch=4)
    # ... and a batch was written but not yet recorded when it stopped.
    fact_jobs.write_hourly_funnel(spark, small_dir, resumed, "2023-08-20T09:00:00Z",
                                  "2023-08-20T12:00:00Z")
    second = fact_jobs.backfill_hourly_funnel(spark, small_dir, resumed, START, end,
                                              hours_per_batch=4)
    assert not set(first) & set(second)
    a = HourlyFactTable(spark, one_shot).read()
    b = HourlyFactTable(spark, resumed).read()
    assert a.count() > 0
    assert _same(a, b)
    assert _same(a, hourly_funnel(spark, small_dir, START, end))


def test_hour_labels():
    assert fact_jobs.hour_labels("2023-08-20T22:00:00Z", "2023-08-21T01:00:00Z") == [
        "2023-08-20T22:00:00Z", "2023-08-20T23:00:00Z", "2023-08-21T00:00:00Z"]
    assert fact_jobs.hour_labels("2023-08-20T22:00:00Z", "2023-08-20T22:00:00Z") == []


def test_rows_between_hours_are_stored(spark, small_dir, tmp_path):
    """Arrival times that are not on the hour, or no time at all, are kept by
    every way of storing the fact. The altered times are made up for the test."""
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(small_dir):
        if name != "impression_log.parquet":
            os.symlink(os.path.join(small_dir, name), tables / name)
    odd = F.when(F.col("impression_id") % 3 == 0, F.regexp_replace("dt", ":00:00Z", ":30:00Z")).when(
        F.col("impression_id") % 50 == 1, "unknown").otherwise(F.col("dt"))
    spark.read.parquet(f"{small_dir}/impression_log.parquet").withColumn("dt", odd).write.parquet(
        str(tables / "impression_log.parquet"))
    expected = {r["dt"]: r["n"] for r in hourly_funnel(spark, str(tables)).groupBy("dt").agg(
        F.sum("impressions").alias("n")).collect()}
    assert any(":30:" in dt for dt in expected) and "unknown" in expected
    for job in (fact_jobs.hourly_funnel_stored, fact_jobs.hourly_funnel_backfill, fact_jobs.rerun_all_fact_hours):
        stored = job(spark, str(tables)).groupBy("dt").agg(F.sum("impressions").alias("n"))
        assert {r["dt"]: r["n"] for r in stored.collect()} == expected


def test_daily_tables_in_folders_by_day(spark, small_dir, tmp_path):
    flat = read_table(spark, small_dir, "crm_campaigns")
    flat.write.partitionBy("dt").parquet(str(tmp_path / "crm_campaigns.parquet"))
    assert _rows(read_table(spark, str(tmp_path), "crm_campaigns")) == _rows(flat)


def test_a_large_hour_has_several_writers(spark, small_dir, tmp_path):
    rows = hourly_funnel(spark, small_dir)
    busy = rows.groupBy("dt").count().orderBy(F.desc("count")).first()["dt"]
    many = rows.where(F.col("dt") == busy).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(20_000)))) \
        .withColumn("campaign_name", F.sha2(F.concat("n", "campaign_id"), 256))
    many.repartition(8).write.parquet(str(tmp_path / "many"))
    many = spark.read.parquet(str(tmp_path / "many"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100KB")
    try:
        table = HourlyFactTable(spark, str(tmp_path / "fact"))
        table.replace(many, [busy])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(table.files()[busy]) > 1 and table.read().count() == many.count()
