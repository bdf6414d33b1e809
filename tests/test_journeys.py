"""Served auctions, the scorecard and stored layouts against check SQL and laws."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from adfunnel.plans import journeys, stored_tables
from adfunnel.plans import journeys_sql as sql
from adfunnel.plans.funnel import hourly_funnel
from adfunnel.plans.report_sql import FACT_WITH_CAMPAIGN_STATE_SQL

CASES = [
    (journeys.auction_journeys, sql.AUCTION_JOURNEYS_SQL),
    (stored_tables.partition_tables_by_dt, sql.PARTITION_TABLES_SQL),
    (stored_tables.fact_with_stored_state, FACT_WITH_CAMPAIGN_STATE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_equals_sql(spark, odd_dir, job, query):
    cols, rows = duck(odd_dir, query)
    assert_same_rows(job(spark, odd_dir), cols, rows)


def test_scorecard(spark, small_dir):
    found = journeys.experiment_scorecard(spark, small_dir)
    cols, rows = duck(small_dir, sql.SCORECARD_WITHOUT_P_SQL)
    assert len(rows) == 8
    assert_same_rows(found.drop("p_value"), cols, rows)
    for r in found.where("z IS NOT NULL").collect():
        assert math.isclose(r["p_value"], math.erfc(abs(r["z"]) / math.sqrt(2)), rel_tol=1e-9)


def test_scorecard_without_auctions(spark, small_dir):
    none = journeys.auction_journeys(spark, small_dir).where("false")
    found = journeys.scorecard_from(none).collect()
    assert len(found) == 8 and all(v is None for r in found for v in list(r)[1:])


def test_join_of_buckets_needs_no_shuffle(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = stored_tables.fact_with_stored_state(spark, small_dir, 4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_stored_tables_are_read_in_part(spark, small_dir, tmp_path):
    store, start, end = str(tmp_path), "2023-08-20T10:00:00Z", "2023-08-20T12:00:00Z"
    stored_tables.partition_tables(spark, small_dir, store, "2023-08-20", "2023-08-21")
    table = stored_tables.partitioned(spark, store, "impression_log")
    files = table.files()
    opened = table.read(start, end).inputFiles()
    assert 0 < len(opened) < sum(map(len, files.values()))
    # Storing two hours again leaves the others as they are.
    stored_tables.partition_tables(spark, small_dir, store, start, end)
    assert {dt for dt, names in table.files().items() if names != files[dt]} == {dt for dt in files if start <= dt < end}
    # The result is a folder of tables for every other job.
    for name in ("advertisers", "apps", "campaigns"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{store}/{name}.parquet")
    want = hourly_funnel(spark, small_dir, start, end)
    assert_same_rows(hourly_funnel(spark, store, start, end), want.columns, want.collect())
    assert want.agg(F.sum("impressions")).first()[0] > 0
