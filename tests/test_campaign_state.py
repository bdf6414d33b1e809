"""The stored campaign state after a merge that was cut off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adfunnel.plans.campaign_state import latest_version, merge_snapshots, read_state

SCHEMA = "id long, dt string, revenue_type string, current_optimization_state string"


def test_merge_runs_again_after_a_failure(spark, tmp_path):
    path = str(tmp_path / "state")
    first = spark.createDataFrame([(1, "2023-08-20T10:00:00Z", "cpi", "a")], SCHEMA)
    second = spark.createDataFrame([(1, "2023-08-20T11:00:00Z", "cpi", "b")], SCHEMA)
    broken = second.withColumn("revenue_type", F.raise_error(F.lit("lost")).cast("string"))
    for version, rows in enumerate([first, second]):
        with pytest.raises(Exception, match="lost"):
            merge_snapshots(spark, path, broken)
        assert latest_version(spark, path) == (version - 1 if version else None)
        assert merge_snapshots(spark, path, rows) == version
    assert [tuple(r) for r in read_state(spark, path).collect()] == [(1, "2023-08-20T11:00:00Z", "cpi", "b")]
