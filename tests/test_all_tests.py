"""The readout of all tests against the readout of each one in DuckDB."""

from __future__ import annotations

from conftest import assert_same_rows, duck

from adfunnel.plans.all_tests import all_tests_readout
from adfunnel.plans.analysis_sql import one_test_readout_sql

TEST_IDS_SQL = " UNION ".join(
    f"SELECT DISTINCT a.id FROM {log}, UNNEST({column}) AS t(a) WHERE a.id IS NOT NULL" for log, column in [
        ("bid_log", "bid_request__ab_test_assignments"), ("impression_log", "bid__bid_request__ab_test_assignments")])


def test_every_test_equals_its_own_readout(spark, odd_dir):
    ids = sorted(r[0] for r in duck(odd_dir, TEST_IDS_SQL)[1])
    assert len(ids) > 1 and 1101 in ids
    found = all_tests_readout(spark, odd_dir)
    rows = []
    for test_id in ids:
        cols, own = duck(odd_dir, one_test_readout_sql(test_id))
        rows += own
    assert_same_rows(found, cols, rows)
