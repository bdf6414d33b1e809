"""Raw tables in a layout that later jobs read in part.

Logs and snapshots arrive as flat files, in which every job looks for its hours.
Stored by arrival hour or day, a job opens only the folders it asks for. The
result is again a folder of tables, so every job of this library can read it.

Two tables that are often joined by the same keys can also be stored in buckets
of those keys. Then they are joined where they lie, without a shuffle.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.plans.funnel import hourly_funnel
from adfunnel.schemas import LOG_ID_COLUMNS, TABLE_SCHEMAS
from adfunnel.sources.fact_store import PartitionedTable, new_run_dir
from adfunnel.sources.tables import read_log, read_table, table_path

# Tables with a dt, and the id of their rows.
ID_COLUMNS = LOG_ID_COLUMNS | {"campaign_snapshots": "id", "crm_campaigns": "campaign_id_18_digit__c",
                               "crm_opportunities": "opportunity_id_18_digit__c"}


def partitioned(spark: SparkSession, store_dir: str, name: str) -> PartitionedTable:
    """Table ``name`` in ``store_dir``, one folder for each ``dt``."""
    types = {f.name: f.dataType.simpleString() for f in TABLE_SCHEMAS[name].fields}
    return PartitionedTable(spark, table_path(store_dir, name), types)


def partition_tables(spark: SparkSession, tables_dir: str, store_dir: str, start: str | None = None,
                     end: str | None = None) -> None:
    """Store the rows of all logs and snapshots with ``start <= dt < end`` (all when
    None). What was stored in that range is replaced, the rest is not touched."""
    for name in ID_COLUMNS:
        partitioned(spark, store_dir, name).replace_range(read_log(spark, tables_dir, name, start, end), start, end)


def partition_tables_by_dt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all logs and snapshots by ``dt``; one row per table and ``dt`` with the
    number of rows and of different ids, counted in what was stored."""
    store = new_run_dir(spark, "tables")
    partition_tables(spark, tables_dir, store)
    return reduce(DataFrame.unionByName, [
        partitioned(spark, store, name).read().groupBy(F.lit(name).alias("table_name"), "dt").agg(
            F.count(F.lit(1)).alias("row_count"), F.countDistinct(column).alias("distinct_ids"))
        for name, column in ID_COLUMNS.items()])


def store_in_buckets(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """``df`` stored at ``path`` in ``buckets`` by ``keys``, sorted within each. Two
    tables with the same number of buckets join by those keys without a shuffle."""
    name = f"adfunnel_buckets_{os.path.basename(path).replace('-', '_')}"
    # One file for each bucket.
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def fact_with_stored_state(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Each hourly fact row with its campaign's state of the same hour, from tables
    stored in buckets of campaign and hour. Pays off when several reports need it."""
    fact = store_in_buckets(hourly_funnel(spark, tables_dir), new_run_dir(spark, "fact"), ["campaign_id", "dt"], buckets)
    snapshots = read_table(spark, tables_dir, "campaign_snapshots").withColumnRenamed("id", "campaign_id")
    state = store_in_buckets(snapshots, new_run_dir(spark, "state"), ["campaign_id", "dt"], buckets)
    return fact.join(state, ["campaign_id", "dt"], "left").select(
        *fact.columns, "revenue_type", "current_optimization_state")
