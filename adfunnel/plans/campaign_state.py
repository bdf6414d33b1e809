"""Current state of each campaign, merged from hourly snapshots.

The state of a campaign is the snapshot of its latest hour. When copies of
that hour disagree, each column independently takes a non-NULL value over
NULL and then the smallest value (binary order). That rule is associative,
commutative and idempotent, so merging hours in any order, in any batch
size, or twice, gives the same table; older hours simply lose.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.sources.fact_store import new_run_dir
from adfunnel.sources.tables import read_table

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("as_of", T.StringType()),
    T.StructField("revenue_type", T.StringType()),
    T.StructField("current_optimization_state", T.StringType()),
])


# Finished merges: the version each one made, and the folder that holds it.
VERSIONS_SCHEMA = "version long, folder string"


def reduce_state(rows: DataFrame) -> DataFrame:
    """Rows (id, as_of, revenue_type, current_optimization_state) reduced to
    one per id by the merge rule."""
    per_hour = rows.groupBy("id", "as_of").agg(
        F.min("revenue_type").alias("revenue_type"),
        F.min("current_optimization_state").alias("current_optimization_state"))
    latest = per_hour.groupBy("id").agg(
        F.max(F.struct("as_of", "revenue_type", "current_optimization_state")).alias("s"))
    return latest.select("id", "s.as_of", "s.revenue_type", "s.current_optimization_state")


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("id", F.col("dt").alias("as_of"), "revenue_type",
                            "current_optimization_state")


def _newest(spark: SparkSession, state_path: str) -> tuple[int, str] | None:
    """Version and folder of the last finished merge."""
    try:
        versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{state_path}/versions")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return versions.agg(F.max(F.struct("version", "folder"))).first()[0]


def latest_version(spark: SparkSession, state_path: str) -> int | None:
    """Number of the newest stored version."""
    newest = _newest(spark, state_path)
    return None if newest is None else newest[0]


def read_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The newest version of the stored current-state table."""
    newest = _newest(spark, state_path)
    if newest is None:
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/{newest[1]}")


def merge_snapshots(spark: SparkSession, state_path: str, snapshots: DataFrame) -> int:
    """Upsert new snapshot rows into the stored current-state table by id.

    Each attempt writes the merged table to a folder of its own, and only a
    complete one is entered in the list of versions. A merge that dies half-way
    leaves the last complete version in force, and can simply be run again.
    Returns the new version number.
    """
    newest = _newest(spark, state_path)
    rows = snapshot_rows(snapshots)
    if newest is not None:
        rows = rows.unionByName(read_state(spark, state_path))
    new = 0 if newest is None else newest[0] + 1
    folder = f"state-{uuid.uuid4().hex}"
    reduce_state(rows).write.parquet(f"{state_path}/{folder}")
    entry = spark.createDataFrame([(new, folder)], VERSIONS_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{state_path}/versions")
    return new


def current_campaign_state(spark: SparkSession, tables_dir: str,
                           batch_days: int = 7) -> DataFrame:
    """Current campaign state built by merging the snapshot table in batches
    of ``batch_days`` days of hours, oldest first."""
    snaps = read_table(spark, tables_dir, "campaign_snapshots")
    state_path = new_run_dir(spark, "campaign_state")
    days = sorted(r[0] for r in snaps.select(F.substring("dt", 1, 10)).distinct().collect())
    for i in range(0, len(days), batch_days):
        lo = days[i]
        hi = days[i + batch_days] if i + batch_days < len(days) else None
        part = snaps.where(F.col("dt") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("dt") < F.lit(hi))
        merge_snapshots(spark, state_path, part)
    state = read_state(spark, state_path)
    return state if state is not None else spark.createDataFrame([], STATE_SCHEMA)


def state_changes(snapshots: DataFrame) -> DataFrame:
    """Each campaign's state as intervals of hours: one row per change, with
    the hour it took effect and the hour the next change took effect (NULL
    for the current state). Copies of one hour are merged by the same rule
    as the current-state table. The window is per campaign over its snapshot
    hours, a number bounded by the calendar."""
    per_hour = snapshots.groupBy("id", "dt").agg(
        F.min("revenue_type").alias("revenue_type"),
        F.min("current_optimization_state").alias("current_optimization_state"))
    by_hour = Window.partitionBy("id").orderBy("dt")
    same = (F.lag("revenue_type").over(by_hour).eqNullSafe(F.col("revenue_type"))
            & F.lag("current_optimization_state").over(by_hour)
            .eqNullSafe(F.col("current_optimization_state")))
    first = F.lag("dt").over(by_hour).isNull()
    changes = per_hour.withColumn("_change", first | ~same).where(F.col("_change")).drop("_change")
    return changes.select(
        "id", F.col("dt").alias("valid_from"),
        F.lead("dt").over(by_hour).alias("valid_to"),
        "revenue_type", "current_optimization_state")


def campaign_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a campaign's revenue type or optimisation state."""
    return state_changes(read_table(spark, tables_dir, "campaign_snapshots"))


def state_in_force_by_hour(changes: DataFrame, last_hour: str) -> DataFrame:
    """(id, hour) -> the state in force in that hour, for every hour from a
    campaign's first snapshot through ``last_hour``. Size: campaigns x hours,
    independent of traffic, so facts can take it with an equi-join."""
    from adfunnel.functions.columns import MS_PER_HOUR, hour_label
    from adfunnel.plans.audits import dt_epoch_hour

    end = F.coalesce(dt_epoch_hour(F.col("valid_to")), dt_epoch_hour(F.lit(last_hour)) + 1)
    hours = F.sequence(dt_epoch_hour(F.col("valid_from")), end - 1)
    return changes.where(dt_epoch_hour(F.col("valid_from")) < end).select(
        "id", F.explode(hours).alias("_h"), "revenue_type", "current_optimization_state") \
        .select("id", hour_label(F.col("_h") * F.lit(MS_PER_HOUR)).alias("hour"),
                "revenue_type", "current_optimization_state")


def fact_with_state_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly fact row with the campaign state in force at its arrival
    hour: the latest snapshot at or before that hour, not only one of the same
    hour. Rows of campaigns without an earlier snapshot get NULLs."""
    from adfunnel.plans.funnel import hourly_funnel

    fact = hourly_funnel(spark, tables_dir)
    # One number: the last arrival hour, fetched once and used as a literal.
    last = fact.agg(F.max("dt")).first()[0]
    if last is None:
        return fact.select("*", F.lit(None).cast("string").alias("revenue_type"),
                           F.lit(None).cast("string").alias("current_optimization_state"))
    grid = state_in_force_by_hour(
        state_changes(read_table(spark, tables_dir, "campaign_snapshots")), last) \
        .withColumnRenamed("id", "_s_id").withColumnRenamed("hour", "_s_hour")
    out = fact.join(grid, (fact["campaign_id"] == grid["_s_id"]) & (fact["dt"] == grid["_s_hour"]),
                    "left")
    return out.drop("_s_id", "_s_hour")
