"""Jobs that maintain the stored hourly fact.

- ``write_hourly_funnel``: compute the funnel for a range of arrival hours
  and replace exactly those hours in the stored table.
- ``backfill_hourly_funnel``: the same over a long range, in batches of
  hours; finished hours are recorded so that a restart resumes after the last
  finished batch. Because every batch *replaces* its hours, a batch that was
  cut off half-way is simply redone, never appended twice.
- ``rerun_fact_hours``: recompute a chosen set of hours after late or
  corrected input, clearing hours whose new result is empty.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.config import DEFAULT_EXPERIMENT, Experiment
from adfunnel.plans.funnel import LOG_NAMES, hourly_funnel
from adfunnel.sources.fact_store import HourlyFactTable, new_run_dir
from adfunnel.sources.tables import dt_range, read_log

HOUR_FORMAT = "%Y-%m-%dT%H:00:00Z"


def hour_labels(start: str, end: str) -> list[str]:
    """Hour labels h with start <= h < end, both given as hour labels."""
    t = datetime.strptime(start[:13], "%Y-%m-%dT%H").replace(tzinfo=timezone.utc)
    stop = datetime.strptime(end[:13], "%Y-%m-%dT%H").replace(tzinfo=timezone.utc)
    out = []
    while t < stop:
        label = t.strftime(HOUR_FORMAT)
        if start <= label < end:
            out.append(label)
        t += timedelta(hours=1)
    return out


def next_hour(label: str) -> str:
    t = datetime.strptime(label[:13], "%Y-%m-%dT%H").replace(tzinfo=timezone.utc)
    return (t + timedelta(hours=1)).strftime(HOUR_FORMAT)


def hour_ranges(hours: list[str]) -> list[tuple[str, str]]:
    """``hours`` as ranges [start, end) of neighbouring hours."""
    out: list[tuple[str, str]] = []
    for hour in sorted(set(hours)):
        if out and out[-1][1] == hour:
            out[-1] = (out[-1][0], next_hour(hour))
        else:
            out.append((hour, next_hour(hour)))
    return out


def log_hour_bounds(spark: SparkSession, tables_dir: str) -> tuple[str, str] | None:
    """[first, last + 1h) of the arrival hours present in the four logs.

    Reads only the ``dt`` column; values that do not begin with a date and an
    hour do not count."""
    dts = reduce(DataFrame.unionByName,
                 [read_log(spark, tables_dir, name).select("dt") for name in LOG_NAMES])
    hour = F.try_to_timestamp(F.substring("dt", 1, 13), F.lit("yyyy-MM-dd'T'HH"))
    lo, hi = dts.where(hour.isNotNull()).agg(F.min("dt"), F.max("dt")).first()
    if lo is None:
        return None
    return lo[:13] + ":00:00Z", next_hour(hi)


def write_hourly_funnel(spark: SparkSession, tables_dir: str, fact_path: str, start: str | None,
                        end: str | None, exp: Experiment = DEFAULT_EXPERIMENT) -> list[str]:
    """Compute the funnel for ``[start, end)``, open when None, and replace that
    range in the stored fact. Returns the values of ``dt`` that have rows."""
    table = HourlyFactTable(spark, fact_path)
    return table.replace_range(hourly_funnel(spark, tables_dir, start, end, exp, to_store=True), start, end, together=True)


_PROGRESS_SCHEMA = T.StructType([
    T.StructField("hour", T.StringType()),
    T.StructField("batch_start", T.StringType()),
])


def _finished_hours(spark: SparkSession, progress_path: str) -> set[str]:
    try:
        df = spark.read.schema(_PROGRESS_SCHEMA).parquet(progress_path)
        return {r[0] for r in df.select("hour").distinct().collect()}
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return set()  # nothing recorded yet: a first run
        raise


def backfill_hourly_funnel(spark: SparkSession, tables_dir: str, fact_path: str, start: str,
                           end: str, hours_per_batch: int = 168,
                           progress_path: str | None = None,
                           exp: Experiment = DEFAULT_EXPERIMENT) -> list[str]:
    """Run the funnel over ``[start, end)`` in batches of hours, resumable.

    Each batch scans only its own hours, replaces them in the stored fact and
    then records them as finished in ``progress_path``. Restarting with the
    same arguments skips finished hours. Returns the hours processed by this
    call.
    """
    progress_path = progress_path or fact_path.rstrip("/") + "_progress"
    done = _finished_hours(spark, progress_path)
    todo = [h for h in hour_labels(start, end) if h not in done]
    processed: list[str] = []
    for i in range(0, len(todo), hours_per_batch):
        batch = todo[i:i + hours_per_batch]
        for first, stop in hour_ranges(batch):
            write_hourly_funnel(spark, tables_dir, fact_path, first, stop, exp)
        spark.createDataFrame([(h, batch[0]) for h in batch], _PROGRESS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(progress_path)
        processed.extend(batch)
    return processed


def rerun_fact_hours(spark: SparkSession, tables_dir: str, fact_path: str, hours: list[str],
                     exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Recompute ``hours`` of the stored fact from the current logs.

    Rows of those hours are replaced; an hour whose new result is empty is
    cleared; other hours are not touched. Running it twice gives the same
    table. Returns the stored rows of ``hours``.
    """
    ranges = hour_ranges(hours)
    for start, end in ranges:
        write_hourly_funnel(spark, tables_dir, fact_path, start, end, exp)
    asked = reduce(Column.__or__, [dt_range(*r) for r in ranges], F.lit(False))
    return HourlyFactTable(spark, fact_path).read().where(asked)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables, writing into the session's shared work folder


def hourly_funnel_stored(spark: SparkSession, tables_dir: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Hourly funnel over everything in the logs, written as the stored fact
    (one partition per hour); returns the stored rows."""
    path = new_run_dir(spark, "hourly_fact")
    write_hourly_funnel(spark, tables_dir, path, None, None, exp)
    return HourlyFactTable(spark, path).read()


def hourly_funnel_backfill(spark: SparkSession, tables_dir: str,
                           exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Backfill of every arrival hour of the logs in weekly batches, then of
    what lies outside them because its ``dt`` is no hour."""
    path = new_run_dir(spark, "hourly_fact_backfill")
    start, end = log_hour_bounds(spark, tables_dir) or ("", "")
    if end:
        backfill_hourly_funnel(spark, tables_dir, path, start, end, exp=exp)
    for first, stop in ((None, start), (end, None)):
        outside = [read_log(spark, tables_dir, name, first, stop).select("dt") for name in LOG_NAMES]
        if not reduce(DataFrame.unionByName, outside).isEmpty():
            write_hourly_funnel(spark, tables_dir, path, first, stop, exp)
    return HourlyFactTable(spark, path).read()


def rerun_all_fact_hours(spark: SparkSession, tables_dir: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Store the fact, then recompute every hour of it from the current logs."""
    path = new_run_dir(spark, "hourly_fact_rerun")
    write_hourly_funnel(spark, tables_dir, path, None, None, exp)
    bounds = log_hour_bounds(spark, tables_dir)
    if bounds:
        rerun_fact_hours(spark, tables_dir, path, hour_labels(*bounds), exp)
    return HourlyFactTable(spark, path).read()
