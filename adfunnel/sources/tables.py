"""Readers for the raw logs, dimensions and snapshots.

Every reader declares its schema, so a missing or mistyped column fails at
plan time instead of silently producing NULLs. The time-range readers compare
``dt`` as text against literal bounds: on a ``dt``-partitioned layout Spark
turns that into partition pruning, on flat files into a pushed-down row-group
filter; either way the filter runs before row data is decoded.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``: a ``name.parquet`` file
    or directory (possibly ``dt``-partitioned)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    # A declared schema makes the reader NULL-fill absent columns; check that
    # each declared column physically exists with the declared type.
    _check_physical_schema(spark, tables_dir, name)
    return df.select(*schema.fieldNames())


_checked: set[tuple[str, str]] = set()


def _check_physical_schema(spark: SparkSession, tables_dir: str, name: str) -> None:
    key = (tables_dir, name)
    if key in _checked:
        return
    declared = TABLE_SCHEMAS[name]
    # Schema inference reads only parquet footers (and partition directory
    # names), never row data.
    found = spark.read.parquet(table_path(tables_dir, name)).schema
    found_types = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in found_types:
            raise ValueError(f"{name}: column {f.name} is missing")
        if f.name == "dt" and isinstance(found_types[f.name], (T.DateType, T.TimestampType)):
            continue  # folders named by day or hour: Spark infers a time, the declared schema reads text
        if found_types[f.name] != f.dataType:
            raise ValueError(
                f"{name}: column {f.name} has type {found_types[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    _checked.add(key)


def dt_range(start: str | None, end: str | None, column: str = "dt") -> Column:
    """``start <= dt < end`` compared as text; an open bound is omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    return cond


def read_log(spark: SparkSession, tables_dir: str, name: str,
             start: str | None = None, end: str | None = None,
             hours: list[str] | None = None) -> DataFrame:
    """Rows of a log whose arrival hour lies in ``[start, end)`` (and, when
    ``hours`` is given, in that set), exactly as stored."""
    df = read_table(spark, tables_dir, name)
    if start is not None or end is not None:
        df = df.where(dt_range(start, end))
    if hours is not None:
        df = df.where(F.col("dt").isin(*hours))
    return df


def bids_in_hours(spark: SparkSession, tables_dir: str, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    return read_log(spark, tables_dir, "bid_log", start, end)


def impressions_in_hours(spark: SparkSession, tables_dir: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    return read_log(spark, tables_dir, "impression_log", start, end)


def installs_in_hours(spark: SparkSession, tables_dir: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    return read_log(spark, tables_dir, "install_log", start, end)


def app_events_in_hours(spark: SparkSession, tables_dir: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    return read_log(spark, tables_dir, "app_event_log", start, end)


def snapshots_since(spark: SparkSession, tables_dir: str, name: str, since: str) -> DataFrame:
    """Snapshot rows with ``dt >= since`` as text; repeated keys are all kept."""
    return read_table(spark, tables_dir, name).where(F.col("dt") >= F.lit(since))
