"""Stored results: Parquet tables partitioned by ``dt``, an hour or a day.

Writes replace whole partitions. Those that have rows are replaced with a
dynamic partition overwrite in one job; those of the request whose new result is
empty are overwritten with an empty result, so Spark clears them. Rewriting a
partition is therefore idempotent, and a job that dies half-way can simply be run
again.

The overwrite mode is an option of the table, so writes leave the session's
settings alone.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.schemas import COLUMN_TYPES, FACT_COLUMNS, REPORT_COLUMNS
from adfunnel.sources.tables import dt_range


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate and stored tables.

    Taken from the session's ``spark.checkpoint.dir`` (the folder every
    executor can reach). Only a local-mode session without that setting gets
    a fresh temporary folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured or current:
        base = configured or current
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        base = tempfile.mkdtemp(prefix="adfunnel-")
    if current is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own under the shared work folder for one run's outputs."""
    return os.path.join(work_dir(spark), "adfunnel", f"{purpose}-{uuid.uuid4().hex[:12]}")


class PartitionedTable:
    """A table of ``columns`` (with their SQL types) stored at ``path`` in one
    folder for each ``dt``, registered in the session catalog. ``dt`` is text."""

    def __init__(self, spark: SparkSession, path: str, columns: dict[str, str]):
        self.spark = spark
        self.path = path
        # Partition columns come last, and writes go by position.
        self.types = {c: kind for c, kind in columns.items() if c != "dt"} | {"dt": "string"}
        self.columns = list(self.types)
        self.name = f"adfunnel_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
        self._ensure_table()

    def _ensure_table(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            return
        ddl = ", ".join(f"`{name}` {kind}" for name, kind in self.types.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (dt) LOCATION '{self.path}'"
        )
        if self._location_exists():
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def _location_exists(self) -> bool:
        try:
            self.spark.read.schema("dt string").parquet(self.path)
            return True
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def partitions(self) -> list[str]:
        """Values of ``dt`` that currently have a partition (catalog metadata only)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(_partition_value(r[0]) for r in rows)

    def files(self) -> dict[str, list[str]]:
        """Names of the data files of each ``dt``; no file is opened.

        Every write makes files with new names, so a ``dt`` whose names are the
        same has the same rows."""
        found: dict[str, list[str]] = {}
        for path in self.spark.table(self.name).inputFiles():
            folder, name = unquote(path).rsplit("/", 2)[-2:]
            found.setdefault(_partition_value(folder), []).append(name)
        return found

    def read(self, start: str | None = None, end: str | None = None,
             hours: list[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name).select(*self.columns)
        if start is not None or end is not None:
            df = df.where(dt_range(start, end))
        if hours is not None:
            df = df.where(F.col("dt").isin(*hours))
        return df

    def replace(self, rows: DataFrame, values: list[str], together: bool = False) -> list[str]:
        """Make the stored rows of each ``dt`` in ``values`` equal ``rows`` of that ``dt``.

        Rows with another ``dt`` are ignored, and such partitions are not
        touched. ``together``: rows of one ``dt`` are already in the same task.
        Returns the values that now have rows.
        """
        wanted = set(values)
        return self._replace(rows.where(F.col("dt").isin(*sorted(wanted))), wanted.__contains__, together)

    def replace_range(self, rows: DataFrame, start: str | None, end: str | None, together: bool = False) -> list[str]:
        """Make all stored rows with ``start <= dt < end`` (as text, open when
        None) equal ``rows`` in that range, also where ``dt`` is not on the hour."""
        def covered(dt: str) -> bool:
            return (start is None or dt >= start) and (end is None or dt < end)

        return self._replace(rows.where(dt_range(start, end)), covered, together)

    def _replace(self, rows: DataFrame, covered: Callable[[str], bool], together: bool) -> list[str]:
        """Store ``rows`` and clear every other partition that is ``covered``."""
        before = {dt: names for dt, names in self.files().items() if covered(dt)}
        stored = set(filter(covered, self.partitions()))
        (rows if together else by_partition(rows)).select(*self.columns).write.insertInto(self.name, overwrite=True)
        # Only a partition that got rows has files with new names.
        written = sorted(dt for dt, names in self.files().items() if covered(dt) and names != before.get(dt))
        emptied = sorted(stored - set(written))
        if emptied:
            empty_cols = ", ".join(f"`{c}`" for c in self.columns if c != "dt")
            empty_view = f"{self.name}_empty"
            self.spark.createDataFrame([], self.spark.table(self.name).drop("dt").schema) \
                .createOrReplaceTempView(empty_view)
            for value in emptied:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.name} PARTITION (dt = '{_sql_text(value)}') "
                    f"SELECT {empty_cols} FROM {empty_view}"
                )
                # Its files are gone; drop its now empty entry too.
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS "
                               f"PARTITION (dt = '{_sql_text(value)}')")
        return written


class HourlyFactTable(PartitionedTable):
    """The hourly fact, stored by arrival hour."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, {c: COLUMN_TYPES[c] for c in FACT_COLUMNS})


class DailyReportTable(PartitionedTable):
    """The daily report, stored by arrival day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, {c: COLUMN_TYPES[c] for c in REPORT_COLUMNS})

    def report(self) -> DataFrame:
        """The whole stored report, with the columns and types of the daily report."""
        return self.read().withColumn("dt", F.to_date("dt")).select(*REPORT_COLUMNS)


def by_partition(rows: DataFrame) -> DataFrame:
    """Rows of one ``dt`` go to the same write task, unless they are many: adaptive
    execution cuts large partitions into several tasks, and joins small ones as
    long as every core has work."""
    return rows.hint("rebalance", "dt")


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _partition_value(folder: str) -> str:
    """The value in a folder name ``dt=...``, which has special characters as %XX."""
    return unquote(folder.split("=", 1)[1])
