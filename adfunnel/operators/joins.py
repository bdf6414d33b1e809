"""Joins with small dimension tables.

A dimension is broadcast only after its size has been measured -- rows and
bytes of the columns actually shipped -- and found under a bound; above it
the join is left to Spark (a shuffle join, or a broadcast chosen by adaptive
execution from runtime sizes). Dimensions grow with the business, so the
bound is checked on every run rather than assumed. Several dimensions are
measured in one job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup side shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of a row: strings by their UTF-8 length,
    everything else as 8 bytes."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return reduce(lambda a, b: a + b, parts, F.lit(16))


def measure(dfs: list[DataFrame], key: str | None = None) -> list[tuple[int, int, int]]:
    """(rows, approximate bytes, distinct non-NULL ``key`` values -- or rows
    when no key is given) of each DataFrame, computed in one job."""
    tagged = [df.select(F.lit(i).alias("_t"), _row_bytes(df).cast("long").alias("_b"),
                        (F.col(key) if key else F.lit(None)).cast("string").alias("_k"))
              for i, df in enumerate(dfs)]
    stats = reduce(DataFrame.unionByName, tagged).groupBy("_t").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_b").alias("b"),
        F.countDistinct("_k").alias("k")).collect()
    found = {r["_t"]: (r["n"], r["b"] or 0, r["k"] if key else r["n"]) for r in stats}
    return [found.get(i, (0, 0, 0)) for i in range(len(dfs))]


def is_bounded(size: tuple[int, ...], max_rows: int = DEFAULT_BROADCAST_ROWS,
               max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    return size[0] <= max_rows and size[1] <= max_bytes


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it is measured under both bounds."""
    return F.broadcast(df) if is_bounded(measure([df])[0], max_rows, max_bytes) else df


@dataclass(frozen=True)
class Lookup:
    """Left-join ``columns`` (dimension column -> output name) of ``dim`` by
    ``key`` (fact column) = ``dim_key`` (dimension column)."""

    dim: DataFrame
    key: str
    dim_key: str
    columns: dict[str, str]

    def right_side(self) -> DataFrame:
        return self.dim.select(F.col(self.dim_key).alias("_lk_key"),
                               *[F.col(s).alias(d) for s, d in self.columns.items()])


def lookup_all(df: DataFrame, lookups: list[Lookup], weighted: list[str] | None = None,
               max_rows: int = DEFAULT_BROADCAST_ROWS,
               max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Apply several exact-key lookups; unmatched and NULL keys give NULLs.
    Sizes (and key uniqueness) are measured in one job.

    Without ``weighted``, repeated dimension keys repeat rows. With it, a
    dimension whose key repeats is reduced to its distinct (key, columns)
    rows with a copy count, and the ``weighted`` columns (sums) are
    multiplied by the counts: the result equals joining the unaggregated rows
    and summing afterwards, without repeating rows of ``df``. Dimensions with
    unique keys are joined as they are.
    """
    sides = [lk.right_side() for lk in lookups]
    sizes = measure(sides, key="_lk_key")
    out = df
    counted = []
    for i, (side, lk, size) in enumerate(zip(sides, lookups, sizes)):
        rows, _, keys = size
        if weighted and rows > keys + _null_keys(side, rows, keys):
            side = side.groupBy(*side.columns).agg(F.count(F.lit(1)).alias(f"_lk_n{i}"))
            counted.append(f"_lk_n{i}")
        right = F.broadcast(side) if is_bounded(size, max_rows, max_bytes) else side
        out = out.join(right, out[lk.key] == right["_lk_key"], "left").drop("_lk_key")
    if counted:
        factor = reduce(lambda a, b: a * b, [F.coalesce(F.col(c), F.lit(1)) for c in counted])
        types = {f.name: f.dataType for f in df.schema.fields}
        for c in weighted:
            out = out.withColumn(c, (F.col(c) * factor).cast(types[c]))
        out = out.drop(*counted)
    return out


def _null_keys(side: DataFrame, rows: int, keys: int) -> int:
    """Rows with a NULL key never match, so they cannot repeat a fact row;
    counted only when the cheap test above is inconclusive."""
    return side.where(F.col("_lk_key").isNull()).count() if rows > keys else 0


def lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str, columns: dict[str, str]) -> DataFrame:
    """One exact-key lookup (see ``lookup_all``)."""
    return lookup_all(df, [Lookup(dim, key, dim_key, columns)])
