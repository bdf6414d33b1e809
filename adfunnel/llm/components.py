"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.common import stored


def connect(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges ``a`` - ``b``, where the label is
    the smallest node that can be reached. Edges may repeat or join a node to
    itself.

    Each round hangs the neighbours of every node under the smallest of them,
    first the larger neighbours, then the smaller ones. Paths get shorter by
    about half a round, so long chains take few rounds too.
    """
    up = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stored(up.distinct()), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = stored(_hang_smaller(_hang_larger(now)))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("label"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots).distinct()


def _hang_larger(up: DataFrame) -> DataFrame:
    both = up.union(up.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return both.select("a", "b", low.alias("low")).where("b >= a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
        .distinct()


def _hang_smaller(up: DataFrame) -> DataFrame:
    low = up.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("low"))
    return low.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                      .alias("e")).select("e.*").distinct()
