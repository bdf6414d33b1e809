"""Near copies among embeddings: vectors whose cosine reaches a threshold.

Similar vectors lie on the same side of most random planes. Sorted by the sides
they are on, plane after plane, they come close to each other. Several passes
with other planes each sort all vectors anew and compare every vector with the
neighbours in its window; what one pass separates, another brings together.

These comparisons use vectors of one byte per entry and a slightly lower
threshold. They only say which vectors may belong together. Within each set of
those, all links are then counted on the full vectors in double precision, so no
link below the threshold is ever reported.

A set of copies may hold a large part of all rows. In such a set, two vectors
that both lie within half the threshold's angle of its centre are linked without
being compared; only the few far ones are compared with the rest, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.common import stored, to_arrow
from adfunnel.llm.components import connect
from adfunnel.llm.vectors import common_width, finite_rows
from adfunnel.operators.joins import broadcast_if_bounded

# Cosines of one-byte vectors are off by less than this.
COARSE_ERROR = 0.01


@dataclass(frozen=True)
class Search:
    """Passes over the sorted vectors, planes that each pass sorts by, and vectors
    in one window.

    A pass joins a pair at angle ``t`` with a probability of about
    ``(1 - t / pi) ** log2(vectors / window)``. Five passes find 99 % of the pairs
    at a cosine of 0.98 among a million vectors. Add passes for more vectors.
    """

    passes: int = 5
    planes: int = 32
    window: int = 4096
    seed: int = 11


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; rows of zeros become NaN."""
    with np.errstate(invalid="ignore"):
        rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Which rows of the left have a cosine of at least ``least`` with which of the right."""
    out = np.empty((len(left), len(right)), bool)
    for at in range(0, len(left), 512):
        np.greater_equal(left[at:at + 512] @ right.T, least, out=out[at:at + 512])
    return out


def groups(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach."""
    first = np.arange(len(links))
    open_rows = links.sum(axis=1) > links.diagonal()
    for start in np.flatnonzero(open_rows):
        edge = np.array([start]) if open_rows[start] else []
        while len(edge):
            open_rows[edge] = False
            first[edge] = start
            edge = np.flatnonzero(links[edge].any(axis=0) & open_rows)
    return first


def _blocks(batches: Iterator[pa.RecordBatch], size: int, by: str | None = None) -> Iterator[pa.Table]:
    """Rows in blocks of up to ``size``; rows that agree in ``by``, at most
    ``size`` in a row, stay together."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        while held.num_rows > size:
            cut = size
            if by:
                keys = held[by].to_numpy()
                ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
                cut = int(ends[ends <= size][-1])
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held


def _map(rows: DataFrame, of: Callable[[Iterator[pa.RecordBatch]], Iterator[list]], schema: str) -> DataFrame:
    """``mapInArrow`` with columns given as lists or arrays."""
    from pyspark.sql.types import StructType

    arrow = to_arrow(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in of(batches):
            arrays = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else pa.array(c, f.type)
                      for c, f in zip(columns, arrow)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return rows.mapInArrow(run, schema)


def _units(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return unit_rows(finite_rows(column.combine_chunks(), width)[1])


def _candidates(rows: DataFrame, width: int, search: Search, least: float) -> DataFrame:
    """(node, root) of vectors that share a window with a similar one, in every pass."""
    planes = np.random.default_rng(search.seed).normal(size=(width, search.passes * search.planes))
    sides = 1 << np.arange(search.planes, dtype=np.int64)[::-1]

    def coarse(batches):
        for batch in batches:
            at, full = finite_rows(batch.column(1), width)
            units = unit_rows(full)
            place = ((units @ planes) > 0).reshape(len(units), search.passes, search.planes) @ sides
            place += np.arange(search.passes) << search.planes
            entries = np.rint(units * (127 / np.abs(units).max(axis=1, keepdims=True, initial=0))).astype(np.int8)
            node, entries = batch.column(0).take(pa.array(at)), [r.tobytes() for r in entries]
            for run in range(search.passes):
                yield [place[:, run], node, entries]

    def compare(batches):
        for block in _blocks(batches, search.window):
            node = block["node"].to_numpy()
            entries = np.frombuffer(b"".join(block["entries"].to_pylist()), np.int8)
            units = unit_rows(entries.reshape(len(node), width).astype(np.float32))
            first = groups(linked(units, units, least - COARSE_ERROR))
            shared = np.bincount(first, minlength=len(first))[first] > 1
            yield [node[shared], node[first[shared]]]

    spread = _map(rows.select("node", "vector"), coarse, "place long, node long, entries binary")
    return _map(spread.repartitionByRange("place", "node").sortWithinPartitions("place", "node"), compare,
                "node long, root long")


def _sets(pairs: DataFrame) -> DataFrame:
    """(node, label): vectors that are joined in any pass have the same label."""
    # The roots of one vector belong together. Most sets have the same root in
    # every pass, so few edges are left.
    roots = stored(pairs.groupBy("node").agg(F.min("root").alias("a"), F.collect_set("root").alias("others")))
    edges = roots.select("a", F.explode("others").alias("b")).where("a <> b")
    labels = connect(edges).withColumnRenamed("node", "a")
    return roots.select("node", "a").join(labels, "a", "left").select("node", F.coalesce("label", "a").alias("label"))


def _count_small(rows: DataFrame, width: int, window: int, least: float) -> DataFrame:
    """Links within sets that fit a window, of which many are taken at once."""
    kind = rows.schema["id"].dataType.simpleString()

    def count(batches):
        for block in _blocks(batches, window, "label"):
            units, label = _units(block["vector"], width), block["label"].to_numpy()
            links = linked(units, units, least) & (label[:, None] == label)
            # Rows come in the order of their ids, so the first one has the smallest.
            yield [block["id"], links.sum(axis=1) - 1, block["id"].take(pa.array(groups(links)))]

    ordered = rows.repartition("label").sortWithinPartitions("label", F.col("id").asc_nulls_last())
    return _map(ordered.select("label", "id", "vector"), count, f"id {kind}, n_links long, component_id {kind}")


def _count_large(rows: DataFrame, width: int, window: int, least: float) -> DataFrame:
    """Links within sets of any size."""
    entry = rows.select("label", F.posexplode("vector").alias("at", "value"))
    centre = entry.groupBy("label", "at").agg(F.avg(F.col("value").cast("double")).alias("value")).groupBy("label") \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda e: e["value"]).alias("centre"))

    def place(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            angle = np.arccos(np.clip((_units(table["vector"], width) * _units(table["centre"], width)).sum(axis=1), -1, 1))
            # A centre at zero has no direction; then all rows are far from it.
            yield [*table.columns[:-1], ~(angle < np.arccos(least) / 2 - 1e-7)]

    near = rows.join(broadcast_if_bounded(centre, max_rows=50_000), "label").select("label", "node", "id", "vector", "centre")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in near.schema.fields[:-1])
    placed = stored(_map(near, place, f"{types}, far boolean"))
    sizes = placed.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"), F.count_if("far").alias("n_far"),
        F.min(F.when(~F.col("far"), F.col("node"))).alias("near_node"))
    # Near rows are all linked, so one of them stands for all.
    placed = placed.join(broadcast_if_bounded(sizes, max_rows=1_000_000), "label") \
        .withColumn("stands", F.when(F.col("far"), F.col("node")).otherwise(F.col("near_node")))

    # Every row meets every far row of its set once, in cells of bounded size.
    def parts(n: str) -> Column:
        return F.ceil(F.col(n) / window).cast("int")

    def part(n: str) -> Column:
        return F.pmod("node", parts(n)).cast("int")

    met = placed.where("n_far > 0")
    hosts = met.select("*", part("size").alias("i"), F.explode(F.sequence(F.lit(0), parts("n_far") - 1)).alias("j"),
                       F.lit(False).alias("guest"))
    guests = met.where("far").select("*", F.explode(F.sequence(F.lit(0), parts("size") - 1)).alias("i"),
                                     part("n_far").alias("j"), F.lit(True).alias("guest"))

    def meet(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["guest"].to_numpy(), kind="stable")))
        far, stands, n = table["far"].to_numpy(), table["stands"].to_numpy(), int(pa.compute.sum(table["guest"]).as_py() or 0)
        units, hosts = _units(table["vector"], width), table.num_rows - n
        links = np.zeros((table.num_rows,) * 2, bool)
        links[:hosts, hosts:] = linked(units[:hosts], units[hosts:], least)
        # A far row counts its links to far ones as host, and those to near ones as guest.
        count = np.concatenate([links[:hosts].sum(axis=1), links[:hosts, hosts:][~far[:hosts]].sum(axis=0)])
        return pa.table({"node": table["node"], "n": count, "a": stands, "b": stands[groups(links | links.T)]})

    cells = stored(hosts.unionByName(guests).select("i", "j", "label", "guest", "far", "stands", "node", "vector")
                   .groupBy("label", "i", "j").applyInArrow(meet, "node long, n long, a long, b long"))
    labels = connect(cells.select("a", "b")).select(F.col("node").alias("stands"), F.col("label").alias("part"))
    found = placed.join(cells.groupBy("node").agg(F.sum("n").alias("n")), "node", "left") \
        .join(broadcast_if_bounded(labels, max_rows=1_000_000), "stands", "left") \
        .select("id", F.coalesce("part", "stands").alias("part"),
                (F.coalesce("n", F.lit(0)) + F.when(F.col("far"), 0).otherwise(F.col("size") - F.col("n_far")) - 1).alias("n_links"))
    smallest = found.groupBy("part").agg(F.min("id").alias("component_id"))
    return found.join(broadcast_if_bounded(smallest, max_rows=1_000_000), "part").select("id", "n_links", "component_id")


def find_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95,
                      search: Search = Search()) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with a cosine of at
    least ``least``), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept``, true for that one.

    Vectors that are NULL or zero, hold NULL, NaN or infinite entries, or differ
    from the most frequent length have no links. Rows that agree in id and vector
    are one vector. A NULL id comes after all others. An empty table gives no
    rows. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")) \
        .select(F.xxhash64("id", "vector").alias("node"), "id", "vector")
    width = common_width(rows, "vector")
    labels = stored(_sets(_candidates(rows, width, search, least)))
    # Sets that do not fit a window are few: at most one for each window of rows.
    large = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > search.window) \
        .select("label", F.lit(True).alias("large"))
    labels = labels.join(broadcast_if_bounded(large, max_rows=1_000_000), "label", "left")
    together = stored(rows.join(labels, "node").dropDuplicates(["node"]))
    alone = rows.select("node", "id").join(labels, "node", "left_anti").distinct() \
        .select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = alone.unionByName(_count_small(together.where("large IS NULL"), width, search.window, least))
    if not together.where("large").isEmpty():
        found = found.unionByName(_count_large(together.where("large").drop("large"), width, search.window, least))
    return found.select(F.col("id").alias(id_col), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
