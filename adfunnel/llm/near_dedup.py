"""Near-duplicate documents by Order MinHash and banded alignment.

Each value of a sketch samples the few runs of neighbouring words with the
smallest hashes, and keeps them in the order of the text. Repeated runs are
numbered, so each counts. Texts that agree in a value share these runs in the
same order, which is likely for texts that differ by few edits and rare for
others. They are candidates, and an alignment of their words within a band
decides.

Copies with the same text are taken together first. Then the texts of a group of
candidates are compared with one of them, which settles most groups. Only where
several classes remain are their texts compared with each other, in blocks of
bounded size. Word counts are compared before whole texts are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5
from itertools import groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.llm.common import (WordHashes, arrow_rows, gram_hashes, map_rows, mix, pieces, plain_words, stored,
                                     to_arrow)
from adfunnel.operators.joins import broadcast_if_bounded

SIMILARITY = 0.8
# Chance that two texts with all edits that ``SIMILARITY`` allows, spread as
# badly as possible, agree in no value of their sketches.
MISSED = 0.001
# Texts of fewer words are sketched by single words, as a few edits leave them
# hardly any pair of words.
SHORT = 20
# Texts of a bucket that are compared with each other in one task.
SLOT = 1024


def order_sketch(words: np.ndarray, least: float = SIMILARITY) -> np.ndarray:
    """The Order MinHash values of a text, given as word hashes."""
    # From three quarters on, similar texts always share pairs of words, below only single ones.
    length = 2 if least >= 0.75 else 1
    shared = 1 - length * (1 - least)
    values = ceil(log(MISSED) / log(1 - (shared / (2 - shared)) ** 2))
    found = []
    if length == 1 or len(words) >= SHORT:
        found.append(_sampled(words, length, 2, values))
    # Texts around the limit have both kinds, so that they meet those on either side.
    if len(words) <= SHORT / least:
        found.append(_sampled(words, 1, 3 if length == 2 else 1, values))
    return np.unique(np.concatenate(found))


def _sampled(words: np.ndarray, length: int, sample: int, values: int) -> np.ndarray:
    """``values`` hashes, each of the ``sample`` runs of ``length`` words that
    are smallest by its own order, as they follow each other in the text."""
    runs = gram_hashes(words, min(length, len(words))) if len(words) else np.empty(0, np.uint64)
    if not len(runs):
        return runs
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    before = np.empty(len(runs), np.uint64)
    before[order] = np.arange(len(runs)) - np.searchsorted(ranked, ranked)
    runs = mix(runs + before)
    sample = min(sample, len(runs))
    factors = mix(np.arange(1, values + 1, dtype=np.uint64)) | np.uint64(1)
    found = np.arange(values, dtype=np.uint64) + np.uint64(values * (4 * length + sample))
    # Long texts are hashed for a few values at a time.
    step = max(1, (1 << 18) // len(runs))
    for at in range(0, values, step):
        hashed = runs * factors[at:at + step, None]
        places = np.sort(np.argpartition(hashed, sample - 1, axis=1)[:, :sample], axis=1)
        for place in places.T:
            found[at:at + step] = mix(found[at:at + step] + runs[place])
    return found


def edit_similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether replacing, adding and removing single words turns ``a`` into
    ``b`` in at most ``1 - least`` times the length of the longer one."""
    longer = max(len(a), len(b))
    most = int((1 - least) * longer + 1e-9)
    # Each edit changes one word, so all others must stand in both texts.
    if min(len(a), len(b)) < longer - most or _common_words(a, b) < longer - most:
        return False
    return _shifted_edits(a, b) <= most or _anchored_edits(a, b, most) <= most or _aligned(a, b, most)


def _common_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words the texts share in any order, each as often as both have it."""
    a, b = np.sort(a), np.sort(b)
    before = np.arange(len(b)) - np.searchsorted(b, b)
    return int((before < np.searchsorted(a, b, "right") - np.searchsorted(a, b)).sum())


def _shifted_edits(a: np.ndarray, b: np.ndarray) -> int:
    """Edits that suffice when the texts are laid side by side from the left up
    to some place, and from the right after it."""
    same = min(len(a), len(b))
    left = np.concatenate(([0], np.cumsum(a[:same] != b[:same])))
    right = np.concatenate(([0], np.cumsum(a[::-1][:same] != b[::-1][:same])))
    return int((left + right[::-1]).min()) + abs(len(a) - len(b))


def _anchored_edits(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Edits that suffice when the runs of three words that both texts have once
    stay as they are, and everything between them is replaced."""
    found = []
    for x in (a, b):
        runs, first, times = np.unique(gram_hashes(x, 3), return_index=True, return_counts=True)
        found.append((runs[times == 1], first[times == 1]))
    _, i, j = np.intersect1d(found[0][0], found[1][0], True, return_indices=True)
    i, j = found[0][1][i], found[1][1][j]
    order = np.argsort(i)
    i, j = i[order], j[order]
    near = np.abs(j - i) <= most
    i, j = i[near], j[near]
    rising = j > np.concatenate(([-1], np.maximum.accumulate(j)[:-1])) if len(j) else near[:0]
    i, j = i[rising], j[rising]
    # Overlapping anchors share words, so a gap counts only beyond their length;
    # anchors that overlap on different diagonals cost the shift between them.
    gap_a = np.diff(np.concatenate(([-3], i, [len(a)]))) - 3
    gap_b = np.diff(np.concatenate(([-3], j, [len(b)]))) - 3
    shift = np.abs(gap_a - gap_b)
    return int(np.maximum(np.maximum(gap_a, gap_b), shift).clip(0).sum())


def _aligned(a: np.ndarray, b: np.ndarray, most: int, columns: int = 1024) -> bool:
    """Alignment within a band: whether at most ``most`` edits lead from ``a`` to ``b``.

    The table of edit distances is filled column by column (a word of ``b``),
    but only ``most`` rows to both sides of the diagonal. Neighbouring cells
    differ by one at most, so a column is two integers with a bit for each row:
    where the distance rises from the row before, and where it falls."""
    if len(a) < len(b):
        a, b = b, a
    edits = len(a) - len(b)
    end = edits + most
    band = (1 << 2 * most + 1) - 1
    rises, falls = band ^ (1 << most) - 1, 0
    for start in range(0, len(b), columns):
        words, top = b[start:start + columns].tolist(), start - most
        rows = len(words) + 2 * most
        places = {w: bytearray(rows // 8 + 1) for w in words}
        for row, word in enumerate(a[max(top, 0):top + rows].tolist(), max(-top, 0)):
            if word in places:
                places[word][row >> 3] |= 1 << (row & 7)
        places = {w: int.from_bytes(bits, "little") for w, bits in places.items()}
        for shift, word in enumerate(words):
            equal = places[word] >> shift & band
            # Cells as far as their upper left neighbour.
            free = ((equal & rises) + rises ^ rises | equal | falls) & band
            if not free >> end & 1:
                edits += 1
                if edits > most:
                    return False
            right_rises, right_falls = falls | band ^ (free | rises), free & rises
            # The band moves down a row with each column.
            free >>= 1
            rises, falls = right_falls | band ^ (free | right_rises), free & right_rises
    return edits <= most


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A numbered row for each document: its id, text digest, number of words,
    and the words as 16-bit hashes, which is enough to align two texts."""
    def make():
        hashes = WordHashes()

        def row(doc, text):
            text = text or ""
            words = hashes.of(plain_words(text))
            return doc, md5(text.encode()).hexdigest(), len(words), words.astype("<u2").tobytes()
        return row

    kind = docs.schema[id_col].dataType.simpleString()
    found = map_rows(docs.select(id_col, text_col), make, f"id {kind}, digest string, n int, words binary")
    return stored(found.withColumn("row", F.monotonically_increasing_id()))


def _sketched(texts: DataFrame, least: float) -> DataFrame:
    """``texts`` (node, n, words) with their sketches."""
    def make():
        def row(node, n, words):
            return node, n, order_sketch(np.frombuffer(words, "<u2"), least).view(np.int64), words
        return row

    return stored(map_rows(texts.select("node", "n", "words"), make, "node long, n int, sketch array<long>, words binary"))


def _buckets(sketches: DataFrame, least: float) -> DataFrame:
    """The nodes of ``sketches`` (node, n, sketch) that share a value with others
    of about their length, each with the smallest node of its bucket.

    Sorted by length, the texts with a value are cut wherever the next one is too
    long to be similar, and each part is a bucket of its own."""
    by_length = Window.partitionBy("value").orderBy("n", "node")
    rows = sketches.select(F.explode("sketch").alias("value"), "node", "n").select(
        "*", F.coalesce(F.lag("n").over(by_length) < F.col("n") * least - 1, F.lit(True)).alias("starts"),
        F.coalesce(F.col("n") < F.lead("n").over(by_length) * least - 1, F.lit(True)).alias("ends"))
    part = F.sum(F.col("starts").cast("int")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("part", part).where("not (starts and ends)")
    by_node = Window.partitionBy("value", "part").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    return stored(rows.select(F.xxhash64("value", "part").alias("bucket"), "node", "n",
                              F.first("node").over(by_node).alias("pivot"), F.first("n").over(by_node).alias("m")))


def _of(values: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``values`` (node, ...) for the ``nodes`` of a later join, so that no others are moved."""
    return values.join(broadcast_if_bounded(nodes.toDF("node").distinct()), "node", "left_semi")


def _passed(pairs: DataFrame, values: DataFrame, test: Callable[[tuple, tuple], bool]) -> DataFrame:
    """The ``pairs`` (node, pivot) whose ``values`` (node, ...) pass ``test``."""
    pairs = stored(pairs)
    first, second = (_of(values, pairs.select(name)).select(
        F.col("node").alias(name), F.struct(*values.columns[1:]).alias(f"{name}_values")) for name in ("pivot", "node"))
    # Few bytes can be much work here, so the pairs are spread by number. A
    # pivot can have many pairs, but a node has few.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.join(first, "pivot").repartition(tasks, "node").join(second.repartition(tasks, "node"), "node")

    def make():
        def row(node, pivot, a, b):
            return node, pivot, test(tuple(a.values()), tuple(b.values()))
        return row

    return map_rows(both.select("node", "pivot", "node_values", "pivot_values"), make,
                    "node long, pivot long, passed boolean").where("passed").select("node", "pivot")


def _classes(buckets: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The nodes of ``buckets`` (bucket, node, n, pivot, m) that are similar to
    others, each with the smallest node of its class.

    First, all nodes of a bucket are compared with its smallest one, which is
    the same in most buckets of a group and so joins the group at little cost.
    Buckets that still hold several classes are then searched for links between
    these, whatever nodes they join.
    """
    def possible(a, b):
        (n, few), (m, many) = sorted((a, b))
        few = _unpacked(few)
        return bool(_apart(_folded(_unpacked(many), len(few)), few) <= 2 * int((1 - least) * m + 1e-9) - (m - n))

    def similar(a, b):
        return edit_similar(np.frombuffer(*a, "<u2"), np.frombuffer(*b, "<u2"), least)

    # Texts whose lengths differ by more cannot be similar.
    asked = buckets.where("node != pivot").where(
        F.least("n", "m") >= F.greatest("n", "m") * least - 1).select("node", "pivot").distinct()
    # Word counts rule out most pairs at a fraction of the bytes of their texts.
    asked = _passed(asked, stored(_counted(_of(words, buckets.select("node")))), possible)
    roots = connected(_passed(asked, words, similar))
    members = stored(buckets.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root")))
    # Two nodes have just been compared.
    mixed = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("root").alias("a"), F.max("root").alias("b"),
        F.bit_xor(F.xxhash64("node")).alias("c"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("d")).where("size > 2 and a < b")
    # Buckets of the same nodes are searched once.
    mixed = mixed.groupBy("size", "a", "b", "c", "d").agg(F.min("bucket").alias("bucket"))
    links = _links(stored(members.join(mixed.select("bucket", "size"), "bucket")), words, least)
    return connected(roots.withColumnRenamed("root", "pivot").unionByName(links))


def _links(members: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """Links (node, pivot) between roots that have similar nodes in a bucket of
    ``members`` (bucket, node, root, size).

    The nodes of a large bucket are dealt into slots, and each pair of slots is
    a block of its own, so that no task holds more than two slots at a time.
    Word counts are sent first, and whole texts only where these leave a link possible."""
    slots = F.ceil(F.col("size") / SLOT).cast("int")
    dealt = members.withColumn("slot", F.pmod(F.xxhash64("node"), slots).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), slots - 1))).select(
        F.xxhash64("bucket", F.least("slot", "other"), F.greatest("slot", "other")).alias("block"),
        (F.col("slot") > F.col("other")).alias("upper"), (F.col("slot") != F.col("other")).alias("across"), "node", "root")

    def possible(block, upper, across, node, root, n, counts):
        order = np.argsort(n, kind="stable")
        near = np.zeros(len(n), bool)
        for i, places in _alike(np.array(n)[order], [_unpacked(counts[i]) for i in order],
                                np.array(root)[order], np.array(upper)[order] if across[0] else None, least):
            near[order[i]] = near[order[places]] = True
        return [row for row, keep in zip(zip(block, upper, across, node, root), near) if keep]

    def links(block, upper, across, node, root, text):
        return class_links([np.frombuffer(t, "<u2") for t in text], np.array(root),
                           np.array(upper) if across[0] else None, least)

    counted = _counted(_of(words, members.select("node")))
    left = stored(_map_blocks(dealt.join(counted, "node").select(*dealt.columns, "n", "counts"), possible,
                              "block long, upper boolean, across boolean, node long, root long"))
    return stored(_map_blocks(left.join(_of(words, left.select("node")), "node").select(*left.columns, "words"), links,
                              "node long, pivot long").distinct())


def _map_blocks(rows: DataFrame, run: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """The rows that ``run`` returns for the columns of each block of ``rows``."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arrow = to_arrow(StructType.fromDDL(schema))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (row for batch in batches for part in pieces(batch) for row in zip(*(c.to_pylist() for c in part.columns)))
        for _, block in groupby(values, lambda row: row[0]):
            yield from arrow_rows(run(*zip(*block)), arrow)

    return rows.repartition(tasks, "block").sortWithinPartitions("block").mapInArrow(blocks, schema)


def word_counts(text: np.ndarray) -> np.ndarray:
    """How many words have each value of the last bits of their hash, cut at 15.

    Longer texts have more counts, one for each one or two words up to a bound,
    as a few high counts are much the same in all long texts."""
    bits = min(max(len(text).bit_length() - 1, 4), 12)
    return np.bincount(text & (1 << bits) - 1, minlength=1 << bits).clip(max=15).astype(np.uint8)


def _counted(words: DataFrame) -> DataFrame:
    """Length and word counts of each of the texts ``words`` (node, words), two counts in a byte."""
    def make():
        def row(node, text):
            text = np.frombuffer(text, "<u2")
            counts = word_counts(text)
            return node, len(text), (counts[::2] | counts[1::2] << 4).tobytes()
        return row

    return map_rows(words.select("node", "words"), make, "node long, n int, counts binary")


def _unpacked(counts: bytes) -> np.ndarray:
    packed = np.frombuffer(counts, np.uint8)
    return np.stack([packed & 15, packed >> 4], 1).ravel()


def _folded(counts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` counts by fewer bits, which are sums of those by more."""
    return counts if len(counts) == width else counts.reshape(-1, width).sum(axis=0).clip(max=15).astype(np.uint8)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much the counts differ in all."""
    return (np.maximum(a, b) - np.minimum(a, b)).sum(axis=-1, dtype=np.int64)


def _alike(sizes: np.ndarray, counts: list[np.ndarray], roots: np.ndarray, side: np.ndarray | None,
           least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, in rising order of ``sizes``, the later ones of other ``roots``
    (and sides) that may be similar by their word counts.

    Each edit changes two counts at most, which rules out nearly all pairs. Cut
    counts differ by no more than whole ones. ``roots`` may change in between."""
    ends = np.searchsorted(sizes, sizes / least + 1, "right")
    widths = np.array([len(c) for c in counts])
    width = 0
    for i, end in enumerate(ends):
        if widths[i] != width:
            width, start = widths[i], i
            last = ends[np.searchsorted(widths, width, "right") - 1]
            table = np.stack([_folded(c, width) for c in counts[i:last]])
        others = roots[i + 1:end] != roots[i]
        if side is not None:
            others &= side[i + 1:end] != side[i]
        places = np.flatnonzero(others) + i + 1
        if not len(places):
            continue
        apart = _apart(table[places - start], table[i - start])
        edits = (sizes[places] * (1 - least) + 1e-9).astype(np.int64)
        places = places[apart <= 2 * edits - (sizes[places] - sizes[i])]
        if len(places):
            yield i, places


def class_links(texts: list[np.ndarray], roots: np.ndarray, side: np.ndarray | None = None,
                least: float = SIMILARITY) -> list[tuple[int, int]]:
    """Pairs of ``roots`` that connect all classes with similar ``texts``. Where
    ``side`` is given, only texts of different sides are compared."""
    order = np.argsort([len(t) for t in texts], kind="stable")
    texts, roots = [texts[i] for i in order], roots[order]
    side = None if side is None else side[order]
    found = []
    for i, places in _alike(np.array([len(t) for t in texts]), [word_counts(t) for t in texts], roots, side, least):
        for j in places:
            if roots[i] != roots[j] and edit_similar(texts[i], texts[j], least):
                found.append((int(roots[j]), int(roots[i])))
                roots[roots == roots[j]] = roots[i]
    return found


def connected(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (node, pivot) with the smallest node connected to it.

    Nodes are tied alternately to the smallest of all their neighbours and of
    their smaller ones until only stars are left, which takes a number of rounds
    that grows with the logarithm of the longest chain."""
    edges, before = stored(links.select(F.greatest("node", "pivot").alias("node"),
                                        F.least("node", "pivot").alias("root"))), None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        edges = stored(small.select("node", F.col("least").alias("root")).unionByName(
            small.select(F.col("root").alias("node"), F.col("least").alias("root"))).where("node != root").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == before:
            return edges
        before = now


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     least: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, the smallest id of its class of near
    copies, the size of the class, whether this row is the one to keep, and an
    MD5 digest of the text.

    Case and ASCII punctuation do not count. Texts without words are copies only
    of equal texts; NULL counts as empty. Of repeated rows one is kept. A row
    without an id is kept only if its class has no other.
    """
    scanned = _scanned(docs, id_col, text_col)
    nodes = stored(scanned.groupBy("digest").agg(F.min("row").alias("node")))
    placed = scanned.select("row", "id", "digest").join(nodes, "digest")
    texts = scanned.select(F.col("row").alias("node"), "n", "words").join(
        broadcast_if_bounded(nodes.select("node")), "node", "left_semi")
    sketches = _sketched(texts, least)
    roots = _classes(_buckets(sketches, least), sketches.select("node", "words"), least)
    classed = placed.join(roots, "node", "left").select(
        "row", "id", "digest", F.coalesce("root", "node").alias("root"))
    order = F.struct(F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row"))
    classes = classed.groupBy("root").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(classes, "root").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_md5"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near copies."""
    kept = find_near_copies(docs, id_col, text_col, least).where("kept").select(
        F.col(id_col).alias("kept_id"), "text_md5")
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"),
                         F.col(id_col).alias("id"), F.md5(F.coalesce(text_col, F.lit(""))).alias("digest"))
    found = marked.join(kept, marked["id"].eqNullSafe(kept["kept_id"]) & (marked["digest"] == kept["text_md5"]),
                        "left_semi")
    return found.dropDuplicates(["id", "digest"]).select(
        *[F.col("own")[c].alias(c) for c in docs.columns])
