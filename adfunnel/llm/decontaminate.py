"""Benchmark passages in documents, found by winnowed fingerprints.

Benchmark items and documents are cut into k-grams of words, and of every run
of neighbouring k-grams only the smallest hash is kept. A shared span as long
as a window always shares at least one kept hash, so looking up the kept hashes
misses nothing. Each hit is extended to the windows around it, which are then
compared in full.
"""

from __future__ import annotations

import math
from collections import defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.llm.common import arrow_rows, gram_hashes, pieces, plain_words, stored, to_arrow

# Words in a window that counts as copied, and in a k-gram.
WINDOW = 10
GRAM = 5
# Benchmark text that one pass over the documents compares with, in bytes.
PASS_BYTES = 32 * 1024 * 1024


def winnow(hashes: np.ndarray, run: int) -> np.ndarray:
    """Positions of the smallest hash of every ``run`` neighbouring hashes."""
    if len(hashes) < run:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, run)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


class BenchmarkIndex:
    """Windows and winnowed fingerprints of some benchmark items.

    An item with fewer words than a window is one window of its own length.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW, gram: int = GRAM):
        self.window, self.gram = window, gram
        self.words: dict[bytes, int] = {}
        owners: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        prints: list[np.ndarray] = []
        for item, text in items:
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in plain_words(text)], np.uint64)
            if len(ids):
                size = min(len(ids), window)
                for h in gram_hashes(ids, size).tolist():
                    owners[size][h].add(item)
                if size == window:
                    grams = gram_hashes(ids, gram)
                    prints.append(grams[winnow(grams, window - gram + 1)])
        self.owners = {size: dict(found) for size, found in owners.items()}
        self.prints = np.unique(np.concatenate(prints)) if prints else np.empty(0, np.uint64)

    def _starts(self, ids: np.ndarray, size: int) -> np.ndarray:
        """Where windows of ``size`` words can begin that are made of benchmark words."""
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        return np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else np.empty(0, np.int64)

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items hit."""
        ids = np.fromiter((self.words.get(w, 0) for w in words), np.uint64, len(words))
        hit, items = np.zeros(len(ids), bool), set()
        for size, owners in self.owners.items():
            starts = self._starts(ids, size)
            if size == self.window and len(starts):
                grams = gram_hashes(ids, self.gram)
                run = self.window - self.gram + 1
                kept = winnow(grams, run)
                kept = kept[np.isin(grams[kept], self.prints)]
                near = np.unique((kept[:, None] - np.arange(run)).ravel())
                starts = np.intersect1d(starts, near, assume_unique=True)
            if len(starts):
                hashes = gram_hashes(ids, size)[starts]
                for start, h in zip(starts.tolist(), hashes.tolist()):
                    if h in owners:
                        items |= owners[h]
                        hit[start:start + size] = True
        return hit, items


def _passes(benchmark: DataFrame, most: int) -> list[DataFrame]:
    """The benchmark in parts of about ``most`` bytes of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / most))
    if parts == 1:
        return [benchmark]
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return [benchmark.where(part == i) for i in range(parts)]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                        text_col: str = "text", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``keep`` columns of every document (all by default), with the number
    of its words, of words that lie in a copied window, of items it copies, a
    digest of their ids, and whether it copies any.

    ``benchmark`` has ``item_id`` and ``text``. Documents and items without
    words match nothing; items without an id mark words but are not listed;
    repeated items count once. A benchmark larger than ``pass_bytes`` is taken
    in parts, with a pass over the documents for each.
    """
    keep = docs.columns if keep is None else keep
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    rows = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)],
                       F.col(text_col).alias("text"),
                       F.lit(None).cast("array<int>").alias("hit"),
                       F.lit(None).cast("array<string>").alias("items"))
    parts = _passes(items, pass_bytes)
    for n, part in enumerate(parts):
        rows = _one_pass(rows, [tuple(r) for r in part.collect()], last=n == len(parts) - 1)
        rows = rows if n == len(parts) - 1 else stored(rows)
    names = [F.col(f"k{i}").alias(c) for i, c in enumerate(keep)]
    return rows.select(*names, "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"))


def _one_pass(rows: DataFrame, items: list[tuple], last: bool) -> DataFrame:
    """Compare all documents with ``items``; found positions and items are
    carried along, and after the last pass turned into counts."""
    carried = [f for f in rows.schema if f.name.startswith("k")]
    schema = StructType([*carried] if last else [*rows.schema])
    if last:
        for name, kind in (("n_words", "long"), ("n_hit", "long"), ("n_items", "long"), ("items_sha256", "string")):
            schema = schema.add(name, kind)
    arrow = to_arrow(schema)

    def run(batches):
        index = BenchmarkIndex(items)
        for batch in batches:
            for part in pieces(batch):
                out = []
                for *own, text, before, known in zip(*(c.to_pylist() for c in part.columns)):
                    words = plain_words(text)
                    hit, found = index.match(words)
                    hit[before or []] = True
                    found = found.union(known or []) - {None}
                    if last:
                        digest = sha256(",".join(sorted(found)).encode()).hexdigest()
                        out.append((*own, len(words), int(hit.sum()), len(found), digest))
                    else:
                        out.append((*own, text, np.flatnonzero(hit).tolist(), sorted(found)))
                yield from arrow_rows(out, arrow)

    return rows.mapInArrow(run, schema)
