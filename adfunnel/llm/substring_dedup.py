"""Passages that also stand earlier in the corpus.

A passage is repeated where a window of words occurs a second time. Comparing
all windows of a corpus would shuffle it many times over, so it is narrowed
down first: every window contains an anchor, the smallest hash among its short
word runs, and equal windows have equal anchors. Only texts with an anchor that
occurs elsewhere are looked at again, and of these only the windows around such
anchors are compared. Whole copies of a text are recognised by its digest.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.common import WordHashes, gram_hashes, map_rows, raw_words, stored
from adfunnel.operators.joins import broadcast_if_bounded

WINDOW = 20
# Words in the runs from which anchors are chosen.
GRAM = 8


def anchors(words: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of a text, by the window's start, and where it stands."""
    grams = gram_hashes(words, gram).view(np.int64)
    run = window - gram + 1
    if len(grams) < run:
        return grams[:0], grams[:0]
    at = np.lib.stride_tricks.sliding_window_view(grams, run).argmin(axis=1)
    at += np.arange(len(at))
    return grams[at], at


def remaining_words(words: list[bytes], starts: list[int], window: int) -> list[bytes]:
    """The words outside the windows that begin at ``starts``."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.array(starts, np.int64) + window, -1)
    return [w for w, covered in zip(words, np.cumsum(change[:-1])) if not covered]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per document: its id, its number of words, how many of them lie
    in a window that also starts earlier, and a digest of the other words.

    Earlier means in a document with a smaller id, or further ahead in the same
    document. Rows with the same id count as one document, so repeated rows do
    not remove each other; rows without an id come first. NULL has no words, and
    a text shorter than a window loses none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("id", "text"))

    def scan():
        hashes = WordHashes()

        def row(doc, text, key):
            words = raw_words(text)
            anchor, at = anchors(hashes.of(words), window)
            # Neighbouring windows mostly share an anchor, which counts once.
            once = np.diff(at, prepend=-1) != 0
            return doc, key, len(words), sha256(b" ".join(words)).hexdigest(), anchor[once].tolist()
        return row

    scanned = stored(map_rows(texts, scan, f"id {kind}, key long, n_words long, kept_sha256 string, anchors array<long>"))
    # All windows of a copy start earlier, in the first text with the same words,
    # so only that one is looked at again.
    place = F.struct(F.col("id").isNotNull().alias("known"), F.col("id").alias("id"))
    copied = scanned.where(F.col("n_words") >= window).groupBy("kept_sha256").agg(
        F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest").select("kept_sha256", "earliest")
    scanned = scanned.join(broadcast_if_bounded(copied), "kept_sha256", "left").withColumn(
        "copy", F.coalesce(place > F.col("earliest"), F.lit(False))).drop("earliest")
    found = scanned.where("NOT copy").select("key", F.explode("anchors").alias("anchor"))
    repeated = found.groupBy("anchor").count().where("count > 1").select("anchor")
    known = found.join(repeated, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("known"))
    candidates = stored(texts.join(known, "key").dropDuplicates(["key"]))

    def cut():
        hashes = WordHashes()

        def row(doc, key, text, known):
            words = hashes.of(raw_words(text))
            starts = np.flatnonzero(np.isin(anchors(words, window)[0], np.array(known, np.int64)))
            return doc, key, gram_hashes(words, window)[starts].view(np.int64).tolist(), starts.tolist()
        return row

    windows = map_rows(candidates.select("id", "key", "text", "known"), cut,
                       f"id {kind}, key long, hashes array<long>, starts array<int>")
    windows = windows.select("id", "key", F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select(
        "key", F.col("w.hashes").alias("hash"), F.struct("id", F.col("w.starts").alias("start")).alias("place"))
    first = windows.groupBy("hash").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = windows.join(first.select("hash", "first"), "hash").where("place > first").groupBy("key").agg(
        F.collect_list("place.start").alias("starts"))

    def remove():
        def row(key, text, starts):
            words = raw_words(text)
            left = remaining_words(words, starts, window)
            return key, len(words) - len(left), sha256(b" ".join(left)).hexdigest()
        return row

    changed = map_rows(candidates.select("key", "text").join(again, "key"), remove,
                       "key long, removed long, left_sha256 string")
    return scanned.drop("anchors").join(changed, "key", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(F.col("copy"), F.lit(sha256(b"").hexdigest())).otherwise(F.coalesce("left_sha256", "kept_sha256"))
        .alias("kept_sha256"))
