"""Mergeable document fingerprints: threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range. It
grows with the text, so two sketches estimate how much of one text lies in the
other even when their lengths are very unequal, and the sketch of a merged
collection follows from the sketches of its members.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.llm.common import arrow_rows, mix, pieces, to_arrow

# Code points in a shingle; hashing doubles the length, so a power of two.
SHINGLE = 16
# A sketch keeps one in this many hashes; a power of two.
SCALE = 32


def retained(hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes that a sketch keeps: those below the threshold, or the
    smallest one if there are none."""
    kept = hashes[hashes < np.uint64(2**64 // SCALE)]
    return np.unique(kept) if len(kept) or not len(hashes) else hashes.min(keepdims=True)


def sketch(text: str) -> np.ndarray:
    """Sorted retained hashes of ``text``, as 64-bit integers.

    Only the empty text has an empty sketch. A text shorter than a shingle is
    one shingle."""
    h = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(h):
        return np.empty(0, np.uint64)
    if len(h) < SHINGLE:
        # No character has this number, so only equal texts become equal.
        h = np.pad(h, (0, SHINGLE - len(h)), constant_values=2**32 - 1)
    step, factor = 1, 0x9E3779B97F4A7C15
    while step < SHINGLE:
        h = h[:-step] * np.uint64(factor) + h[step:]
        factor = factor * factor % 2**64
        step *= 2
    return retained(mix(h + np.uint64(step)))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller sketch that the other one has too, from 0 to 1;
    two empty sketches are alike, an empty and a filled one are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def to_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def merge(*fingerprints: str) -> str:
    """Fingerprint of a collection from those of its members."""
    return to_text(retained(np.concatenate([from_text(f) for f in fingerprints])))


def _in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in runs of neighbouring ids, each run sorted by descending id
    within one partition and closed by a copy of the row that follows it.

    Only the runs' bounds and first ids, one each per shuffle partition, pass
    through the driver; each text is shuffled once.
    """
    spark = docs.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("at"))
    at = rows.select(F.col("at").cast("double").alias("key"), "at")
    bounds = sorted(set(at.approxQuantile("key", [i / runs for i in range(1, runs)], 0.2 / runs)))
    bounds = bounds or [0.0]
    cut = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="key", outputCol="run")
    heads = cut.transform(at).groupBy("run").agg(F.max("at").alias("at")).orderBy(F.desc("run")).collect()
    if not heads:
        return rows.select("id", "text", F.lit(0).alias("run"), F.lit(False).alias("copy"))
    follows = [(h["at"], int(before["run"])) for before, h in zip(heads, heads[1:] + heads[:1])]
    firsts = F.broadcast(spark.createDataFrame(follows, "at long, before int"))
    placed = cut.transform(rows.withColumn("key", F.col("at").cast("double"))).join(firsts, "at", "left")
    own = F.struct(F.col("run").cast("int").alias("run"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("before").alias("run"), F.lit(True).alias("copy"))
    both = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return (placed.select("id", "text", "at", F.explode(both).alias("_"))
            .select("id", "text", "at", "_.run", "_.copy")
            .repartitionById(len(bounds) + 1, F.col("run"))
            .sortWithinPartitions("run", "copy", F.desc("at"), "text")
            .select("id", "text", "run", "copy"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document and of an edited text, with likenesses.

    The edited text has the last half of the document (rounded down) replaced
    by as many first characters of the next document, by descending id; after
    the last comes the first. Rows with the same id are ordered by text, rows
    without an id come last. A NULL text counts as empty. ``near_edited`` and
    ``near_next`` compare a document's sketch with those of its edited text and
    of the next document.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"{id_col} {kind}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    arrow = to_arrow(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in pieces(batch):
                out = []
                for doc, text, at, copy in zip(*(c.to_pylist() for c in part.columns)):
                    own = sketch(text)
                    if last and last[3] == at and not last[4]:
                        before, old, kept = last[:3]
                        half = len(old) // 2
                        edited = old[:len(old) - half] + text[:half]
                        changed = sketch(edited)
                        out.append((before, len(old), sha256(edited.encode()).hexdigest(), to_text(kept),
                                    to_text(changed), containment(kept, changed), containment(kept, own)))
                    last = doc, text, own, at, copy
                yield from arrow_rows(out, arrow)

    return _in_order(docs, id_col, text_col).mapInArrow(run, schema)
