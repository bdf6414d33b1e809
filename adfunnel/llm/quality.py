"""Text quality from how well known good and bad text compress a document.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A document is compressed with both; the more the good one
helps, the better the text. The difference of the two sizes, divided by their
sum, is turned into a probability by a monotone calibration on labelled
documents that the dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.common import map_rows, stored

# Bytes that are compressed at a time. Short pieces keep the dictionaries in
# play over the whole length of a text.
PIECE = 1024
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
# Most labelled documents of each class that the dictionaries, and likewise the
# calibration, are built from.
TRAINING_ROWS = 3000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the calibration as points of a
    rising line from size difference to probability."""

    bad: bytes
    good: bytes
    differences: tuple[float, ...] = (0.0,)
    scores: tuple[float, ...] = (0.5,)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self):
        import zstandard

        made = []
        for data in (self.bad, self.good):
            known = zstandard.ZstdCompressionDict(data or b" " * 8)
            known.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
        return made

    def difference(self, text: str | None) -> float:
        """From -1 to 1, higher for better text; 0 for NULL and empty texts."""
        data = (text or "").encode()
        parts = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
        bad, good = (sum(len(c.compress(p)) for p in parts) for c in self._compressors)
        return (bad - good) / max(bad + good, 1)

    def score(self, text: str | None) -> float:
        return float(np.interp(self.difference(text), self.differences, self.scores))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def rising_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The non-decreasing step function of x that is closest to y, as points.

    Neighbouring values are pooled until the means rise; one example of either
    outcome is added to each pool, so that no score is exactly 0 or 1."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # weighted sum of y, weight, weighted sum of x
    for a, b, w in zip(x[order].tolist(), y[order].tolist(), weight[order].tolist()):
        pools.append([b * w, w, a * w])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    scores = np.maximum.accumulate([(s + 1) / (n + 2) for s, n, _ in pools])
    return tuple(t / n for _, n, t in pools), tuple(scores.tolist())


def _chosen(labels: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """(id, label, build) of up to ``rows`` labelled documents of each class for the
    dictionaries and as many for the calibration, in an order by hash of the id."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("h")).distinct()
    build = F.pmod("h", F.lit(2)) == 0
    parts = [known.where((build == F.lit(b)) & (F.col("label") == label)).orderBy("h", "id").limit(rows)
             for b in (True, False) for label in (0, 1)]
    return reduce(DataFrame.unionByName, parts).select("id", "label", build.alias("build"))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from the texts of labelled documents, 1 being good and 0 bad.

    The rows are chosen in the table of labels, so that one pass over ``docs``
    fetches their texts, whole, and nothing else moves. Both the texts and the
    model are as large for a large corpus as for a small one. Labels without a
    document or a text do not count. Without labelled texts every score is 0.5.
    """
    # At most four times ``rows`` ids.
    chosen = F.broadcast(_chosen(labels, id_col, label_col, rows))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
                   .join(chosen, "id").select("text", "label", "build"))
    samples: tuple[list[bytes], list[bytes]] = ([], [])
    for text, label in texts.where("build").select("text", "label").orderBy("label", "text").toLocalIterator():
        data = text.encode()
        samples[label].extend(data[i:i + PIECE] for i in range(0, len(data), PIECE))
    model = QualityModel(*map(_dictionary, samples))
    found = map_rows(texts.where("NOT build").select("text", "label"),
                     lambda: lambda text, label: (model.difference(text), label), "difference double, label int").collect()
    if not found:
        return model
    x, y = np.array([r[0] for r in found]), np.array([r[1] for r in found])
    # Classes were sampled alike; their weights restore the shares they have among all labels.
    shares = {r[0]: r[1] for r in labels.groupBy(F.col(label_col).cast("int")).count().collect()}
    weight = np.array([shares[label] / (y == label).sum() for label in y.tolist()])
    return QualityModel(model.bad, model.good, *rising_line(x, y, weight / weight.min()))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None,
                  text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every document (all by default) and ``score``,
    the probability that its text is good. Only the text counts; NULL and empty
    texts get the score of a document that neither dictionary helps."""
    keep = docs.columns if keep is None else keep
    columns = [F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)]
    rows = docs.select(*columns, F.col(text_col).alias("text"))
    schema = ", ".join([f"k{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)] + ["score double"])
    scored = map_rows(rows, lambda: lambda *v: (*v[:-1], model.score(v[-1])), schema)
    return scored.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "score")
