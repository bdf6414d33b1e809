"""Helpers shared by the text operators: words, hashes, reading and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from adfunnel.sources.fact_store import new_run_dir
from adfunnel.sources.tables import table_path

# Lower-cases A-Z and turns every other ASCII byte that is neither a letter nor
# a digit into a space. Bytes of non-ASCII characters stay, so such characters
# count as letters.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the folder that all executors share, and read again, so
    that several later steps can use it and a lost executor costs nothing.

    The table stays until that folder is cleared, as later steps need it."""
    path = new_run_dir(df.sparkSession, "step")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_words(text: str | None) -> list[bytes]:
    """Words without case and punctuation, as UTF-8; NULL has none."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def raw_words(text: str | None) -> list[bytes]:
    """Words as written, cut at ASCII white space, as UTF-8; NULL has none."""
    return text.encode().split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered for the most recent vocabulary."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def gram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring items, by its first position."""
    count = len(items) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    items = items.astype(np.uint64, copy=False)
    h = np.zeros(count, np.uint64)
    for i in range(n):
        h = h * np.uint64(0x9E3779B97F4A7C15) + items[i:i + count]
    return mix(h)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """One output row for each row of ``df``.

    ``make`` runs once per task and returns the function that turns a row's
    values into the output values. Rows pass in Arrow batches.
    """
    from pyspark.sql.types import StructType

    arrow = to_arrow(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for batch in batches:
            for part in pieces(batch):
                out = [row(*values) for values in zip(*(c.to_pylist() for c in part.columns))]
                yield from arrow_rows(out, arrow)

    # Names of the input do not matter to ``make``, and may repeat.
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))]).mapInArrow(run, schema)


def pieces(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batch in short runs, so that only a few texts exist as Python strings."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def to_arrow(schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def arrow_rows(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
