"""Packing tokenised examples into training sequences of a fixed length.

Every sequence has limits on three resources: tokens, segments (pieces of
examples) and loss-bearing tokens. The dot-product heuristic of vector bin
packing fills one sequence at a time: of the waiting pieces that fit, it takes
the one whose demands agree best with what the sequence has left. When none
fits, the best piece is cut so that it fills the sequence exactly.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.llm.common import arrow_rows, pieces, to_arrow

SEQUENCE_TOKENS = 2048
# Most pieces in one sequence.
SEQUENCE_SEGMENTS = 128
# Pieces that wait for a place in each task.
WAITING = 512
END_OF_TEXT = 1

# How the byte-level vocabulary cuts text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _encoding(ranks: bytes, added: tuple[tuple[str, int], ...]):
    import tiktoken

    table = {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=table, special_tokens=dict(added))


class Packer:
    """Places examples in sequences, cutting them where that fills a sequence.

    ``limits`` are the tokens, segments and loss-bearing tokens of a sequence.
    Placed pieces are (example, start in the example, length, sequence, offset).
    The tokens of an example bear loss in even proportion.
    """

    def __init__(self, limits: tuple[int, int, int], waiting: int = WAITING):
        self.limits = np.array(limits, float)
        self.waiting = waiting
        self.sizes = np.zeros((0, 3))
        self.known: list[tuple] = []
        self.sequence = 0

    def add(self, tokens: int, loss: int, example) -> Iterator[tuple]:
        """Take an example; gives the pieces that have got their place."""
        start, whole, share = 0, int(self.limits[0]), loss / max(tokens, 1)
        while tokens - start >= whole and share * whole <= self.limits[2]:
            yield example, start, whole, self.sequence, 0
            self.sequence += 1
            start += whole
        if tokens > start:
            self.sizes = np.vstack((self.sizes, (tokens - start, 1, (tokens - start) * share)))
            self.known.append((example, start))
        while len(self.known) >= self.waiting:
            yield from self._fill()

    def flush(self) -> Iterator[tuple]:
        while self.known:
            yield from self._fill()

    def _fill(self) -> Iterator[tuple]:
        """Fill one sequence from the waiting pieces."""
        room, placed = self.limits.copy(), []
        waits = np.ones(len(self.known), bool)
        while room[0] >= 1 and room[1] >= 1 and waits.any():
            tokens, loss = self.sizes[:, 0], self.sizes[:, 2]
            # Tokens of each piece that the sequence can still take.
            most = np.where(loss > 0, room[2] * tokens / np.maximum(loss, 1e-9), room[0])
            length = np.floor(np.minimum(np.minimum(tokens, room[0]), most + 1e-6)) * waits
            fits = length == tokens
            choice = fits if (fits & waits).any() else length >= 1
            if not choice.any():
                break
            # Demands and room are shares of the limits, so that the resources compare.
            match = (self.sizes / self.limits) @ (room / self.limits)
            best = int(np.where(choice & waits, match, -1).argmax())
            example, start = self.known[best]
            size, share = int(length[best]), loss[best] / tokens[best]
            placed.append((example, start, size))
            room -= (size, 1, size * share)
            waits[best] = not fits[best]
            self.known[best] = (example, start + size)
            self.sizes[best] -= (size, 0, size * share)
        self.sizes = self.sizes[waits]
        self.known = [k for k, w in zip(self.known, waits) if w]
        yield from self._without_padding(placed)

    def _without_padding(self, placed: list[tuple]) -> Iterator[tuple]:
        """A full sequence as it is, a short one cut into sequences whose lengths
        are powers of two."""
        left = sum(p[2] for p in placed)
        room, offset = left if left == self.limits[0] else 1 << left.bit_length() - 1, 0
        for example, start, length in placed:
            while length:
                size = min(length, room - offset)
                yield example, start, size, self.sequence, offset
                start, length, left, offset = start + size, length - size, left - size, offset + size
                if offset == room:
                    self.sequence += 1
                    room, offset = 1 << max(left, 1).bit_length() - 1, 0


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   tokens: int = SEQUENCE_TOKENS, segments: int = SEQUENCE_SEGMENTS,
                   loss: int | None = None) -> DataFrame:
    """One row per piece of a document: where it starts in the document's
    tokens, its length and checksum, the document's token count, and the
    sequence and offset where it lies.

    ``vocabulary`` is a rank file of a byte-level vocabulary, by default
    ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR; only the driver reads it. Tokens
    that were added to the vocabulary, such as ``<|endoftext|>``, are taken from
    the .json file of the same name, if there is one, and are one token where a
    text spells them out. Every
    document ends with ``END_OF_TEXT``, so a NULL or empty text is one token.
    All tokens of a document bear loss. Each task packs the documents of its own
    partition. A sequence that remains short, as a task's last one, is cut into
    sequences whose lengths are powers of two, which need no padding.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    added, described = (), os.path.splitext(path)[0] + ".json"
    whole = docs.sparkSession.sparkContext.broadcast(None)
    if os.path.exists(described):
        with open(described, encoding="utf-8") as f:
            whole = docs.sparkSession.sparkContext.broadcast(f.read())
        added = tuple((t["content"], t["id"]) for t in json.loads(whole.value)["added_tokens"])
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"{id_col} {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long")
    arrow = to_arrow(StructType.fromDDL(schema))
    limits = (tokens, segments, loss or tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer, first = _encoding(ranks.value, added), Packer(limits), None

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:
                # The fast encoder gives up on white space of about a million characters.
                if whole.value is None:
                    raise
                from tokenizers import Tokenizer

                return Tokenizer.from_str(whole.value).encode(text, add_special_tokens=False).ids

        def placed(found: Iterator[tuple]) -> list[tuple]:
            return [(doc, start, length, zlib.crc32(ids[start:start + length].tobytes()), len(ids),
                     first + sequence, offset)
                    for (doc, ids), start, length, sequence, offset in found]

        for batch in batches:
            for part in pieces(batch):
                out = []
                for doc, text, task in zip(*(c.to_pylist() for c in part.columns)):
                    first = task << 36 if first is None else first
                    ids = np.array([*encode(text or ""), END_OF_TEXT], "<u4")
                    out += placed(packer.add(len(ids), len(ids), (doc, ids)))
                yield from arrow_rows(out, arrow)
        if first is not None:
            yield from arrow_rows(placed(packer.flush()), arrow)

    return docs.select(id_col, text_col, F.spark_partition_id().cast("long")).mapInArrow(run, schema)
