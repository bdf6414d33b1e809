"""Fill-in-the-middle forms against a plain version, token by token."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adfunnel.llm import fill_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Texts made up for the test: empty, white space only, marks, signs that
# patterns and replacements treat specially, and characters beyond 16 bits.
TEXTS = [None, "", " ", "\t\n ", "one", " one", "one ", "a <M> b", "a<b P> $1 \\ {2} (c", "naïve 😀 x y z",
         "word \x0b" * 30_000, " " * 100_000, "x" * 100_000, "line one\nline two\r\n\r\nline three"]
SCHEMA = "doc_id long, text string, output int, n int, _id int"


def plain(doc, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc, text, len(tokens), "plain", text, None, None
    p, m, s = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return doc, text, len(tokens), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return doc, text, len(tokens), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


@pytest.fixture(scope="module")
def docs():
    return [(i, t) for i, t in enumerate(TEXTS * 12)] + [(3, TEXTS[9]), (3, TEXTS[9]), (None, "no id here")]


def test_equals_plain_version(spark, docs):
    found = fill_middle.fill_in_middle(spark.createDataFrame([(*d, 1, 1, 1) for d in docs], SCHEMA))
    got = [tuple(r) for r in found.collect()]
    assert sorted(got, key=str) == sorted((plain(*d) for d in docs), key=str)
    assert {r[3] for r in got} == {"plain", "psm", "spm"}


def test_text_can_be_restored(spark, docs):
    found = fill_middle.fill_in_middle(spark.createDataFrame([(*d, 1, 1, 1) for d in docs], SCHEMA))
    back = found.select("text", fill_middle.restored(F.col("form"), F.col("output")).alias("back"))
    assert back.where(~F.col("text").eqNullSafe(F.col("back"))).count() == 0


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
