"""Near copies of embeddings against a comparison of all pairs, on small vectors
made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from adfunnel.llm import embedding_dedup
from adfunnel.llm.components import connect

SCHEMA = "vec_id long, embedding array<float>, label int, node int"


def all_pairs(table, least=0.95):
    """n_links and component of each id, by comparing everything."""
    good = {i: v for i, v in table if v and len(v) == 16 and None not in v and all(map(math.isfinite, v)) and any(v)}
    ids = sorted(good)
    x = np.array([good[i] for i in ids], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= least
    low = np.arange(len(ids))
    while True:
        new = np.array([low[row].min() for row in links])
        if (new == low).all():
            break
        low = new
    found = {i: (0, i, True) for i, _ in table}
    return found | {i: (int(links[n].sum()) - 1, ids[low[n]], low[n] == n) for n, i in enumerate(ids)}


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(8)
    rows = [rng.normal(size=16) for _ in range(150)]
    tight, loose = rng.normal(size=16), rng.normal(size=16)
    rows += [tight + 0.05 * rng.normal(size=16) for _ in range(120)]
    rows += [loose + 0.24 * rng.normal(size=16) for _ in range(120)]  # some pairs are linked, some not
    a, b = np.eye(16)[:2]
    rows += [a * math.cos(t / 4) + b * math.sin(t / 4) for t in range(20)]  # a chain: only neighbours are linked
    rows += [3.0 * rows[0], rows[1], rows[1], -rows[2]]
    ids = rng.permutation(len(rows)).tolist()
    odd = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] + [1.0] * 15), (904, []),
           (905, [1.0] * 5), (906, [math.inf] * 16)]
    return [(i, r.tolist()) for i, r in zip(ids, rows)] + odd


@pytest.mark.parametrize("window", [1024, 48])  # with the small one, sets are larger than a window
def test_equals_comparison_of_all_pairs(spark, table, window):
    frame = spark.createDataFrame([(*r, 0, 0) for r in table] + [(*table[3], 1, 1)], SCHEMA)
    search = embedding_dedup.Search(passes=24 if window < 100 else 6, window=window)
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.find_near_vectors(frame, search=search).collect()}
    assert got == all_pairs(table)


def test_tables_without_links(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.find_near_vectors(empty).collect() == []
    nothing = spark.createDataFrame([(1, None, 0, 0), (None, None, 0, 0)], SCHEMA)
    assert {tuple(r) for r in embedding_dedup.find_near_vectors(nothing).collect()} == {(1, 0, 1, True), (None, 0, None, True)}


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(100, 163)]
    edges = [(5, 3), (3, 5), (9, 5), (7, 7), (2, 40), (41, 40), *chain]
    found = {r["node"]: r["label"] for r in connect(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {3: 3, 5: 3, 9: 3, 7: 7, 2: 2, 40: 2, 41: 2} | {i: 100 for i in range(100, 164)}
    assert connect(spark.createDataFrame([], "a long, b long")).collect() == []
