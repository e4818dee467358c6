"""Vector links against the cosines of all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockroom.llm import vector_duplicates as vd

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows):
    """id -> (links, component) over all pairs of sound rows with equal labels."""
    unit = {}
    for i, v, label in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v):
            unit[i] = (label, np.asarray(v, np.float32).astype(float) / np.linalg.norm(np.asarray(v, np.float32).astype(float)))
    ids = sorted(unit)
    pairs = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if unit[a][0] == unit[b][0]
             and len(unit[a][1]) == len(unit[b][1]) and unit[a][1] @ unit[b][1] >= vd.SIMILARITY]
    at, n = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    for a, b in pairs:
        n[a] += 1
        n[b] += 1
    for _ in range(60):
        for a, b in pairs:
            at[a] = at[b] = min(at[a], at[b])
    return {i: (n[i], at[i]) for i in at}


def made(seed, clusters, spread):
    rng = np.random.default_rng(seed)
    rows = []
    for size in clusters:
        middle = rng.standard_normal(48)
        for _ in range(size):
            v = middle + spread * rng.standard_normal(48)
            rows.append((len(rows), [float(x) for x in np.float32(v)], int(rng.integers(2))))
    return rows


@pytest.mark.parametrize("finer", [False, True])
def test_equals_all_pairs(table, monkeypatch, finer):
    if finer:
        monkeypatch.setattr(vd, "cells_for", lambda *a: (3, 13))
    rows = made(4, [80, 20, *[2] * 60, *[1] * 150], 0.2)
    rows += [(1000, rows[0][1], rows[0][2]), (1001, rows[0][1], rows[0][2]), (1002, None, 1), (1003, [], 1),
             (1004, [0.0] * 48, 1), (1005, [None] + [1.0] * 47, 1), (1006, [float("nan")] * 48, 1),
             (1007, rows[0][1], None), (1008, [1.0, 2.0], 1), (1009, [2.0, 4.0], 1), (1010, [float("inf")] * 48, 1)]
    got = {r.id: (r.n_links, r.component_id) for r in vd.vector_duplicates(table(rows, SCHEMA)).collect()}
    want = brute(rows)
    assert got.keys() == want.keys()
    missed = sum(want[i][0] - got[i][0] for i in want)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert missed <= 0.003 * sum(n for n, _ in want.values())
    assert sum(got[i][1] != want[i][1] for i in want) <= 2


def test_recall_on_a_large_label(spark):
    """12,000 vectors of one label, a third of them in pairs about as similar as is asked for."""
    rng = np.random.default_rng(12)
    vectors = rng.standard_normal((12_000, 48))
    vectors[:2000] = vectors[2000:4000] + 0.36 * rng.standard_normal((2000, 48))
    vectors = np.float32(vectors)
    rows = spark.createDataFrame(pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors),
                                           "label": np.zeros(len(vectors), np.int32)}))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = sum(int((unit[i:i + 1000] @ unit.T >= vd.SIMILARITY).sum()) for i in range(0, len(unit), 1000)) - len(unit)
    got = vd.vector_duplicates(rows).agg(F.sum("n_links")).first()[0]
    assert want > 1000 and vd.cells_for(len(vectors), vd.SIMILARITY)[0] > 0
    assert 0.99 * want <= got <= want


def test_no_rows_and_rows_without_an_id(table):
    assert vd.vector_duplicates(table([], SCHEMA)).count() == 0
    rows = vd.vector_duplicates(table([(None, [1.0], 1), (4, [1.0], 1)], SCHEMA)).collect()
    assert sorted((r.id or 0, r.n_links, r.component_id) for r in rows) == [(0, 0, None), (4, 0, 4)]


def test_more_vectors_make_finer_cells():
    assert vd.cells_for(100, 0.93) == (0, 1)
    sides, tables = vd.cells_for(10_000_000, 0.93)
    assert sides > 3 and tables > 10
    assert vd.WINDOWS // 2 < vd.least_count() < vd.WINDOWS
