"""Shuffling rows into shards of exact size."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import sharding


def check(found, rows, shards):
    """Every row is in one slot; slots have no gaps; shard sizes differ by one at most."""
    assert len(found) == rows
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(shards)}
    assert all(v == list(range(len(v))) for v in slots.values())
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("rows, partitions, piece_rows", [(1000, 7, 1 << 16), (1000, 7, 16), (3, 5, 1 << 16), (0, 2, 8)])
def test_sizes_and_slots(spark, rows, partitions, piece_rows):
    df = spark.range(0, rows, 1, partitions).withColumn("slot", F.lit("old"))
    found = sharding.shuffle_into_shards(df, 5, piece_rows=piece_rows)
    assert found.columns == ["id", "shard", "slot"]
    found = found.collect()
    check(found, rows, 5)
    assert sorted(r["id"] for r in found) == list(range(rows))


def test_same_seed_same_result(spark):
    df = spark.range(0, 500, 1, 4)
    first, again, other = (sorted(map(tuple, sharding.shuffle_into_shards(df, 3, seed=s).collect())) for s in (1, 1, 2))
    assert first == again != other


def test_nulls_and_equal_rows(spark):
    found = sharding.shuffle_into_shards(spark.createDataFrame([(None,)] * 40 + [("same",)] * 40, "key string"), 7).collect()
    check(found, 80, 7)
    assert sum(r["key"] is None for r in found) == 40


def test_any_arrangement_is_equally_likely():
    """Four rows in partitions of one and three, two shards of two: six arrangements."""
    before, often = np.array([0, 1, 4]), dict.fromkeys(itertools.combinations(range(4), 2), 0)
    for seed in range(6000):
        shard = []
        for partition, size in enumerate((1, 3)):
            column = sharding.pa.array([partition] * size)
            shard += next(sharding._dealt(iter([column]), [(0, 2, np.array([2, 2]))], before, seed)).field("shard").to_pylist()
        often[tuple(i for i in range(4) if shard[i] == 0)] += 1
    assert all(abs(n - 1000) < 150 for n in often.values())


def test_draws_from_many_rows(monkeypatch):
    """The way for more rows than numpy takes draws from the same distribution."""
    monkeypatch.setattr(sharding, "NUMPY_ROWS", 0)
    rng = np.random.default_rng(3)
    drawn = np.bincount([sharding.hypergeometric(rng, 6, 9, 5) for _ in range(20000)], minlength=6)
    exact = [math.comb(6, k) * math.comb(9, 5 - k) / math.comb(15, 5) for k in range(6)]
    assert np.abs(drawn / 20000 - exact).max() < 0.015
    assert 4.9e10 < sharding.hypergeometric(rng, 10 ** 11, 10 ** 11, 10 ** 11) < 5.1e10
    assert sharding.hypergeometric(rng, 3, 0, 3) == 3


def test_stored_documents(spark, tmp_path):
    rows = [(1, "aé", "x"), (2, None, "y"), (3, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.document_shards(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"),
                            ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int")]
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found.collect()} == {1: (11, 4186564548), 2: (8, 0), 3: (8, 0)}
