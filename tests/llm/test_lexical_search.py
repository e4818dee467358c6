"""Ranked search against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import pytest

from stockroom.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plainly_ranked(docs, queries, best=10):
    """Every document's score for every query, by the formula."""
    found = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    count, length = len(found), sum(c.total() for _, c in found)
    held = Counter(w for _, c in found for w in c)
    out = []
    for query in sorted({q for q, _ in queries}):
        wanted = {w for q, t in queries if q == query for w in terms(t)}
        scores = []
        for i, c in found:
            m = 10 + 90 * c.total() * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m)) for w in wanted if w in c)
            scores += [(-score, i)] if score > 0 else []
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return out


def corpus(seed, docs, words):
    """Made-up texts over a small vocabulary, some words far more frequent than others."""
    rng = random.Random(seed)
    word = [f"w{k}" for k in range(words)]
    chance = [1 / (k + 1) for k in range(words)]
    return [(i, " ".join(rng.choices(word, chance, k=rng.choice([1, 5, 40, 300])))) for i in range(docs)]


def ranked(spark, docs, queries, **how):
    docs, queries = (spark.createDataFrame(rows, "id long, text string") for rows in (docs, queries))
    return sorted(map(tuple, lexical_search.rank_documents(docs, queries, **how).collect()))


@pytest.fixture
def small_parts(monkeypatch):
    """Many indexes in each task, many groups of queries, many blocks in a list."""
    for name, value in {"INDEX_BYTES": 5000, "WEIGHTS": 2000, "QUERY_TERMS": 60, "INDEX_TERMS": 50, "BLOCK": 3}.items():
        monkeypatch.setattr(lexical_search, name, value)


def test_equals_plain_scores(spark):
    docs, queries = corpus(1, 600, 400), corpus(2, 25, 400)
    assert ranked(spark, docs, queries) == plainly_ranked(docs, queries)


def test_many_small_indexes(small_parts):
    docs, queries = corpus(3, 500, 150), corpus(4, 12, 150)
    column = lexical_search.pa.array([t for _, t in docs])
    batches = [lexical_search.pa.RecordBatch.from_arrays([lexical_search.pa.array([i for i, _ in docs]), column], ["id", "text"])]
    hashes = [lexical_search.np.unique(lexical_search.words(next(lexical_search.slices(lexical_search.pa.array([t])))).hash)
              for _, t in queries]
    every = lexical_search.np.unique(lexical_search.np.concatenate(hashes))
    group = lexical_search.Queries([i for i, _ in queries], every, [lexical_search.np.searchsorted(every, h) for h in hashes])
    counted = {t: n for b in lexical_search._counts(iter([b.select(["text"]) for b in batches]), every)
               for t, n in zip(*(c.to_pylist() for c in b.columns))}
    weight = [math.floor(1000 * math.log((2 * counted[-1] + 2) / (2 * counted.get(t, 0) + 1))) for t in range(len(every))]
    known = lexical_search.Corpus(counted[-1], counted[-2], lexical_search.np.array(weight))
    found = next(lexical_search._search(iter(batches), group, known, 10)).to_pylist()
    rows = sorted((group.ids[r["query"]], -r["score"], r["id"]) for r in found)
    assert rows == [(q, -s, i) for q, _, i, s in plainly_ranked(docs, queries)]


def test_odd_rows(spark):
    docs = [(5, "Apple PIE"), (3, "apple pie"), (3, "apple pie"), (None, "apple"), (7, None), (8, ""), (9, "—"), (1, "apple " * 30000),
            (2, "Äpfel"), (4, "äpfel")]
    queries = [(1, "apple"), (1, "PIE"), (1, "apple"), (2, None), (3, ""), (4, "Äpfel"), (5, "unknown")]
    assert ranked(spark, docs, queries) == plainly_ranked(docs, queries)
    assert ranked(spark, docs, queries, best=1) == plainly_ranked(docs, queries, 1)


def test_nothing_to_search(spark):
    assert ranked(spark, [], [(1, "apple")]) == ranked(spark, [(1, "apple")], []) == []


def test_stored_items(spark, small):
    found = lexical_search.benchmark_rankings(spark, small)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    docs, items = (spark.read.parquet(f"{small}/{t}.parquet").select(i, "text").collect()
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, found.collect())) == plainly_ranked(docs, items)
