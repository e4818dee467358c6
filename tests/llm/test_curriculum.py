"""Mixing by schedule: targets, sizes and times against plain Python."""

import random
from collections import defaultdict

import pytest

from stockroom.llm.curriculum import WEIGHTS, default_schedule, mix_by_schedule, training_order

SCHEMA = "doc_id long, text string, source string, size int"


def plain_targets(sizes, weights, share=1.5, repeats=2):
    target, rest, free = {}, share * sum(sizes.values()), dict(weights)
    while free:
        rate = rest / sum(free.values())
        full = [s for s in free if free[s] * rate > repeats * sizes[s]]
        if not full:
            return target | {s: w * rate for s, w in free.items()}
        for s in full:
            target[s] = repeats * sizes[s]
            rest -= target[s]
            del free[s]
    return target


def made(n=900):
    rng = random.Random(1)
    names = ["a", "B", "é", "z", None, "b"]
    rows = []
    for i in range(n):
        source = names[0] if i % 3 == 0 else rng.choice(names)
        rows.append((i, " \n".join("w" * rng.randrange(1, 9) for _ in range(rng.randrange(40))), source, 7))
    return rows + [(n, None, "a", 7), (n + 1, "", None, 7), (n, None, "a", 7)]


def test_every_source_meets_its_target(table):
    rows = made()
    docs = table(rows, SCHEMA)
    got = mix_by_schedule(docs, default_schedule(docs)).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.places)
        target[r.source] = r.target
        assert len(r.places) <= 2 and all(0 <= p <= 1 for p in r.places)
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = plain_targets(sizes, {s: WEIGHTS[k % 3] for k, s in enumerate(names)})
    assert sum(want.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in names:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 40
    assert all(r.source_size == sizes[r.source] for r in got)
    by_id = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert all(r.size == by_id[r.id] for r in got)
    again = {(r.id, tuple(r.places)) for r in mix_by_schedule(docs.repartition(5), default_schedule(docs)).collect()}
    assert again == {(r.id, tuple(r.places)) for r in got}


def test_words_arrive_as_the_schedule_asks(table, spark):
    rows = [(i, "one two three four", "ab"[i % 2], 0) for i in range(4000)]
    schedule = spark.createDataFrame([("a", [0.0, 2.0, 0.0]), ("b", [1.0, 1.0])], "source string, points array<double>")
    order = training_order(mix_by_schedule(table(rows, SCHEMA), schedule, share=1.0)).collect()
    assert [r.place for r in order] == sorted(r.place for r in order)
    a, b = ([r.place for r in order if r.source == s] for s in "ab")
    assert len(a) == len(b) == 2000
    # Source a rises to its peak at half time and falls again, b comes evenly.
    assert sum(p < 0.25 for p in a) == pytest.approx(250, abs=3)
    assert sum(p < 0.5 for p in a) == pytest.approx(1000, abs=3)
    assert sum(p < 0.25 for p in b) == pytest.approx(500, abs=3)


def test_no_rows_and_a_source_without_schedule(table, spark):
    none = table([], SCHEMA)
    assert mix_by_schedule(none, default_schedule(none)).count() == 0
    schedule = spark.createDataFrame([("a", [1.0, 1.0])], "source string, points array<double>")
    got = mix_by_schedule(table([(1, "x y", "a", 0), (2, "x", "q", 0)], SCHEMA), schedule, share=9.0).collect()
    assert {r.id: len(r.places) for r in got} == {1: 2, 2: 0}
