"""Leaked benchmark items against a search of every text for every item; the texts are made up."""

import random

import pytest

from stockroom.llm import benchmark_leaks
from stockroom.llm.benchmark_leaks import drop_leaks, find_leaks, split_items


def corpus():
    """Items, documents, and which document gives away which items."""
    rng = random.Random(4)
    common = [f"c{k}" for k in range(30)]
    word = lambda: rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(5000)}"
    items = [(k, " ".join(word() for _ in range(rng.choice((3, 12, 40, 150))))) for k in range(60)]
    docs, leaked = [], set()
    for d in range(200):
        text = [word() for _ in range(rng.randrange(400))]
        for k in rng.sample(range(60), rng.choice((0, 0, 1, 2))):
            own = items[k][1].split()
            if len(own) > 20 and d % 3 == 0:  # some words changed
                for _ in range(len(own) // 12):
                    own[rng.randrange(len(own))] = word()
            at = rng.randrange(len(text) + 1)
            text[at:at] = [", ".join(own).upper() if d % 5 == 0 else " ".join(own)]
            leaked.add((d, k))
        docs.append((d, " ".join(text)))
    return items, docs, leaked


@pytest.mark.parametrize("index_words", [200_000, 100])
def test_finds_every_copy(table, monkeypatch, index_words):
    monkeypatch.setattr(benchmark_leaks, "INDEX_WORDS", index_words)
    items, docs, leaked = corpus()
    docs = table(docs, "doc_id long, text string")
    parts = split_items(table(items, "item_id long, text string"))
    got = {(r.id, r.item_id) for r in find_leaks(docs, parts).collect()}
    short = {k for k, text in items if len(text.split()) == 3}
    assert leaked - got == set()
    assert {k for _, k in got - leaked} <= short  # three frequent words also meet by chance
    kept = {r.doc_id for r in drop_leaks(docs, parts).collect()}
    assert kept == set(range(200)) - {d for d, _ in got}


def test_question_without_its_answer_is_no_leak(table):
    question, answer = " ".join(f"q{k}" for k in range(20)), "it was the blue one"
    items = table([(1, question, answer)], "item_id long, question string, answer string")
    docs = table([(1, f"{question} {answer}"), (2, f"{question} nobody ever knew of any"), (3, answer)],
                 "doc_id long, text string")
    assert [r.id for r in find_leaks(docs, items).collect()] == [1]


def test_odd_rows(table):
    text = "the only question is whether it works at all"
    items = split_items(table([(1, text), (1, text), (2, None), (3, ""), (None, text)], "item_id long, text string"))
    docs = table([(1, text, 5), (1, text, 5), (None, text, 5), (2, None, 5), (3, "", 5)],
                 "doc_id long, text string, item_id long")
    got = sorted((r.id or 0, r.item_id or 0) for r in find_leaks(docs, items).collect())
    assert got == [(0, 0), (0, 1), (1, 0), (1, 0), (1, 1), (1, 1)]
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [2, 3]
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), items).count() == 0
