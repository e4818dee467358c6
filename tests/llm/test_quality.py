"""The quality model against planted classes; the texts are made up."""

import random

import numpy as np

from stockroom.llm.quality import RULES, keep_good, learn_accuracies


def texts(rng, n):
    """Half of the texts are sentences, the others are spoilt in one of four ways."""
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    for i in range(n):
        w = [word() for _ in range(rng.randrange(30, 200))]
        sentences = " ".join(x + "." * (k % 9 == 8) for k, x in enumerate(w)) + "."
        spoilt = [sentences.upper().replace(" ", "!! "), sentences.replace(" ", "$$$ "), " | ".join(w),
                  " ".join(x for x in w for _ in range(5))]
        yield (i, sentences, 1) if i % 2 else (i, spoilt[i // 2 % 4], 0)


def test_learns_without_labels(table):
    rows = list(texts(random.Random(1), 600))
    kept = {r.doc_id for r in keep_good(table(rows, "doc_id long, text string, score long")).collect()}
    wrong = [i for i, _, good in rows if (i in kept) != good]
    assert len(wrong) <= 6


def test_missing_empty_and_repeated_rows(table):
    good = "A short text, written as people write. It has two sentences."
    rows = [(1, good), (1, good), (None, good), (2, None), (3, ""), (4, " \n"), (5, "word " * 3 + "and " * 200_000)]
    kept = keep_good(table(rows * 2, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept if r.text == good) == [0, 0, 1, 1, 1, 1]
    assert not {2, 3, 4} & {r.doc_id for r in kept}
    assert keep_good(table([], "doc_id long, text string")).count() == 0


def test_accuracies_follow_agreement():
    """Two rules agree, a third votes at random; the pair decides."""
    rng = np.random.default_rng(1)
    good = rng.random(5000) < 0.7
    vote = np.ones((5000, len(RULES)), int)
    for rule, right in enumerate((0.95, 0.95, 0.5)):
        vote[:, rule] = np.where(good == (rng.random(5000) < right), 1, 2)
    vote[:, 3:] = 0
    patterns, at, counts = np.unique(vote, axis=0, return_inverse=True, return_counts=True)
    found = learn_accuracies(patterns, counts.astype(float))[at.ravel()] > 0.5
    sure = vote[:, 0] == vote[:, 1]
    assert (found == good)[sure].mean() > 0.99
