"""Near duplicates against all pairs compared in plain Python; the texts are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from stockroom.llm import near_duplicates as nd
from stockroom.llm.near_duplicates import near_duplicates


def shingle_set(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    """id -> (class, links) by comparing every two rows."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    at, links = {i: i for i, _ in sets}, {i: 0 for i, _ in sets}
    pairs = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[k + 1:]
             if x and y and len(x & y) >= 0.8 * len(x | y) - 1e-9]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in pairs:
            at[a] = at[b] = min(at[a], at[b])
    return {i: (at[i], links[i]) for i, _ in sets}


def test_equals_brute_force_with_copies_and_large_groups(table):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    rows, at = [], 0
    for group, (size, length) in enumerate([(150, 60), (40, 200), (6, 30), *[(3, 80)] * 12, *[(1, 50)] * 60]):
        base = [word() for _ in range(length)]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(length)] = word()
            rows.append((at, " ".join(text)))
            at += 1
    rows += [(at, rows[0][1]), (at + 1, rows[0][1].upper() + "!"), (at + 2, "One, two"), (at + 3, "one two."),
             (at + 4, ""), (at + 5, None), (at + 6, " ?!")]
    got = {r.id: (r.class_id, r.n_links) for r in near_duplicates(table(rows, "doc_id long, text string")).collect()}
    want = brute(rows)
    assert got.keys() == want.keys()
    missed = sum(want[i][1] for i in want) - sum(got[i][1] for i in got)
    assert 0 <= missed <= 0.005 * sum(n for _, n in want.values())
    assert sum(got[i][0] != want[i][0] for i in want) <= 2


def test_repeated_rows_missing_ids_and_clashing_columns(table):
    text = "a text that stands here more than once"
    rows = [(1, text, 5), (1, text, 5), (None, text, 5), (2, text, 6), (3, None, 7)]
    found = near_duplicates(table(rows, "doc_id long, text string, class_id long"))
    got = sorted((r.id or 0, r.class_id, r.n_links) for r in found.collect())
    assert got == [(0, None, 0), (1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)]


def test_no_rows(table):
    assert near_duplicates(table([], "doc_id long, text string")).count() == 0


def test_links_at_the_threshold_are_found(table):
    """Each pair of texts shares 80 to 82% of its shingles."""
    rng, rows = random.Random(8), []
    for i in range(1500):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(94)]
        changed = list(words)
        changed[-10:] = [f"x{rng.randrange(10 ** 6)}" for _ in range(10)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    a, b = shingle_set(rows[0][1]), shingle_set(rows[1][1])
    assert 0.8 <= len(a & b) / len(a | b) < 0.82
    found = near_duplicates(table(rows, "doc_id long, text string")).agg(F.sum("n_links")).first()[0]
    assert 0.985 * 3000 <= found <= 3000


def test_a_chain_is_not_compared_all_with_all(table):
    """Each text shares most of its words with the next few, and none with those further on."""
    words = [f"w{i}" for i in range(4000)]
    rows = [(i, " ".join(words[4 * i:4 * i + 100])) for i in range(900)]
    docs = table(rows, "doc_id long, text string")
    levels = nd.depths_for(0.8)[-1]
    texts = docs.mapInArrow(lambda batches: nd._signed(batches, 5, nd.TREES, levels), "id long, text_key long, signatures binary")
    places = nd.comparison_groups(nd.forest_nodes(texts, 0.8, nd.TREES, nd.RECALL)).select(F.inline("places"))
    assert places.agg(F.sum("size")).first()[0] < 900 * 900 / 4
    got = {r.id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    want = {i: min(i, 2) + min(899 - i, 2) for i in range(900)}
    assert all(got[i][1] <= want[i] for i in want)
    assert sum(n for _, n in got.values()) >= 0.985 * sum(want.values())


def test_prefixes_shorten_where_few_texts_are_added_until_the_recall_is_met():
    depths = nd.depths_for(0.8)
    sizes = np.ones((2, nd.TREES, len(depths)), int)
    sizes[1, :4] = [9000, 5000, 2000, 900, 2][-len(depths):]
    chosen = nd.chosen_depths(sizes, depths, 0.8, nd.RECALL)
    missed = np.prod(1 - 0.8 ** chosen.astype(float), axis=1)
    assert (missed <= 1 - nd.RECALL).all() and (missed > (1 - nd.RECALL) / 4).all()
    assert chosen[1, :4].min() > chosen[1, 4:].max()
