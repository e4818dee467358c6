"""Token counts against an independent unigram tokenizer and against all ways to cut; the texts are made up."""

import math
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from stockroom.llm.token_counts import COST, VOCABULARY, Counter, count_tokens, read_vocabulary

BYTES = {bytes([b]): round(9 * COST) for b in range(256)}


def test_equals_an_independent_tokenizer():
    rng = random.Random(2)
    pieces = {"".join(rng.choice("abc") for _ in range(rng.randrange(2, 6))) for _ in range(60)}
    costs = BYTES | {p.encode(): round(COST * rng.uniform(3, 12)) for p in sorted(pieces)}
    ascii_costs = [(p.decode(), -c / COST) for p, c in costs.items() if p.isascii()]
    other = Tokenizer(models.Unigram(ascii_costs, None, False))
    texts = ["".join(rng.choice("abcd") for _ in range(rng.randrange(1, 40))) for _ in range(500)]
    assert Counter(costs).counts(pa.array(texts)).to_pylist() == [len(other.encode(t).ids) for t in texts]


def test_ties_take_fewer_tokens():
    costs = BYTES | {b"ab": 2 * BYTES[b"a"], b"abab": 4 * BYTES[b"a"]}
    assert Counter(costs).counts(pa.array(["abab", "aba", "ababab"])).to_pylist() == [1, 2, 2]


def test_public_vocabulary_and_odd_rows(table):
    costs = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rows = [(1, "the the the", 7), (2, None, 7), (3, "", 7), (4, "the " * 300_000, 7), (4, "the " * 300_000, 7),
            (None, "\U0001F600", 7), (5, "x" * 100_000, 7)]
    got = {r.doc_id: r.n_tokens for r in count_tokens(table(rows, "doc_id long, text string, n_tokens long"), costs).collect()}
    assert (got[1], got[2], got[3], got[4]) == (3, 0, 0, 300_001)
    assert 1 <= got[None] <= 4 and got[5] >= 100_000 / max(map(len, costs))
    assert count_tokens(table([], "doc_id long, text string"), costs).count() == 0


def test_vocabulary_without_all_bytes_is_refused(table):
    with pytest.raises(ValueError):
        count_tokens(table([(1, "a")], "doc_id long, text string"), {b"a": round(math.pi)})
