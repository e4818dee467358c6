"""Words, their hashes and shingles against plain Python over the same texts."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockroom.llm.words import mixed, shingles, slices, word_hashes, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    return WORD.findall((text or "").translate(FOLD))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aAbZ09 .,\n-éßÉ中"), max_size=40), max_size=12),
       st.integers(1, 60))
def test_words_equal_plain_python(texts, most):
    found = []
    for piece in slices(pa.array(texts, pa.string()), most):
        w = words(piece)
        lowered = piece.raw.lower()
        for i in range(len(piece)):
            own = range(w.first[i], w.first[i + 1])
            found.append([lowered[w.begin[k]:w.end[k]].decode() for k in own])
            assert (w.text[list(own)] == i).all()
    assert found == [plain(t) for t in texts]


def test_hashes_follow_the_word_only():
    a = word_hashes("One two, THREE " + "x" * 200 + " abcdefghi")
    b = word_hashes("zzz three\n" + "X" * 200 + " two abcdefghj one")
    assert a[:4].tolist() == b[[5, 3, 1, 2]].tolist()
    assert a[4] != b[4]
    assert len(set(word_hashes(" ".join(f"w{i}" for i in range(20000))).tolist())) == 20000


def test_shingles_of_short_and_long_texts():
    texts = ["a b c d e f", "", None, "a b c d e", "b c", "b c b", "c"]
    piece = next(slices(pa.array(texts)))
    text, h = shingles(words(piece), 5)
    assert text.tolist() == [0, 0, 3, 4, 5, 6]
    assert h[0] == h[2] and len(set(h.tolist())) == 5


def test_column_slices_keep_their_place():
    column = pa.array(["zero", "one", "two", "three"]).slice(1, 3)
    found = [s.raw for s in slices(column, 1)]
    assert found == [b"one", b"two", b"three"]
    assert mixed(np.array([1], np.uint64))[0] != 1
