"""Words of many texts at once, as numpy arrays.

A word is a run of ASCII letters, digits and characters outside ASCII; A-Z
count as a-z.  Texts come as an Arrow column and are cut into words on their
UTF-8 bytes, a few megabytes of whole texts at a time, without creating a
Python object per word.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: Words over this many bytes are hashed one by one.
LONG_WORD = 64

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX2
    h ^= h >> np.uint64(29)
    return h


@dataclass
class Slice:
    """Some whole texts: ``raw`` are their bytes, text ``i`` being ``raw[bounds[i]:bounds[i + 1]]``."""

    first: int
    raw: bytes
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words in order: the text each stands in, its hash, and its bytes' begin and end in the slice."""

    text: np.ndarray
    hash: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    #: Words of text ``i`` are numbered ``first[i]`` to ``first[i + 1] - 1``.
    first: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole texts of about ``most`` bytes; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        low, high = int(bounds[at]), int(bounds[to])
        raw = data[low:high].to_pybytes() if high > low else b""
        yield Slice(at, raw, bounds[at:to + 1] - low)
        at = to


def runs(raw: bytes, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of bytes of which ``inside[byte]`` holds; no run spans two texts."""
    mask = inside[np.frombuffer(raw, np.uint8)]
    begins, ends = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    ends[:-1] &= ~mask[1:]
    edges = bounds[1:-1]
    inner = edges[(edges > 0) & (edges < len(raw))]
    begins[inner] = mask[inner]
    ends[inner - 1] = mask[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hashed(raw: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes between each begin and end, eight bytes at a time."""
    padded = raw + bytes(8)
    eights = np.ndarray((len(raw) + 1,), "<u8", padded, 0, (1,))
    length = end - begin
    out = mixed(length.astype(np.uint64))
    active, at, left = np.arange(len(begin)), begin, np.where(length > LONG_WORD, 0, length)
    while True:
        go = left > 0
        if not go.all():
            active, at, left = active[go], at[go], left[go]
        if not len(active):
            break
        out[active] = mixed(out[active] ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        at, left = at + 8, left - 8
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(raw[begin[i]:end[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def words(piece: Slice) -> Words:
    raw = piece.raw.translate(_LOWER)
    begin, end = runs(raw, piece.bounds, _IS_WORD)
    first = np.searchsorted(begin, piece.bounds)
    text = np.repeat(np.arange(len(piece)), np.diff(first))
    return Words(text, hashed(raw, begin, end), begin, end, first)


def word_hashes(text: str) -> np.ndarray:
    """The hashes of one text's words, in order."""
    return np.concatenate([words(s).hash for s in slices(pa.array([text]))])


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every run of ``size`` words, in order, repeats included.

    A text with fewer words has one shingle, of all its words; a text without
    words has none.
    """
    n = len(found.hash)
    runs_, texts = np.zeros(0, np.uint64), found.text[:0]
    if n >= size:
        acc = found.hash[:n - size + 1].copy()
        for k in range(1, size):
            acc = mixed(acc) + found.hash[k:n - size + 1 + k]
        whole = found.text[:n - size + 1] == found.text[size - 1:]
        runs_, texts = mixed(acc[whole]), found.text[:n - size + 1][whole]
    count = np.diff(found.first)
    short = np.flatnonzero((count > 0) & (count < size))
    if not len(short):
        return texts, runs_
    acc = found.hash[found.first[short]]
    for k in range(1, size):
        more = count[short] > k
        acc[more] = mixed(acc[more]) + found.hash[found.first[short[more]] + k]
    texts, runs_ = np.concatenate([texts, short]), np.concatenate([runs_, mixed(acc + np.uint64(1))])
    order = np.argsort(texts, kind="stable")
    return texts[order], runs_[order]
