"""Find stretches of words that repeat with a period, and collapse each to its first period.

A run of period ``p`` that repeats three times covers a point of every grid
that is fine enough, together with the word ``p`` places on.  So each period
lays its own grid over the text, and only grid points whose two words agree
are extended, to the right and to the left, by longest common extensions.

Extensions don't need a sorted list of all suffixes.  A difference cover
samples a fifth of the places such that any two places reach sampled ones
after the same few words.  Those words are compared directly; from there on,
the order of the sampled suffixes and range minima over their common prefixes
give the rest at once.  Suffixes are sorted only for texts that have a grid
point with enough agreeing words around it.

All texts of a few megabytes are searched together.  A text is never cut; the
memory used grows in proportion to the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.words import Slice, runs as byte_runs, slices

#: A run has at least this many words and repeats its period this often.
SHORTEST, REPEATS = 24, 3
#: Every difference modulo CYCLE is one of two elements of COVER.
CYCLE, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Grid points extended at once.
POINTS = 1 << 18

FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"

_SPACE = b" \t\n\v\f\r"
_IS_WORD = np.array([c not in _SPACE for c in range(256)])
#: For each distance of two places, the sampled residue that the first reaches together with the second.
_MEET = np.array([next(x for x in COVER if (x + d) % CYCLE in COVER) for d in range(CYCLE)])


class Extensions:
    """Longest common extensions in a sequence of positive codes whose last one is unique."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rank: np.ndarray | None = None

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes agree from each place ``a`` and another place ``b`` on."""
        ahead = (_MEET[(b - a) % CYCLE] - a) % CYCLE
        out = np.zeros(len(a), np.int64)
        open_, met = np.arange(len(a)), []
        for k in range(CYCLE):
            there = ahead[open_] == k
            met.append(open_[there])
            open_ = open_[~there]
            open_ = open_[self.codes[a[open_] + k] == self.codes[b[open_] + k]]
            out[open_] = k + 1
            if not len(open_):
                break
        reached = np.concatenate(met)
        if len(reached):
            step = ahead[reached]
            out[reached] = step + self._from_samples(a[reached] + step, b[reached] + step)
        return out

    def _from_samples(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self.rank is None:
            self._sort_samples()
        a, b = (self.rank[self.begin[x % CYCLE] + x // CYCLE] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        width = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(self.least[width, low], self.least[width, high - (1 << width)])

    def _sort_samples(self) -> None:
        """Rank the sampled suffixes, and keep range minima of what neighbours in that order share."""
        places = [np.arange(x, len(self.codes), CYCLE) for x in COVER]
        ends = np.cumsum([len(p) for p in places])
        self.begin = np.zeros(CYCLE, np.int64)
        self.begin[list(COVER)] = ends - [len(p) for p in places]
        place, end = np.concatenate(places), np.repeat(ends, [len(p) for p in places])
        padded = np.concatenate([self.codes, np.zeros(CYCLE, self.codes.dtype)])
        block = padded[place[:, None] + np.arange(CYCLE)]
        # Blocks of CYCLE codes are ranked as bytes; then ranks of twice as many blocks follow from pairs.
        _, rank = np.unique(block.astype(">u4").view(f"S{4 * CYCLE}").ravel(), return_inverse=True)
        ranks, at = [], np.arange(len(place))
        while rank.max() + 1 < len(place):
            ranks.append(rank)
            onward = at + (1 << len(ranks) - 1)
            after = np.where(onward < end, rank[np.minimum(onward, len(place) - 1)] + 1, 0)
            _, rank = np.unique(rank * np.int64(len(place) + 1) + after, return_inverse=True)
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(ranks))):
            equal = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
            a, b, shared = a + equal, b + equal, shared + equal * CYCLE
        rows = [shared + (block[a] != block[b]).argmax(1)]
        while 1 << len(rows) <= len(shared):
            half = 1 << len(rows) - 1
            rows.append(np.concatenate([np.minimum(rows[-1][:-half], rows[-1][half:]), rows[-1][-half:]]))
        self.least = np.array(rows)


def _grid_points(codes: np.ndarray, text: np.ndarray, ends: np.ndarray, length: np.ndarray,
                 shortest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods whose words agree, by ascending period.

    Texts stand in ``codes`` from the longest to the shortest; ``ends`` and
    ``length`` tell where each ends and how many words it has.
    """
    held, held_period, count = [], [], 0
    for period in range(1, int(length[0]) // repeats + 1):
        least = max(shortest, repeats * period)
        long_enough = int(np.searchsorted(-length, -least, "right"))
        if not long_enough:
            break
        end, step = int(ends[long_enough - 1]), least - period
        point = np.flatnonzero(codes[:end - period:step] == codes[period:end:step]) * step
        point = point[text[point] == text[point + period]]
        if len(point):
            held.append(point)
            held_period.append(np.full(len(point), period))
            count += len(point)
        if count >= POINTS:
            yield np.concatenate(held), np.concatenate(held_period)
            held, held_period, count = [], [], 0
    if count:
        yield np.concatenate(held), np.concatenate(held_period)


def _agreeing(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many words around ``a`` and ``b`` agree, counting at most ``most`` to each side."""
    total = np.zeros(len(a), np.int64)
    for side in (1, -1):
        open_ = np.arange(len(a))
        for k in range(side == -1, most + (side == -1)):
            open_ = open_[codes[a[open_] + side * k] == codes[b[open_] + side * k]]
            total[open_] += 1
            if not len(open_):
                break
    return total


def find_runs(codes: np.ndarray, first: np.ndarray, shortest: int = SHORTEST,
              repeats: int = REPEATS) -> tuple[np.ndarray, np.ndarray]:
    """``(text, run)`` of every maximal run; a run is its start, length and smallest period.

    ``codes`` are the words of all texts in order, as numbers from 0 on; text
    ``i`` has those from ``first[i]`` to ``first[i + 1]``.  Runs come by text,
    start and period.
    """
    def laid_out(texts: np.ndarray):
        """Codes of some texts with a unique code around each, and what _grid_points needs to know."""
        length = np.diff(first)[texts]
        ends = np.cumsum(length + 1) + 1
        text = np.repeat(np.arange(len(texts)), length)
        spot = np.arange(len(text)) + text + 1
        out = np.arange(int(ends[-1])) + top
        out[spot] = codes[np.arange(len(text)) + np.repeat(first[texts] - np.cumsum(length) + length, length)] + 1
        of_text = np.zeros(len(out), np.int64)
        of_text[spot] = text
        return out, of_text, ends, length

    nothing = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    top = int(codes.max(initial=0)) + 2
    by_length = np.argsort(-np.diff(first), kind="stable")
    by_length = by_length[np.diff(first)[by_length] >= shortest]
    if not len(by_length):
        return nothing
    laid, text, ends, length = laid_out(by_length)
    some = np.zeros(len(by_length), bool)
    enough = shortest - shortest // repeats
    for point, period in _grid_points(laid, text, ends, length, shortest, repeats):
        some[text[point[_agreeing(laid, point, point + period, enough) >= enough]]] = True
    if not some.any():
        return nothing
    texts = by_length[some]
    laid, text, ends, length = laid_out(texts)
    rightward, leftward, last = Extensions(laid), Extensions(laid[::-1].copy()), len(laid) - 1
    found = []
    for point, period in _grid_points(laid, text, ends, length, shortest, repeats):
        after = rightward.lengths(point, point + period)
        before = leftward.lengths(last - point + 1, last - point - period + 1)
        whole = before + after + period
        keep = whole >= np.maximum(shortest, repeats * period)
        point, before = point[keep], before[keep]
        begin = ends[text[point]] - 1 - length[text[point]]
        rows = np.stack([texts[text[point]], point - before - begin, whole[keep], period[keep]], 1)
        found.append(np.unique(rows, axis=0))
    rows = np.concatenate(found)
    # A multiple of a run's period finds the same stretch again: the smallest period comes first.
    rows = rows[np.lexsort(rows.T[::-1])]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(1)
    rows = rows[new]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    return rows[:, 0], rows[:, 1:]


def _word_codes(raw: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Equal numbers for equal words, from 0 on."""
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(end - begin)])
    letters = pa.py_buffer(raw.translate(None, _SPACE))
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), letters])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def _collapsed(piece: Slice, begin: np.ndarray, end: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.repeat(np.arange(len(piece)), np.diff(first))[keep]
    begin, end = begin[keep], end[keep]
    joined = np.ones(len(begin), np.int64)
    joined[np.flatnonzero(np.diff(text, append=-1))] = 0
    edge = np.zeros(len(piece.raw) + 2, np.int8)
    edge[begin] += 1
    np.add.at(edge, end + joined, -1)
    stay = np.cumsum(edge, dtype=np.int8)[:len(piece.raw)].astype(bool)
    raw = np.frombuffer(piece.raw, np.uint8).copy()
    raw[end[joined == 1]] = ord(" ")
    sizes = np.concatenate([np.zeros(1, np.int64), np.cumsum(stay)])[piece.bounds]
    return pa.LargeStringArray.from_buffers(len(piece), pa.py_buffer(sizes), pa.py_buffer(raw[stay])).cast(pa.string())


def _search(texts: pa.Array, shortest: int, repeats: int) -> pa.Array:
    kind = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    out = []
    for piece in slices(texts):
        begin, end = byte_runs(piece.raw, piece.bounds, _IS_WORD)
        first = np.searchsorted(begin, piece.bounds)
        text, run = find_runs(_word_codes(piece.raw, begin, end), first, shortest, repeats)
        dropped = np.zeros(len(begin) + 1, np.int64)
        np.add.at(dropped, first[text] + run[:, 0] + run[:, 2], 1)
        np.add.at(dropped, first[text] + run[:, 0] + run[:, 1], -1)
        collapsed = _collapsed(piece, begin, end, first, np.cumsum(dropped)[:-1] == 0)
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(len(piece) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(c) for c in run.T.copy()], fields=list(kind)))
        out.append(pa.StructArray.from_arrays([lists, collapsed], ["runs", "text"]))
    return pa.concat_arrays(out) if out else pa.array([], pa.struct([("runs", pa.list_(kind)), ("text", pa.string())]))


def collapse_runs(text: Column, shortest: int = SHORTEST, repeats: int = REPEATS) -> Column:
    """The periodic runs of a text, and the text without their repetitions.

    Returns a struct.  ``runs`` holds every stretch of at least ``shortest``
    words that repeats its smallest period ``repeats`` times or more and can't
    be made longer: its first word's number, its words, and the period, sorted
    by start and period.  ``text`` keeps each run's first period and all words
    outside runs, joined by one space.  Words are split at ASCII white space
    and compared exactly.  NULL, empty and blank texts have no runs and an
    empty ``text``.  Each row is searched by itself, repeated rows too.
    """
    search = F.arrow_udf(lambda texts: _search(texts, shortest, repeats), FOUND)
    # Spark would otherwise repeat the search for each field that is read.
    return search.asNondeterministic()(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of ``docs`` (``doc_id``, ``text``) as numbers and checksums, one row each.

    ``start``, ``length`` and ``period`` are those of the run that repeats
    most often, the first of equals; they are NULL where there is no run.
    """
    found = docs.select("doc_id", collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    most = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run:
                       F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run)
                       .otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
