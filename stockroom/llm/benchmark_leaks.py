"""Find the passages of a corpus that give away items of a benchmark.

The items form an inverted index with BM25 weights, divided by what an item
scores against itself, so that a score is the share of the item's weight that
a passage holds.  Every passage of every text is a query.  As in block-max
WAND, the largest weights of its words in a block of items bound what the
passage can score there, the lists of frequent words stay closed at first, and
only blocks that may reach the threshold are scored.  An item found this way counts as leaked if the text around the
passage repeats both its question and its answer, word after word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.words import Words, mixed, slices, words
from stockroom.session import join_path, stored

#: Words from one passage's begin to the next; a passage has twice as many.
STRIDE = 64
#: Items whose bounds are kept together.
BLOCK_ITEMS = 4
#: Words of items that one index holds: with more, the corpus is read against several indexes in turn.
INDEX_WORDS = 200_000
SCORE = 0.6
OVERLAP = 0.5
K1, B = 1.2, 0.75

LEAKS = "array<struct<item_id: long, score: double, question: double, answer: double>>"


@dataclass
class Items:
    """Items of a benchmark; item ``i``'s question and answer are word hashes in order."""

    ids: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Every two words in a row; a single word stands alone."""
    return np.unique(mixed(hashes[:-1]) + hashes[1:]) if len(hashes) > 1 else np.unique(hashes)


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of a part's word pairs that stand in a passage; 1 for a part without words."""
    own = _pairs(part)
    return float(np.isin(own, _pairs(passage) if len(part) > 1 else passage).mean()) if len(own) else 1.0


class Index:
    """An inverted index of items; items over STRIDE words are found by parts of about equal length."""

    def __init__(self, items: Items, least: float = SCORE):
        self.items, self.least = items, least
        parts = [(i, part) for i, (q, a) in enumerate(zip(items.questions, items.answers))
                 for whole in [np.concatenate([q, a])] for part in np.array_split(whole, max(1, -(-len(whole) // STRIDE)))]
        self.item = np.array([i for i, _ in parts], np.int64)
        length = np.array([len(p) for _, p in parts], np.int64)
        every = np.concatenate([p for _, p in parts] + [np.zeros(0, np.uint64)])
        self.known, word = np.unique(every, return_inverse=True)
        # Postings by part and word: how often the part has the word, and what that weighs.
        posting, often = np.unique(np.repeat(np.arange(len(parts)), length) * len(self.known) + word, return_counts=True)
        part, self.word = np.divmod(posting, max(len(self.known), 1))
        held_by = np.bincount(self.word, minlength=len(self.known))
        rarity = np.log(1 + (len(parts) - held_by + 0.5) / (held_by + 0.5))
        usual = K1 * (1 - B + B * length / max(length.sum() / max(len(parts), 1), 1))
        weight = rarity[self.word] * often * (K1 + 1) / (often + usual[part])
        self.weight = weight / np.bincount(part, weight, len(parts))[part]
        self.first = np.searchsorted(part, np.arange(len(parts) + 1))
        # Lists of frequent words stay closed where these words alone can't reach the threshold.
        frequent = (held_by > max(8, len(parts) / 16))[self.word]
        closed = frequent & (np.bincount(part[frequent], self.weight[frequent], len(parts)) < least)[part]
        blocks = -(-len(parts) // BLOCK_ITEMS)
        self.closed_bound = np.zeros(blocks)
        np.maximum.at(self.closed_bound, np.arange(len(parts)) // BLOCK_ITEMS,
                      np.bincount(part[closed], self.weight[closed], len(parts)))
        bounded, at = np.unique(self.word[~closed] * max(blocks, 1) + part[~closed] // BLOCK_ITEMS, return_inverse=True)
        listed, self.block = np.divmod(bounded, max(blocks, 1))
        self.bound = np.zeros(len(bounded))
        np.maximum.at(self.bound, at, self.weight[~closed])
        self.list = np.searchsorted(listed, np.arange(len(self.known) + 1))

    def candidates(self, found: Words) -> Iterator[tuple[int, int, int, float]]:
        """``(text, passage, item, score)`` of every passage and item that reach the threshold."""
        if not len(self.known):
            return
        place = np.minimum(np.searchsorted(self.known, found.hash), len(self.known) - 1)
        hit = np.flatnonzero(self.known[place] == found.hash)
        # Passages are numbered through all texts; each has the words of its own stride and of the next.
        numbers = np.concatenate([[0], np.cumsum(np.diff(found.first) // STRIDE + 2)])
        stride = (hit - found.first[found.text[hit]]) // STRIDE
        own = (numbers[found.text[hit]] + stride) * len(self.known) + place[hit]
        passage, word = np.divmod(np.unique(np.concatenate([own, own[stride > 0] - len(self.known)])), len(self.known))
        if not len(word):
            return
        # Open the passage's lists and sum up, for each block, the most that its items can score.
        count = self.list[word + 1] - self.list[word]
        entry = np.arange(count.sum()) + np.repeat(self.list[word] - np.cumsum(count) + count, count)
        blocks = len(self.closed_bound)
        met, at = np.unique(np.repeat(passage, count) * blocks + self.block[entry], return_inverse=True)
        reach = np.bincount(at, self.bound[entry], len(met)) + self.closed_bound[met % blocks]
        for number, block in zip(*(x.tolist() for x in np.divmod(met[reach >= self.least - 1e-9], blocks))):
            have = word[slice(*np.searchsorted(passage, (number, number + 1)))]
            parts = slice(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.item)))
            low, high = self.first[parts.start], self.first[parts.stop]
            held = np.where(np.isin(self.word[low:high], have), self.weight[low:high], 0)
            for part, score in enumerate(np.add.reduceat(held, self.first[parts] - low), parts.start):
                if score >= self.least:
                    text = int(np.searchsorted(numbers, number, "right")) - 1
                    yield text, number - int(numbers[text]), int(self.item[part]), float(score)

    def leaks(self, texts: pa.Array, overlap: float = OVERLAP) -> pa.Array:
        """For each text the items it gives away, by id, with the best score and overlaps of each."""
        out: list[list[dict]] = []
        for piece in slices(pc.utf8_lower(texts)):
            found = words(piece)
            best: list[dict[int, tuple]] = [{} for _ in range(len(piece))]
            for text, number, i, score in self.candidates(found):
                question, answer = self.items.questions[i], self.items.answers[i]
                around = len(question) + len(answer)
                begin = found.first[text] + number * STRIDE
                passage = found.hash[max(begin - around, found.first[text]):min(begin + 2 * STRIDE + around, found.first[text + 1])]
                shares = _overlap(question, passage), _overlap(answer, passage)
                if min(shares) >= overlap:
                    best[text][i] = max(best[text].get(i, (0.0,)), (score, *shares))
            out += [[dict(zip(("item_id", "score", "question", "answer"), (self.items.ids[i], *b[i]))) for i in sorted(b)]
                    for b in best]
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                                 ("question", pa.float64()), ("answer", pa.float64())])))


def split_items(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(item_id, question, answer)`` of items held as one text: the last third of the words is the answer."""
    word = F.split(F.trim(F.coalesce(text_column, F.lit(""))), r"\s+")
    cut = F.size("word") - F.floor(F.size("word") / 3).cast("int")
    return benchmark.select(F.col(id_column).alias("item_id"), word.alias("word")).select(
        "item_id", F.array_join(F.slice("word", F.lit(1), cut), " ").alias("question"),
        F.array_join(F.slice("word", cut + 1, F.size("word")), " ").alias("answer"))


def indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes that together hold all ``items`` (``item_id``, ``question``, ``answer``), each of bounded size.

    Items without a word are left out; repeated rows are found as one item.
    """
    items = items.select("item_id", F.coalesce("question", F.lit("")).alias("question"),
                         F.coalesce("answer", F.lit("")).alias("answer")).distinct()
    total = items.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    parts = 1 + total // (8 * INDEX_WORDS)
    for k in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == k).orderBy("item_id").toArrow()
        cut = [[hashes for piece in slices(pc.utf8_lower(rows[c].combine_chunks())) for found in [words(piece)]
                for hashes in np.split(found.hash, found.first[1:-1])] for c in ("question", "answer")]
        some = [i for i, (q, a) in enumerate(zip(*cut)) if len(q) + len(a)]
        ids = rows["item_id"].to_pylist()
        yield Index(Items([ids[i] for i in some], [cut[0][i] for i in some], [cut[1][i] for i in some]))


def leaked_items(text: Column, index: Index) -> Column:
    """The items of ``index`` that a text gives away."""
    sent = SparkSession.active().sparkContext.broadcast(index)
    # Spark would otherwise repeat the search to filter and again to return what it found.
    return F.arrow_udf(lambda texts: sent.value.leaks(texts), LEAKS).asNondeterministic()(text)


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, item_id, score, question, answer)`` for every text and item that it gives away.

    ``score`` is the share of the item's BM25 weight in the best passage,
    ``question`` and ``answer`` are the shares of their word pairs found in a
    row.  NULL and empty texts give nothing away; repeated rows are searched
    each time, and a row without an id is returned with a NULL one.
    """
    found = None
    for index in indexes(items):
        leaks = (docs.select(F.col(id_column).alias("id"), leaked_items(F.col(text_column), index).alias("leaks"))
                 .select("id", F.inline("leaks")))
        found = leaks if found is None else found.union(leaks)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that give no item away, with all their columns."""
    for k, index in enumerate(indexes(items)):
        docs = (stored(docs, "leaks") if k else docs).filter(F.size(leaked_items(F.col(text_column), index)) == 0)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document that gives away an item of the stored benchmark, with the item."""
    docs, benchmark = (spark.read.parquet(join_path(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return find_leaks(docs, split_items(benchmark)).withColumnRenamed("id", "doc_id")
