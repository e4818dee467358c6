"""Rank all documents for each query by BM25, exactly, without scoring most of them.

Documents are indexed where they are read, a few megabytes at a time.  In such
an index each term's posting list is cut into blocks of similar documents,
which are those closest to the same pivot once their term weights are
projected to a few dimensions.  A block keeps the largest weight of every term
among its documents.  What a query scores against those maxima is a bound for
all documents of the block, and only if that bound is lower than the score of
the query's tenth-best document so far is the block skipped.  Similar
documents have similar weights, which keeps the bounds close.

A document that can still win holds one of the query's terms whose maxima
don't sum up to less than the tenth-best score, so only their lists are read.
Each task keeps the best documents it has seen for each query, and Spark ranks
what the tasks found.  All scores are integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.words import slices, words
from stockroom.session import join_path, stored

BEST = 10
#: Documents of a block, on average.
BLOCK = 32
#: Dimensions in which documents are compared to form blocks.
DIMENSIONS = 16
#: Text indexed at once, and the most weights (documents times terms) held for it.
INDEX_BYTES, WEIGHTS = 8 << 20, 1 << 22
#: Terms of queries sent to the tasks at once: with more, the documents are read again for the rest.
QUERY_TERMS = 1 << 20
#: Terms that one index covers: more queries in a task take turns.
INDEX_TERMS = 4096


@dataclass
class Queries:
    """Queries as sorted numbers of terms; ``terms`` holds the terms' hashes in order."""

    ids: list
    terms: np.ndarray
    wanted: list[np.ndarray]

    def groups(self, most: int) -> Iterator[tuple[np.ndarray, list[int]]]:
        """Runs of queries that have at most ``most`` terms together (or are one query), with those terms."""
        held, members = set(), []
        for number, wanted in enumerate(self.wanted):
            more = held.union(wanted.tolist())
            if members and len(more) > most:
                yield np.array(sorted(held)), members
                more, members = set(wanted.tolist()), []
            held = more
            members.append(number)
        if members:
            yield np.array(sorted(held)), members


@dataclass
class Corpus:
    """What a score needs to know of all documents: how many have terms, their terms, and each query term's weight."""

    documents: int
    length: int
    weight: np.ndarray


def _counts(texts: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term; -1 counts those with any, -2 the terms of all."""
    held, documents, length = np.zeros(len(terms), np.int64), 0, 0
    for batch in texts:
        for piece in slices(batch.column(0)):
            found = words(piece)
            documents += int((np.diff(found.first) > 0).sum())
            length += len(found.hash)
            place = np.minimum(np.searchsorted(terms, found.hash), len(terms) - 1)
            hit = np.flatnonzero(terms[place] == found.hash)
            held += np.bincount(np.unique(found.text[hit] * len(terms) + place[hit]) % len(terms), minlength=len(terms))
    some = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[some, -1, -2]), pa.array(np.r_[held[some], documents, length])],
                                     ["term", "count"])


def _measure(texts: DataFrame, terms: np.ndarray) -> Corpus:
    sent = texts.sparkSession.sparkContext.broadcast(terms)
    counts = texts.mapInArrow(lambda batches: _counts(batches, sent.value), "term long, count long")
    total = {r["term"]: r["total"] for r in counts.groupBy("term").agg(F.sum("count").alias("total")).collect()}
    documents = total.get(-1) or 0
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * total.get(t, 0) + 1))) for t in range(len(terms))]
    return Corpus(documents, total.get(-2) or 0, np.array(weight, np.int64))


class Index:
    """Some documents' weights for some terms, with blocks of similar documents for each term.

    ``impact[d, t]`` is the term's part of the document's score.
    """

    def __init__(self, impact: np.ndarray):
        self.impact = impact
        self.most = impact.max(0)
        directions = np.random.default_rng(11).standard_normal((impact.shape[1], DIMENSIONS)).astype(np.float32)
        place = impact.astype(np.float32) @ directions
        self.place = place / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents block by block, where each block begins, and its largest weights."""
        if term not in self.lists:
            docs = np.flatnonzero(self.impact[:, term])
            pivots = self.place[docs[::BLOCK]]
            nearest = (self.place[docs] @ pivots.T).argmax(1)
            order = np.argsort(nearest, kind="stable")
            begins = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            docs = docs[order]
            self.lists[term] = docs, np.r_[begins, len(docs)], np.maximum.reduceat(self.impact[docs], begins)
        return self.lists[term]

    def at_least(self, terms: np.ndarray, score: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores: all that hold one of ``terms`` and reach ``score``, and maybe others."""
        rising = terms[np.argsort(self.most[terms])]
        needed = rising[np.cumsum(self.most[rising]) >= score]
        chosen = np.zeros(len(self.impact), bool)
        for term in needed[::-1].tolist():
            if self.most[term]:
                docs, begins, most = self.blocks(term)
                reached = most[:, terms].sum(1) >= score
                chosen[docs[np.repeat(reached, np.diff(begins))]] = True
        docs = np.flatnonzero(chosen)
        return docs, self.impact[np.ix_(docs, terms)].sum(1)


def _impacts(text: np.ndarray, term: np.ndarray, often: np.ndarray, length: np.ndarray, corpus: Corpus) -> np.ndarray:
    """Each term's part of its document's score."""
    # Python integers where 64 bits could overflow.
    usual = np.array([10 + 90 * n * corpus.documents // max(corpus.length, 1) for n in length.tolist()], np.int64)
    return corpus.weight[term] * (1_000_000_000 * often // (1000 * often + 8 * usual[text]))


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, corpus: Corpus, best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one partition for each query."""
    top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
    groups = list(queries.groups(INDEX_TERMS))
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for piece in slices(batch.column(1), INDEX_BYTES):
            found = words(piece)
            place = np.minimum(np.searchsorted(queries.terms, found.hash), len(queries.terms) - 1)
            hit = np.flatnonzero(queries.terms[place] == found.hash)
            posting, often = np.unique(found.text[hit] * len(queries.terms) + place[hit], return_counts=True)
            text, term = np.divmod(posting, len(queries.terms))
            impact = _impacts(text, term, often, np.diff(found.first), corpus)
            for terms, members in groups:
                own = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                mine = terms[own] == term
                step = max(1, WEIGHTS // len(terms))
                for low in range(0, len(piece), step):
                    some = slice(*np.searchsorted(text, (low, low + step)))
                    here = np.flatnonzero(mine[some]) + some.start
                    table = np.zeros((min(step, len(piece) - low), len(terms)), np.int64)
                    table[text[here] - low, own[here]] = impact[here]
                    index = Index(table)
                    for query in members:
                        held, scores = top[query]
                        least = int(scores[-1]) if len(scores) == best else 1
                        docs, reached = index.at_least(np.searchsorted(terms, queries.wanted[query]), max(least, 1))
                        docs, reached = docs[reached >= least], reached[reached >= least]
                        if len(docs):
                            held = np.r_[held, ids[piece.first + low + docs]]
                            scores = np.r_[scores, reached]
                            first = np.lexsort((held, -scores))[:best]
                            top[query] = held[first], scores[first]
    number = np.repeat(np.arange(len(top)), [len(held) for held, _ in top])
    yield pa.RecordBatch.from_arrays([pa.array(number), *(pa.array(np.concatenate([t[k] for t in top])) for k in (0, 1))],
                                     ["query", "id", "score"])


def _query_groups(queries: DataFrame) -> Iterator[Queries]:
    """All queries, in groups of bounded size; rows with the same id are one query."""
    queries = queries.select("id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    parts = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * QUERY_TERMS)
    for part in range(parts):
        rows = queries.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id", "text").toArrow()
        hashes: dict = {}
        column, ids = rows["text"].combine_chunks(), rows["id"].to_pylist()
        for piece in slices(column):
            found = words(piece)
            for k, own in enumerate(np.split(found.hash, found.first[1:-1]), piece.first):
                hashes.setdefault(ids[k], []).append(own)
        sets = {i: np.unique(np.concatenate(own)) for i, own in hashes.items()}
        sets = {i: own for i, own in sets.items() if len(own)}
        if sets:
            terms = np.unique(np.concatenate(list(sets.values())))
            yield Queries(list(sets), terms, [np.searchsorted(terms, own) for own in sets.values()])


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``best`` documents for each query, highest score first.

    ``docs`` and ``queries`` have ``id`` (long) and ``text``.  A term is a run
    of ASCII letters, digits and characters outside ASCII; A-Z count as a-z.
    Only scores above 0 count, and of equal ones the smaller id comes first.
    Texts may be NULL, empty or of any length: those without a term match
    nothing and are left out of all counts, as are documents without an id.
    Repeated documents are ranked one by one; the texts of rows with the same
    query id are taken together.  Without documents or queries there are no rows.
    """
    spark, ranked = docs.sparkSession, None
    docs = docs.filter("id is not null").select("id", "text")
    for group in _query_groups(queries):
        sent = spark.sparkContext.broadcast((group, _measure(docs.select("text"), group.terms)))
        found = docs.mapInArrow(lambda batches, sent=sent: _search(batches, *sent.value, best),
                                "query long, id long, score long")
        names = spark.createDataFrame(list(enumerate(group.ids)), "query long, query_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        rows = (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
                .join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
        # Written at once, so that a group's terms can leave the executors before the next one comes.
        rows = stored(rows, "ranked")
        sent.destroy()
        ranked = rows if ranked is None else ranked.union(rows)
    return ranked if ranked is not None else spark.createDataFrame([], "query_id long, rank int, id long, score long")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stored documents that match each stored benchmark item best."""
    docs, items = (spark.read.parquet(join_path(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    found = rank_documents(docs.select(F.col("doc_id").alias("id"), "text"), items.select(F.col("item_id").alias("id"), "text"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
