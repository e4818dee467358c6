"""Tell texts fit for training from poor ones, without labels made by hand.

A few rules of thumb vote on every text: well written, poor, or no opinion.
Expectation-maximisation finds out how far each rule can be trusted from how
often the rules agree over the whole corpus, and so how likely each text is to
be well written.  A linear model over hashed features learns these
probabilities and scores every text, also where the rules disagree or abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.words import Slice, Words, hashed, mixed, shingles, slices, words
from stockroom.session import join_path

#: About so many texts teach the linear model; votes are counted over all.
SAMPLE = 8192
#: Buckets that features are hashed into.
BUCKETS = 1024
FEW = 4
#: Texts that score less are poor.
LEAST = 0.5

# What each rule measures, with the value up to which it finds a text well
# written and the value from which it finds it poor.
RULES = {
    "symbols per word, other than punctuation": (0.05, 0.3),
    "capitals among letters": (0.2, 0.5),
    "marks standing alone, per word": (0.03, 0.2),
    "marks that repeat the mark before, per word": (0.05, 0.3),
    "exclamation marks per word": (0.05, 0.3),
    "words that repeat the word before": (0.03, 0.2),
    "runs of five words that stood in the text before": (0.2, 0.5),
    "words per sentence, in hundreds": (0.5, 1.0),
}

_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_CAPITAL = np.array([65 <= c <= 90 for c in range(256)])
_SPACE = np.array([c in b" \t\n\r\v\f" for c in range(256)])
_MARK = np.array([33 <= c < 128 and not chr(c).isalnum() for c in range(256)])
_SYMBOL = _MARK & np.array([c not in b".,;:'\"()-?!" for c in range(256)])
_STOP = np.array([c in b".?!" for c in range(256)])


def _repeats(found: Words) -> np.ndarray:
    """Whether each word equals the one before it in its text."""
    again = np.zeros(len(found.hash), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    return again


def measures(piece: Slice, found: Words) -> np.ndarray:
    """What the rules look at: a row for each text, a column for each rule."""
    raw = np.frombuffer(piece.raw, np.uint8)
    n = np.maximum(np.diff(found.first), 1)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[piece.bounds[1:]] - total[piece.bounds[:-1]]

    space = np.concatenate([[True], _SPACE[raw], [True]])
    lone = _MARK[raw] & space[:-2] & space[2:]
    doubled = np.zeros(len(raw), bool)
    doubled[1:] = (raw[1:] == raw[:-1]) & _MARK[raw[1:]]
    text, shingle = shingles(found, 5)
    pairs = mixed(shingle) + text.astype(np.uint64)
    order = np.argsort(pairs, kind="stable")
    old = np.zeros(len(pairs), bool)
    old[order[1:]] = pairs[order[1:]] == pairs[order[:-1]]
    runs = np.maximum(np.bincount(text, minlength=len(piece)), 1)
    return np.stack([
        count(_SYMBOL[raw]) / n,
        count(_CAPITAL[raw]) / np.maximum(count(_LETTER[raw]), 1),
        count(lone) / n,
        count(doubled) / n,
        count(raw == ord("!")) / n,
        np.bincount(found.text[_repeats(found)], minlength=len(piece)) / n,
        np.bincount(text[old], minlength=len(piece)) / runs,
        n / (count(_STOP[raw] & space[2:]) + 1) / 100,
    ], 1)


def votes(texts: pa.Array) -> pa.Array:
    """The rules' votes on each text as one number with a digit to base 3 for each: 0 none, 1 good, 2 poor."""
    good, poor = np.array(list(RULES.values())).T
    out = []
    for piece in slices(texts):
        found = words(piece)
        value = measures(piece, found)
        vote = np.where(value >= poor, 2, np.where(value <= good, 1, 0)) * (np.diff(found.first) > 0)[:, None]
        out.append(vote @ 3 ** np.arange(len(RULES)))
    return pa.array(np.concatenate(out) if out else [], pa.int32())


def learn_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """How likely each pattern of votes is to stand on a good text, by expectation-maximisation.

    ``patterns`` holds 0, 1 or 2 for each rule, ``counts`` how many texts got
    each pattern.  Given a text's quality, rules are taken to err separately.
    """
    cast = patterns > 0
    poor = patterns == 2
    good = 1.0 - 0.9 * poor.any(1)
    for _ in range(steps):
        log_odds = np.zeros(len(patterns))
        for weight, sign in ((counts * good, 1), (counts * (1 - good), -1)):
            says_poor = ((weight @ poor) + 0.1) / ((weight @ cast) + 1)
            log_odds += sign * (np.log(weight.sum() + 1) + poor @ np.log(says_poor)
                                + (cast & ~poor) @ np.log(1 - says_poor))
        new = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good


def features(piece: Slice, found: Words) -> np.ndarray:
    """Shares of each text's words that fall into each bucket.

    Shares are taken as if a text had FEW more words, so a short one, of which
    little is known, scores much like the average.  A word falls in by its capitals, by what stands between it and the next
    word, and by whether it repeats the one before.
    """
    last = np.append(found.text[1:] != found.text[:-1], True)[:len(found.text)]
    next_begin = np.where(last, piece.bounds[found.text + 1], np.append(found.begin[1:], 0)[:len(last)])
    raw = np.frombuffer(piece.raw + b" ", np.uint8)
    shape = 1 + _CAPITAL[raw[found.begin]] + 2 * _CAPITAL[raw[found.end - 1]] + 4 * _repeats(found)
    bucket = (mixed(hashed(piece.raw, found.end, next_begin) + shape.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    flat = np.bincount(found.text * BUCKETS + bucket, minlength=len(piece) * BUCKETS)
    return flat.reshape(-1, BUCKETS) / (np.diff(found.first) + FEW)[:, None]


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """How likely each text is to be well written; 0 for a text without words."""
        out = []
        for piece in slices(texts, 1 << 19):
            found = words(piece)
            score = 1 / (1 + np.exp(-np.clip(features(piece, found) @ self.weights + self.bias, -30, 30)))
            out.append(np.where(np.diff(found.first) > 0, score, 0.0))
        return pa.array(np.concatenate(out) if out else [], pa.float64())


def fit(texts: pa.Array, good: np.ndarray, steps: int = 200) -> Model:
    """Logistic regression on probabilities; a text of which nothing is known gets their mean."""
    if not len(texts):
        return Model(np.zeros(BUCKETS), 0.0)
    x = np.concatenate([features(p, words(p)).astype(np.float32) for p in slices(texts, 1 << 19)])
    mean = (good.sum() + 1) / (len(good) + 2)
    good, bias = good.astype(np.float32), np.float32(np.log(mean / (1 - mean)))
    weights, speed = np.zeros((2, BUCKETS), np.float32)
    for _ in range(steps):
        off = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - good
        speed = np.float32(0.9) * speed - (off @ x / np.float32(len(x)) + np.float32(1e-5) * weights)
        weights = weights + 2 * speed
    return Model(weights.astype(np.float64), float(bias))


def learn_quality(docs: DataFrame, text_column: str = "text", sample: int = SAMPLE) -> Model:
    """Learn from all texts which rules to trust, and from about ``sample`` different texts how to score.

    The votes come to the driver as counts of their patterns, of which there
    are at most 3 to the number of rules.
    """
    vote = F.arrow_udf(votes, "int")
    texts = docs.select(F.col(text_column).alias("text"))
    counts = texts.select(vote("text").alias("votes")).groupBy("votes").count().toPandas()
    total = int(counts["count"].sum())
    patterns = counts["votes"].to_numpy(np.int64)[:, None] // 3 ** np.arange(len(RULES)) % 3
    good = dict(zip(counts["votes"], learn_accuracies(patterns, counts["count"].to_numpy(np.float64))))
    part = min(1.0, sample / max(total, 1))
    picked = F.xxhash64("text", F.lit(41)).bitwiseAND((1 << 30) - 1) < int(part * (1 << 30))
    rows = texts.filter(picked & F.col("text").isNotNull()).distinct().select("text", vote("text").alias("votes")).toArrow()
    return fit(rows["text"].combine_chunks(), np.array([good[v] for v in rows["votes"].to_pylist()]))


def quality_score(text: Column, model: Model) -> Column:
    return F.arrow_udf(model.scores, "double")(text)


def keep_good(docs: DataFrame, text_column: str = "text", least: float = LEAST) -> DataFrame:
    """The rows of ``docs`` whose texts score at least ``least``, with all their columns.

    Texts without words, NULL ones too, score 0 and go.  Equal texts get
    equal scores, so repeated rows stay or go together.
    """
    return docs.filter(quality_score(F.col(text_column), learn_quality(docs, text_column)) >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every stored document is to be well written, and whether to keep it."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    score = quality_score(F.col("text"), learn_quality(docs))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= LEAST)
