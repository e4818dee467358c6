"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from stockroom.llm import periodic_runs


def plain_runs(words):
    """``(start, length, period)`` of all runs of 24 words and three periods or more."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            begin = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - begin + period
            if at > begin and length >= max(24, 3 * period):
                found.setdefault((begin, length), period)
            at += at == begin
    return sorted((*run, period) for run, period in found.items())


def plainly_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating_texts(seed, count):
    """Made-up texts over few words, most with a periodic stretch, some with one word of it changed."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        words = rng.choices(["a", "bb", "é"][:rng.randint(1, 3)], k=rng.randint(0, 300))
        if len(words) > 60 and rng.random() < 0.7:
            start = rng.randint(0, len(words) - 30)
            period = rng.randint(1, (len(words) - start) // 3)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "x"
        out.append(words)
    return out


def test_equals_plain_search():
    texts = repeating_texts(1, 400)
    found = periodic_runs._search(pa.array(["\t" + " \n".join(t) + " " for t in texts]), 24, 3).to_pylist()
    for words, row in zip(texts, found):
        runs = plain_runs(words)
        assert [tuple(r.values()) for r in row["runs"]] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert row["text"] == plainly_collapsed(words, runs)


def test_long_period_and_copies():
    """A period of a thousand words, in texts that are copies of each other."""
    words = [str(k * k % 9973) for k in range(1000)] * 4
    texts = pa.array([" ".join(words)] * 3 + [" ".join(words[:1500])])
    runs = [r["runs"] for r in periodic_runs._search(texts, 24, 3).to_pylist()]
    assert runs == [[{"start": 0, "length": 4000, "period": 1000}]] * 3 + [[]]


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "word"), (4, "word"), (None, "go " * 50000), (6, "a b c\x0bd")]
    df = spark.createDataFrame(rows, "runs long, text string").withColumn("start", F.lit(0))
    found = df.select("runs", "start", periodic_runs.collapse_runs(F.col("text")).alias("found"))
    got = sorted((r["runs"] or 0, r["found"]["text"], [tuple(x) for x in r["found"]["runs"]]) for r in found.collect())
    assert got == [(0, "go", [(0, 50000, 1)]), (1, "", []), (2, "", []), (3, "", []), (4, "word", []), (4, "word", []),
                   (6, "a b c d", [])]
    assert df.limit(0).select(periodic_runs.collapse_runs(F.col("text"))).collect() == []


def test_digests(spark):
    texts = ["", "one two", "x y " * 12 + "z " + "a b c " * 8, "a b c " * 8 + "z " + "x y z " * 8]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = periodic_runs.run_digests(df)
    assert found.dtypes == [("doc_id", "bigint"), ("n_runs", "bigint"), ("start", "bigint"), ("length", "bigint"),
                            ("period", "bigint"), ("exponent_milli", "bigint"), ("runs_sha256", "string"),
                            ("collapsed_sha256", "string")]
    for row, text in zip(found.orderBy("doc_id").collect(), texts):
        runs = plain_runs(text.split())
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0]), default=(None, None, None))
        assert row[1:5] == (len(runs), *most)
        assert row["exponent_milli"] == (1000 * most[1] // most[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(plainly_collapsed(text.split(), runs).encode()).hexdigest()
