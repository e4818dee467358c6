"""Smallest keys against a test of every column set."""

import random
from itertools import combinations

import pytest

from stockroom.operators.dedupe import distinct_rows
from stockroom.operators.keys import minimal_keys
from stockroom.plans import quality


def plain_keys(rows, columns, usable):
    rows, found = list({repr(r): r for r in rows}.values()), []
    for size in (1, 2, 3):
        for own in combinations(sorted(usable), size):
            values = [tuple(r[columns.index(c)] for c in own) for r in rows]
            if rows and None not in sum(values, ()) and len(set(values)) == len(rows) and not any(set(k) < set(own) for k in found):
                found.append(own)
    return found


@pytest.mark.parametrize("sample", [100_000, 20])
def test_every_column_set(spark, sample):
    """Made-up rows, with copies; the sample is the whole table or a part of it."""
    rng, columns = random.Random(4), ["e", "d", "c", "b", "a", "items"]
    rows = [(i // 2, i % 2, i // 3, str(rng.randrange(40)), None if i == 3 else i, [i]) for i in range(60)]
    df = spark.createDataFrame(rows + rows[:9], "e int, d int, c long, b string, a int, items array<int>")
    assert minimal_keys(df, sample=sample) == plain_keys(rows, columns, columns[:5])
    assert minimal_keys(df.limit(0)) == []


def test_text_that_differs_in_case_or_blanks_is_different(spark):
    df = spark.createDataFrame([("a", "x,y", ""), ("A", "x", ",y"), ("a ", "x", "y")], "one string, two string, three string")
    assert minimal_keys(df) == [("one",), ("three",)]


def test_stored_tables(spark, odd):
    got = {tuple(r) for r in quality.find_table_keys(spark, odd).collect()}
    accounts = spark.read.parquet(f"{odd}/accounts.parquet")
    want = plain_keys([tuple(r) for r in accounts.collect()], accounts.columns, accounts.columns)
    assert {k for t, k in got if t == "accounts"} == {",".join(k) for k in want}


def test_rows_are_dealt_out_before_they_are_compared(spark, capsys):
    """No task collects the different rows of a whole input file."""
    distinct_rows(spark.range(9).selectExpr("id", "id % 2 AS b")).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
