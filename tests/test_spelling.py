"""Similar names against a comparison of all pairs."""

import random

from stockroom.operators.spelling import similar_names
from stockroom.plans import ingest


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mistyped(rng, name):
    letters = list(name)
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(letters))
        letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "b "])
    return "".join(letters)


def test_all_pairs(spark):
    """Made-up names from one letter to far more than are indexed, with errors anywhere."""
    rng = random.Random(3)
    known = {"".join(rng.choices("abé ", k=rng.choice([0, 1, 2, 4, 8, 23, 24, 25, 60]))) for _ in range(150)}
    wanted = {mistyped(rng, name) for name in known}
    frame = lambda names: spark.createDataFrame([(n,) for n in [*names, None]], "name string")
    got = {(r["name"], r.known): r.distance for r in similar_names(frame(wanted), frame(known)).collect()}
    pairs = {(a, b): distance(a, b) for a in wanted for b in known}
    assert got == {pair: d for pair, d in pairs.items() if d <= 2}


def test_suggestions_are_the_closest_rows(spark, small):
    got = {tuple(r) for r in ingest.suggest_batch_names(spark, small).collect()}
    unknown = ingest.resolve_batch_names(spark, small).join(
        spark.read.parquet(f"{small}/move_batch.parquet").select("line_no", "item_name", "username"), "line_no").collect()
    want = set()
    for table, column, ref, key, match in (("products", "item_name", "item_name", "item_id", "item_match"),
                                           ("accounts", "username", "username", "user_id", "user_match")):
        rows = [(r[key], r[ref]) for r in spark.read.parquet(f"{small}/{table}.parquet").collect()]
        for name in {r[column] for r in unknown if r[match] == "none" and r[column] is not None}:
            near = [(distance(name.lower(), n.lower()), i, n) for i, n in rows if abs(len(n) - len(name)) < 3]
            least = min(near, default=(9,))[0]
            want |= {(table, name, i, n, d) for d, i, n in near if d == least <= 2}
    assert got == want and got


def test_no_names(spark, make_shop):
    assert ingest.suggest_batch_names(spark, make_shop()).collect() == []


def test_lists_of_letters_stay_where_they_are(spark, capsys):
    """A short list of names isn't sent to every executor with all texts that it is filed under."""
    names = spark.createDataFrame([("lamp",), ("desk",)], "name string")
    similar_names(names, names).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
