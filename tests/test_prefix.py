"""The latest event before each row, against a search of all events."""

import datetime as dt
import random

from stockroom.operators.prefix import latest_before

START = dt.datetime(2024, 1, 1)


def test_latest_event_with_half_of_all_rows_in_one_group(spark):
    rng = random.Random(5)
    group = lambda: 1 if rng.random() < 0.5 else rng.choice([2, 3, 4, None])
    time = lambda: START + dt.timedelta(seconds=rng.randrange(300))
    rows = [(i, group(), time()) for i in range(600)]
    events = [(group(), time(), rng.randrange(50)) for _ in range(300)]
    found = latest_before(spark.createDataFrame(rows, "id long, g int, at timestamp_ntz"),
                          spark.createDataFrame(events, "g int, at timestamp_ntz, number int"), ["g"], "at", "event", partitions=7)
    got = {r["id"]: r["event"] and tuple(r["event"]) for r in found.collect()}
    assert got == {i: max(((t, n) for h, t, n in events if h == g and g is not None and t <= at), default=None)
                   for i, g, at in rows if g is not None}


def test_no_rows_and_no_events(spark):
    rows = spark.createDataFrame([(1, START)], "g int, at timestamp_ntz")
    assert latest_before(rows.limit(0), rows, ["g"], "at", "event").collect() == []
    assert [r["event"] for r in latest_before(rows, rows.limit(0), ["g"], "at", "event").collect()] == [None]
