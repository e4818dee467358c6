"""Ordered inserts against going through the rows one by one."""

import random

import pytest

from stockroom.operators.settle import REFUSED, insert_in_order


def one_by_one(lines, keys, refused=()):
    taken, stopped, state = set(), set(), {}
    for line, batch in sorted(lines):
        own = {k[1:] for k in keys if k[0] == line}
        if line in refused or batch in stopped or own & taken:
            stopped.add(batch)
        else:
            taken |= own
        state[line] = batch not in stopped
    return state


def settled(spark, lines, keys, refused=None):
    out = insert_in_order(spark.createDataFrame(lines, "line_no long, batch_no long"),
                          spark.createDataFrame(keys, "line_no long, kind string, key string"),
                          None if refused is None else spark.createDataFrame([(r,) for r in refused], "line_no long"))
    return {r.line_no: r.state != REFUSED for r in out.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_collisions(spark, seed):
    rng = random.Random(seed)
    lines = [(i, i // 4) for i in range(300)]
    keys = [(i, kind, str(rng.choice([0, rng.randrange(250)]) if kind == "a" and rng.random() < 0.3 else rng.randrange(250)))
            for i, _ in lines for kind in "ab" if rng.random() < 0.9]
    refused = rng.sample(range(300), 10)
    assert settled(spark, lines, keys, refused) == one_by_one(lines, keys, refused)


def test_long_chain_takes_no_more_jobs(spark):
    """Each row collides with the one before it and the one after."""
    jobs = []
    for length in (50, 1000):
        group = f"chain of {length}"
        spark.sparkContext.setJobGroup(group, group)
        keys = [(i, "a", str(i + side)) for i in range(length) for side in (0, 1)]
        got = settled(spark, [(i, i) for i in range(length)], keys)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert got == one_by_one([(i, i) for i in range(length)], keys)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] < 2 * jobs[0]
