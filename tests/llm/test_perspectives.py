"""Dialogues from every side, and back to their turns.  The turns are made up for the test."""

import random
import re
from collections import defaultdict

import pytest

from stockroom.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, side string"


@pytest.mark.parametrize("in_parts", [False, True])
def test_every_side_gives_back_all_turns(table, in_parts):
    rng = random.Random(5)
    rows = []
    for c in range(30):
        people = ["system", "ann", "bo b", "Çem"][:rng.randrange(2, 5)]
        for t in range(rng.choice([1, 4, 30])):
            rows.append((c, t, people[0] if t == 0 else rng.choice(people[1:]), f"text {rng.random()}\n é😀" * rng.randrange(4), "x"))
    want = defaultdict(list)
    for c, t, who, text, _ in sorted(rows):
        want[c].append((who, text))
    parts = defaultdict(list)
    for r in rotate_perspectives(table(rows, SCHEMA), part_turns=7, in_parts=in_parts).collect():
        parts[r.conversation, r.side].append((r.part if in_parts else 0, r.text, r.masks))
    assert in_parts or all(len(found) == 1 for found in parts.values())
    assert parts.keys() == {(c, who) for c, said in want.items() for who, _ in said if who != "system"}
    for (c, side), found in parts.items():
        found.sort()
        text = "".join(t for _, t, _ in found)
        turns = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", text, re.S)
        name = lambda who: "assistant" if who == side else who if who == "system" else "user name=" + who.replace(" ", "_")
        assert turns == [(name(who), said) for who, said in want[c]]
        learnt = [t[m.begin:m.end] for _, t, masks in found for m in masks]
        assert learnt == [said + "<|im_end|>" for who, said in want[c] if who == side]


def test_odd_turns(table):
    rows = [(1, 0, "a", None, ""), (1, 0, "a", None, ""), (1, None, "b", "late", ""), (1, 1, None, "who?", ""),
            (2, 0, "system", "alone", ""), (None, 0, "a", "lost", ""), (3, 0, "a", "long " * 100_000, "")]
    got = {(r.conversation, r.side): r.text for r in rotate_perspectives(table(rows, SCHEMA)).collect()}
    assert set(got) == {(1, "a"), (1, "b"), (3, "a")}
    assert got[1, "a"] == ("<|im_start|>assistant\n<|im_end|>\n" * 2 + "<|im_start|>user\nwho?<|im_end|>\n"
                           + "<|im_start|>user name=b\nlate<|im_end|>\n")
    assert rotate_perspectives(table([], SCHEMA)).count() == 0


def test_long_dialogue_is_one_row_for_each_side(table):
    rows = [(1, t, "ab"[t % 2], f"turn {t}", "") for t in range(1000)]
    got = rotate_perspectives(table(rows, SCHEMA)).collect()
    assert sorted(r.side for r in got) == ["a", "b"]
    for r in got:
        assert [r.text[m.begin:m.end] for m in r.masks] == [f"turn {t}<|im_end|>" for t in range("ab".index(r.side), 1000, 2)]
