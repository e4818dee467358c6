"""License phrases and notices against plain Python over the same texts."""

import random

from stockroom.llm.license_scan import BLOCK, NOTICES, PERMISSIONS, PHRASES, STRIDE, Template, document_licenses, scan_licenses
from tests.llm.test_words import plain

SCHEMA = "doc_id long, text string, labels string"


def brute(text):
    """Phrases as (label, word), notices as (label, block, share), over every place and block."""
    w = plain(text)
    phrases = {(t.label, i) for t in PHRASES for i in range(len(w)) if w[i:i + len(plain(t.text))] == plain(t.text)}
    notices = []
    for t in NOTICES:
        own = set(plain(t.text))
        for b in range(0, max(len(w), 1), STRIDE):
            block = w[b:b + BLOCK]
            share = len(own & set(block)) / len(own)
            named = all(any(block[i:i + len(n)] == n for i in range(len(block))) for n in map(plain, t.names))
            if named and share >= t.containment - 1e-9:
                notices.append((t.label, b, share))
    return len(w), phrases, notices


def made():
    rng = random.Random(7)
    some = [w for t in PHRASES + NOTICES for w in plain(t.text)] + ["the", "a", "x1", "é"] * 12
    texts = [None, "", " .. ", "MIT\nLicense", "mit-license mit license mit  LICENSE", "limit license",
             "word " * 90_000 + "general public license"]
    for _ in range(250):
        parts = []
        for _ in range(rng.randrange(1, 9)):
            parts.append(" ".join(rng.choice(some) for _ in range(rng.randrange(40))))
            parts.append(rng.choice(PHRASES + NOTICES).text if rng.random() < 0.4 else "")
        texts.append(rng.choice(["\n", ". "]).join(parts))
    return [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]


def test_all_phrases_and_blocks_are_found(table):
    rows = made()
    got = scan_licenses(table(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        n, phrases, notices = brute(texts[r.id])
        assert r.n_words == n
        assert sorted((m.label, m.word) for m in r.matches if m.phrase) == sorted(phrases)
        assert sorted((m.label, m.word, m.share) for m in r.matches if not m.phrase) == sorted(notices)
    assert scan_licenses(table([], SCHEMA)).count() == 0


def test_report_of_a_folder(table, tmp_path, spark):
    rows = [(1, "The MIT License. Apache license or mit license", ""), (2, "nothing", ""), (3, None, ""),
            (4, "Licensed under CC BY-NC 4.0.", "")]
    table(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in document_licenses(spark, str(tmp_path)).collect()}
    assert got[1] == (8, 3, 1, 6, "apache,mit", "apache,mit", 1.0)
    assert got[2] == (1, 0, None, None, "", "", 0.0) and got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4] == (7, 0, None, None, "", "CC-BY-NC-4.0", 1.0)


def test_permissions_are_found_without_the_name_of_the_license(table):
    rows = [(i, "word " * (37 * i) + t.text.replace(" ", "\n * ") + " more" * 50, t.label) for i, t in enumerate(PERMISSIONS)]
    got = {r.id: {m.label for m in r.matches if not m.phrase} for r in scan_licenses(table(rows, SCHEMA)).collect()}
    assert all(label in got[i] for i, _, label in rows)
    assert got[[t.label for t in PERMISSIONS].index("MIT")] == {"MIT"}
    long = Template("own", " ".join(f"w{i}" for i in range(500)), 1.0)
    found = scan_licenses(table([(1, "x " * 333 + long.text, "")], SCHEMA), (long,)).first().matches
    assert [m.label for m in found] == ["own"]


def test_similar_licenses_are_told_apart(table):
    """Every notice and permission by itself, and notices of licenses that have no template or other words."""
    own = [(t.text, t.label) for t in NOTICES + PERMISSIONS]
    other = [("Licensed under CC BY 4.0", "CC-BY-4.0"), ("CC BY-SA 4.0: licensed under it", "CC-BY-SA-4.0"),
             ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License. Licensed under a", "CC-BY-NC-ND-4.0"),
             ("Licensed under the Eclipse Public License, Version 2.0", None),
             ("This program is licensed under the GNU General Public License, version 2", "GPL-2.0"),
             ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0")]
    rows = [(i, text, label) for i, (text, label) in enumerate(own + other)]
    got = {r.id: {m.label for m in r.matches if not m.phrase} for r in scan_licenses(table(rows, SCHEMA)).collect()}
    assert got == {i: {label} - {None} for i, _, label in rows}
