"""Documents of any shape keep every value and its type."""

import json

from stockroom.plans import open_documents
from stockroom.plans.open_documents import profile_document_fields

DOCS = [
    {"name": "ä b", "n": 1, "items": [{"q": 1}, {"q": "1"}, [2.5], "x"]},
    {"name": 5, "n": 12345678901234567890.0, "items": []},
    {"name": None, "n": True, "more": {"deep": {"er": [1, 2]}}},
    {},
]


def test_values_and_profile(spark, tmp_path):
    """Made-up documents; three lines aren't documents."""
    feed, bad = tmp_path / "feed", ["{broken", '{"collection": "a"}', '{"collection": "a", "doc": [1]}']
    feed.write_text("\n".join([json.dumps({"collection": "a", "doc": d}) for d in DOCS] + bad))
    got = {(r.path, r.type): (r.documents, r["values"]) for r in profile_document_fields(spark, str(feed), str(tmp_path / "out")).collect()}
    assert got == {
        ("name", "string"): (1, 1), ("name", "number"): (1, 1), ("name", "null"): (1, 1),
        ("n", "number"): (2, 2), ("n", "boolean"): (1, 1), ("items", "array"): (2, 2),
        ("items[]", "object"): (1, 2), ("items[]", "array"): (1, 1), ("items[]", "string"): (1, 1),
        ("items[].q", "number"): (1, 1), ("items[].q", "string"): (1, 1), ("items[][]", "number"): (1, 1),
        ("more", "object"): (1, 1), ("more.deep", "object"): (1, 1), ("more.deep.er", "array"): (1, 1), ("more.deep.er[]", "number"): (1, 2)}
    stored = spark.read.parquet(str(tmp_path / "out" / "documents")).selectExpr("to_json(doc) as doc").collect()
    key = lambda d: json.dumps(d, sort_keys=True)
    assert sorted((json.loads(r.doc) for r in stored), key=key) == sorted(DOCS, key=key)
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()) == sorted(bad)


def test_empty_feed(spark, tmp_path):
    (tmp_path / "feed").write_text("")
    assert profile_document_fields(spark, str(tmp_path / "feed"), str(tmp_path / "out")).collect() == []


def test_documents_are_counted_where_they_lie(spark, capsys):
    """Only totals by field move between tasks: none groups the values by document."""
    documents = spark.sql("""SELECT 'a' AS collection, id AS number, parse_json('{"x": [1, 2, {"y": null}]}') AS doc FROM range(3)""")
    found = open_documents.field_types(documents)
    found.explain()
    assert "number#" not in capsys.readouterr().out
    assert {tuple(r) for r in found.collect()} == {("a", "x", "array", 3, 3), ("a", "x[]", "number", 3, 6), ("a", "x[]", "object", 3, 3),
                                                   ("a", "x[].y", "null", 3, 3)}


def test_one_pass_counts_all_usual_depths(spark, monkeypatch, capsys):
    """Made-up documents; only those nested deeper than one pass counts need a second one."""
    def passes(text):
        counted = []
        monkeypatch.setattr(open_documents, "stored", lambda df, job: counted.append(df) or df)
        documents = spark.createDataFrame([("a", 1, text)], "collection string, number long, text string").selectExpr(
            "collection", "number", "parse_json(text) AS doc")
        found = sorted(tuple(r) for r in open_documents.field_types(documents).collect())
        for totals in counted:
            capsys.readouterr()
            totals.explain()
            plan = capsys.readouterr().out
            assert plan.count("Scan ") == 1 and "number#" not in plan.partition("Scan ")[0]
        return len(counted), found

    assert passes('{"x": [{"y": [1, "z"]}]}') == (1, [
        ("a", "x", "array", 1, 1), ("a", "x[]", "object", 1, 1), ("a", "x[].y", "array", 1, 1), ("a", "x[].y[]", "number", 1, 1),
        ("a", "x[].y[]", "string", 1, 1)])
    assert passes('{"x": [[[[[[true]]]]]]}') == (2, [("a", "x" + "[]" * n, "array", 1, 1) for n in range(6)] + [("a", "x" + "[]" * 6, "boolean", 1, 1)])


def test_odd_names_and_missing_documents(spark):
    """A dot in a name doesn't merge fields of different depths; a document that is missing or no object has no fields."""
    documents = spark.sql("""SELECT collection, parse_json(text) AS doc FROM VALUES
        ('a', '{"b.c": 1, "b": {"c": 2}, "d e": null, "": {}}'), (NULL, '{"f": "<"}'), ('a', NULL), ('a', '7') AS t(collection, text)""")
    got = sorted((tuple(r) for r in open_documents.field_types(documents).collect()), key=repr)
    assert got == sorted([("a", "b.c", "number", 1, 1), ("a", "b.c", "number", 1, 1), ("a", "b", "object", 1, 1), ("a", "d e", "null", 1, 1),
                          ("a", "", "object", 1, 1), (None, "f", "string", 1, 1)], key=repr)


def test_sound_feed_has_an_empty_quarantine(spark, tmp_path):
    (tmp_path / "feed").write_text(json.dumps({"collection": "a", "doc": {"b": 1}}))
    assert profile_document_fields(spark, str(tmp_path / "feed"), str(tmp_path / "out")).count() == 1
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantine.columns == ["value"] and quarantine.count() == 0
