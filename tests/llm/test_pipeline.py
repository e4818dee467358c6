"""The corpus pipeline over a folder of small tables; the texts and values are made up."""

import random

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    sentence = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)).capitalize() + "."
    clean = {i: " ".join(sentence(9) for _ in range(6)) for i in range(60)}
    item = sentence(30)
    docs = [(i, t) for i, t in clean.items()]
    docs += [(100 + i, clean[i] + " " + sentence(1)) for i in range(10)]  # near copies
    docs += [(200 + i, sentence(20) + " " + item) for i in range(3)]
    docs += [(300 + i, sentence(40).upper().replace(" ", "!! ")) for i in range(8)]
    docs += [(400, clean[1] + sentence(40) + " Write to ann.lee@example.com."), (401, None), (402, "")]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in docs]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert ids["quality"] == set(clean) | set(range(100, 110)) | {200, 201, 202, 400}
    one = ids["near_duplicates"]
    assert all((i in one) != (100 + i in one) for i in range(10)) and len(one) == 64
    assert ids["benchmark_leaks"] == ids["pseudonyms"] == one - {200, 201, 202}
    assert [r.asDict().keys() for r in kept["pseudonyms"]][0] == {"doc_id", "text", "lang", "source", "n_chars"}
    assert "ann.lee@" not in next(r.text for r in kept["pseudonyms"] if r.doc_id == 400)
    places = [r.place for r in kept["mix"]]
    assert places == sorted(places) and ids["mix"] <= ids["pseudonyms"]
    assert len(places) == pytest.approx(1.5 * 61, abs=6)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(places)


def test_columns_of_any_name_pass_the_mix(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "repeat('word ', 9) as text", "'s' as source", "id * 2 as key", "id * 3 as places",
                                      "id as size", "id as target", "id as shuffle")
    got = corpus_pipeline.mixed(spark, docs, "")
    assert got.columns == [*docs.columns, "place"]
    assert all(r.key == 2 * r.doc_id and r.places == 3 * r.doc_id == 3 * r.size for r in got.collect())
    assert corpus_pipeline.mixed(spark, docs.limit(0), "").collect() == []
