"""The corpus pipeline on made-up documents, odd rows and clashing columns included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm import language, lines
from tests.llm.test_documents import SCHEMA, made_up_text

REPEATED = "this very long line stands in many of the documents"


def corpus(spark):
    rng = random.Random(9)
    alphabets = {"xa": "abcdeo", "xb": "mnopqu"}
    rows = []
    for i in range(60):
        lang = ("xa", "xb")[i % 2]
        rows.append((i, made_up_text(rng, 40, alphabets[lang]) + (f"\n{REPEATED}" if i % 5 == 0 else ""), lang, "big", 0))
    rows += [(100, rows[0][1], "xa", "small", 0), (101, rows[1][1] + " more", None, "small", 0)]
    rows += [(200, None, "xa", "big", 0), (201, "½ ² 12 !", "xa", None, 0), (202, "", None, "big", 0)]
    clashing = {name: F.lit(1) for name in ("score", "n_lines", "dropped", "row", "ambiguous", "keys", "mix_copy")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(clashing)


def test_stages_keep_what_they_should(spark):
    docs = corpus(spark)
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "").checkpoint()
        kept[name] = docs.collect()
        assert docs.columns == columns, name
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert ids["language"] == ids["repeated lines"] == {*range(60), 100, 101}
    assert {r.doc_id: r.lang for r in kept["language"]}[101] == "xb"
    holders = {r.doc_id for r in kept["repeated lines"] if REPEATED in r.text}
    assert holders == {100} and all(r.n_chars == len(r.text) for r in kept["repeated lines"])
    assert len(ids["near duplicates"]) == 60 and 101 not in ids["near duplicates"]
    assert ids["source mixture"] == ids["near duplicates"]


def test_repeated_ids_with_null_texts_lose_no_row(spark):
    rows = [(1, f"{REPEATED}\nown"), (1, None), (2, REPEATED), (3, REPEATED), (None, REPEATED)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"dropped": F.lit(7), "n_lines": F.lit(8)})
    got = [tuple(r) for r in lines.drop_repeated_lines(docs, keep=("doc_id", "dropped", "n_lines")).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 7, "own", 2, 1), (1, 7, "", 1, 0), (2, 7, "", 1, 1), (3, 7, REPEATED, 1, 0), (None, 7, REPEATED, 1, 0)], key=str
    )


def test_very_long_and_repeated_texts(spark):
    text = (REPEATED + "\n") * 20_000
    docs = spark.createDataFrame([(i, text + str(i)) for i in range(3)] * 2, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(docs).collect())
    assert got == sorted([(0, 20_001, 20_000), (1, 20_001, 20_000), (2, 20_001, 0)] * 2)
    model = language.train(corpus(spark))
    found = language.predict(docs.withColumn("score", F.lit("kept?")), model, keep=("doc_id", "score")).collect()
    assert len(found) == 6 and len({r.lang_pred for r in found}) == 1 and all(0 < r.score <= 1 for r in found)
