"""The corpus pipeline, stage by stage, on rows made for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from ticketlens.llm.tables import saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n)) + "."


def write(spark, folder, rows, items):
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int("%%%" not in (t or "")), 0) for i, t, _ in rows if i is not None],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_takes_effect(spark, tmp_path):
    item = words(25, 1)
    rows = [(i, words(60, i + 10), f"s{i % 3}") for i in range(80)] + [(i, "%%% BUY!! " * 30, "s1") for i in range(100, 140)]
    # The card number is a public test number.
    rows += [(200, rows[5][1], "s2"), (200, rows[5][1], "s2"), (201, f"{words(30, 900)} {item}", "s0"),
             (202, words(40, 901) + " card 4111111111111111", "s0"), (203, None, None), (None, "", "s0")]
    docs = write(spark, tmp_path, rows, [(1, item), (2, rows[3][1].split()[0])])  # a one-word item drops nothing
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns[:5] == COLUMNS
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not kept["quality"].keys() & set(range(100, 140)) and set(range(80)) <= kept["quality"].keys()
    assert kept["quality"].keys() - kept["near duplicates"].keys() == {200}
    assert kept["near duplicates"].keys() - kept["benchmark leaks"].keys() == {201}
    assert "4111111111111111" not in kept["personal data"][202]
    assert kept["source mix"] == kept["personal data"]


def test_empty_documents(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
