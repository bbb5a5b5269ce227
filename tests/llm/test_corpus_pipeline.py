from __future__ import annotations

import pytest

import corpus_pipeline
from odd_rows import clashing, documents, prose


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    texts = {i: prose(i, 120, 40_000) for i in range(40)}
    leak = prose(900, 40, 40_000)
    texts |= {50: prose(50, 100, 40_000) + " " + leak, 51: "too short", 52: None, 53: texts[3].upper(), 54: texts[4], 55: ""}
    folder = str(tmp_path)
    documents(spark, texts, {i: f"src{i % 3}" for i in texts}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        assert out.columns[: len(docs.columns)] == docs.columns
        out.write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        left.append({r.doc_id for r in docs.collect()})
    good = set(range(40))
    assert left[0] == left[1] == good | {50, 53, 54}
    assert left[2] == good | {50, 53} and left[3] == good | {53} and left[4] <= left[3]
    assert sum(len(r.text.split()) for r in docs.collect()) > 0.8 * 40 * 120


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_any_ids_and_columns(spark, tmp_path, name, stage):
    leak = prose(900, 40, 40_000)
    folder = str(tmp_path)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = {(i, k): prose(10 * k + (i or 0), 120, 40_000) for i in (None, 7) for k in range(6)}
    gone = {(None, "copy"): texts[7, 2], (None, "leak"): prose(50, 100, 40_000) + " " + leak, (7, "short"): "too short", (7, "null"): None}
    docs = clashing(documents(spark, texts | gone))
    for extra in ("row_key", "kept_key", "copies", "repeat", "hit_key", "taken_key", "lines", "kept_lines", "line", "source_size"):
        docs = docs.selectExpr("*", f"concat('{extra}', doc_id) AS {extra}")
    out = stage(spark, docs, folder)
    assert out.columns[: len(docs.columns)] == docs.columns and len(set(out.columns)) == len(out.columns)
    out.write.parquet(f"{folder}/out")
    rows = spark.read.parquet(f"{folder}/out").collect()
    assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in rows for c in ("row_key", "copies", "repeat", "kept_lines"))
    left = {(r.doc_id, r.text) for r in rows}
    if name != "source mix":
        assert {(i, t) for (i, _), t in texts.items()} - left <= {(None, texts[7, 2]), (7, texts[7, 2])}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_documents_without_an_own_id_stay_apart(spark, tmp_path):
    leak = prose(900, 40, 40_000)
    texts = {(i, k): prose(10 * k + (i or 0), 120, 40_000) for i in (None, 7) for k in range(6)}
    texts |= {(None, "copy"): texts[7, 2], (None, "leak"): prose(50, 100, 40_000) + " " + leak, (7, "short"): "too short"}
    folder = str(tmp_path)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = documents(spark, texts)
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.near_copies, corpus_pipeline.decontamination):
        docs = stage(spark, docs, folder)
    want = [(i, texts[i, k]) for i in (None, 7) for k in range(6)]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.text)) for r in docs.collect())


def test_line_dedup_removes_lines_edited_at_both_ends(spark, tmp_path):
    words = prose(3, 30).replace("\n", " ").split()
    docs = documents(spark, {1: " ".join(words), 2: " ".join(["Changed", *words[1:-1], "here"]) + "\nkept tail"})
    assert {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, docs, str(tmp_path)).collect()} == {1: " ".join(words), 2: "kept tail"}
