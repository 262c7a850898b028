"""The stages on small made-up documents: each takes effect, and clean
documents reach the end."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from hotcube.llm import tables

WORDS = "the of and river stone light over under small great house tree walks sees long road".split()


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up rows, with columns that clash with names the operators use.
    texts = {i: prose(i) for i in range(30)} | {
        30: prose(3), 31: prose(4) + " end", 32: "few words", 33: None, 34: "", 35: "12345 67890 " * 20,
        36: prose(36) + " write to jo.doe@mail.example.com"}
    rows = [(i, t, "en", "web" if i % 3 else None, 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int, row string")


def test_every_document_that_stays_is_packed_once(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed) == [*range(30), 36]


def test_stages_before_the_last_keep_the_columns(spark, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns, name
        assert stage(spark, documents.limit(0), "").isEmpty(), name
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert text[36].endswith("write to [EMAIL]") and text[5] == prose(5)


def test_repeated_rows_stay_once(spark, documents):
    docs = documents.where("doc_id < 10").unionAll(documents.where("doc_id in (3, 7)"))
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [*range(10)]


def test_verdicts_reach_single_rows(spark, documents):
    # Clean and rejected documents share an id, or have none.
    texts = {i: prose(100 + i) for i in range(20)} | {20: "few words", 21: "few words", 22: prose(100), 23: prose(101)}
    ids = {5: None, 6: None, 20: 7, 21: None, 22: 7, 23: None}
    rows = [(ids.get(i, i), text, "en", "web", i) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, own long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted(r["own"] for r in docs.collect()) == list(range(20))


def test_copies_at_four_fifths_are_dropped(spark):
    # Made-up words; two changed ones leave 106 of 126 five-word runs in common.
    words = [f"w{i}" for i in range(120)]
    copy = ["changed" if i in (40, 80) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, prose(3))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [1, 3]


def test_language_stage_stores_no_copy_of_the_documents(spark, tmp_path, monkeypatch):
    rows = [(i, "".join(random.Random(i).choices("etaoin shrdlu", k=2000)), "en") for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents"))
    monkeypatch.setattr(tables, "scratch_path", lambda _, name: str(tmp_path / "saved" / name))
    size = lambda folder: sum(f.stat().st_size for f in (tmp_path / folder).rglob("*.parquet"))
    kept = corpus_pipeline.known_language(spark, spark.read.parquet(str(tmp_path / "documents")), "")
    assert kept.count() > 150
    assert size("saved") < size("documents") / 10
