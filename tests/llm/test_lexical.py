"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

from hotcube.llm import lexical
from hotcube.llm.jobs import benchmark_search, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, k=10):
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    documents, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    found = set()
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in TERM.findall((text or "").translate(LOWER))}
        scores = []
        for doc, c in held:
            m = 10 + 90 * c.total() * documents // total if total else 0
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_search_of_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        got = benchmark_search(spark, folder).collect()
        items = spark.read.parquet(f"{folder}/benchmark.parquet")
        assert len(got) == len({(r.item_id, r.rank) for r in got})
        assert set(map(tuple, got)) == plain_search(rows(documents(spark, folder), "doc_id", "text"), rows(items, "item_id", "text"))


def test_search_in_several_passes_and_small_blocks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(lexical, "TERMS", 300)
    monkeypatch.setattr(lexical, "BLOCK", 7)
    monkeypatch.setattr(lexical, "STEP", 1)
    docs, items = documents(spark, sf0001), spark.read.parquet(f"{sf0001}/benchmark.parquet")
    for k in (1, 25):
        assert set(map(tuple, lexical.search(docs, items, k).collect())) == plain_search(
            rows(docs, "doc_id", "text"), rows(items, "item_id", "text"), k)


def test_search_of_odd_rows(spark):
    # Texts made up for the test: ties, nulls, separators only, other scripts, a very long text, repeated queries.
    docs = [(5, "red fox"), (3, "Red, FOX!"), (4, "red"), (8, None), (9, ""), (10, " .-_ \n"), (None, "red fox"), (11, "x " * 100_000 + "fox"),
            (12, "Ünïcode 日本 \x85é"), (13, "É é ünïcode")]
    items = [(1, "RED fox red"), (2, None), (3, "..."), (4, "é"), (5, "unknown"), (None, "日本")]
    frame = lambda values, name: spark.createDataFrame([(*v, 1, "x") for v in values], f"{name} long, text string, score int, terms string")
    assert set(map(tuple, lexical.search(frame(docs, "doc_id"), frame(items, "item_id"), 3).collect())) == plain_search(docs, items, 3)
    split = lexical.search(frame(docs, "doc_id"), frame([(1, "red"), (1, "fox"), (1, "fox")], "item_id"), 3)
    assert set(map(tuple, split.collect())) == plain_search(docs, items[:1], 3)
    assert lexical.search(frame(docs, "doc_id"), frame([], "item_id")).collect() == []
    assert lexical.search(frame([], "doc_id"), frame(items, "item_id")).collect() == []
