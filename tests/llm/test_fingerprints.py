"""Fingerprints: equality, edits and likeness."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from hotcube.llm import fingerprints as fp
from hotcube.llm.jobs import documents


def written():
    return fp.written(F.col("vector")).alias("written")


def of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r.written for r in fp.fingerprints(rows, ["i"]).orderBy("i").select(written()).collect()]


def test_order_of_paragraphs_does_not_matter_but_their_content_does(spark):
    a, b, again, joined, twice, spaced, empty, null = of(spark, [
        "one two three\nfour\n", "four\n\none two three", "one two three\nfour\n", "one two threefour", "four\nfour", "four\nfour ", "", None])
    assert a == b == again and empty == null
    assert len({a, joined, twice, spaced, empty}) == 5


def test_sums_and_differences_are_those_of_the_texts(spark):
    parts = ["Ein Absatz mit mehr als fünf Wörtern.\n\nx", "y  z\ty", "日本語 🙂"]
    whole, rest = of(spark, ["\n".join(parts), "\n".join(parts[:2])])
    rows = spark.createDataFrame([tuple(parts)], "a string, b string, c string").select(F.inline(F.array(*(
        F.struct(F.lit(n).alias("n"), F.col(n).alias("text")) for n in "abc"))))
    vectors = fp.fingerprints(rows, ["n"]).groupBy().pivot("n", list("abc")).agg(F.first("vector"))
    total = fp.plus(fp.plus(F.col("a"), F.col("b")), F.col("c"))
    got = vectors.select(fp.written(total), fp.written(fp.minus(total, F.col("c"))), fp.written(fp.plus(F.col("a"), fp.nothing())), fp.written(F.col("a"))).first()
    assert got[0] == whole and got[1] == rest and got[2] == got[3]


def plain_edits(rows):
    """``doc_id, n_chars, edited text, next text`` by sorting all rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        yield i, len(text), text[:len(text) - cut] + following[:cut], following


def check_edits(spark, docs):
    rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    expected = {i: (n, edited, following) for i, n, edited, following in plain_edits(rows)}
    texts = dict(rows)
    got = fp.edit_fingerprints(docs).collect()
    assert len(got) == len(rows)
    direct = spark.createDataFrame([(i, edited) for i, (_, edited, _) in expected.items()], "i long, text string")
    direct = {r.i: r.written for r in fp.fingerprints(direct, ["i"]).select("i", written()).collect()}
    for r in got:
        n, edited, following = expected[r.doc_id]
        assert (r.n_chars, r.edited_sha256, r.edited_fingerprint) == (n, hashlib.sha256(edited.encode()).hexdigest(), direct[r.doc_id])
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert r.near_next == 1 or texts[r.doc_id] != following
    return got


def test_edits_of_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        got = check_edits(spark, documents(spark, folder))
        clear = [r for r in got if r.n_chars > 500]
        assert sum(r.near_edited for r in clear) / len(clear) > 0.6
        assert sum(r.near_edited > r.near_next for r in clear) > 0.98 * len(clear)


def test_edits_of_odd_rows(spark, monkeypatch):
    # Texts made up for the test: empty, null, very long, one document, far ids and none.
    schema = "doc_id long, text string, stretch string, at string"
    rows = [(7, None, "x", "y"), (-5, "", None, None), (10**15, "a b c\n" * 3, "", ""), (8, "x" * 100_000, "", ""), (9, "wort " * 50_000, "", "")]
    check_edits(spark, spark.createDataFrame(rows, schema))
    check_edits(spark, spark.createDataFrame([(None, "only one")], schema.replace(", stretch string, at string", "")))
    monkeypatch.setattr(fp, "QUANTILES", 3)
    check_edits(spark, spark.createDataFrame([(i * i, f"text {i} of many\n" * (i % 5)) for i in range(300)], "doc_id long, text string"))
    assert fp.edit_fingerprints(spark.createDataFrame([], schema)).collect() == []
    repeated = fp.edit_fingerprints(spark.createDataFrame([(1, "same words here")] * 3 + [(None, "none")] * 2, "doc_id long, text string")).collect()
    assert len(repeated) == 5 and len({r.fingerprint for r in repeated}) == 2
