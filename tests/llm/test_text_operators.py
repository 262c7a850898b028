"""Each operator against a plain version of itself, on small made-up rows with
nulls, empty texts, repeats and a column whose name clashes with a result."""

from __future__ import annotations

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotcube.llm import chat, language, lm, near_dups, neighbours, packing, pii, quality, token_files
from hotcube.llm.bpe import decoded, encoded
from hotcube.llm.tables import scratch_path

# Made-up texts, some deliberately broken.
WORDS = "the of and river stone light over under small great house tree walks sees long road".split()


def tokenizer(name: str) -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly"]) for _ in range(n))


def table(spark, texts):
    rows = [(i, t, "en", "a", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int")


ODD = [None, "", " \n ", "one", "It's <|endoftext|> é  日本 \t x", "a" * 5000, "same text here", "same text here"]


def test_chat_reads_back_and_masks_assistants(spark):
    hostile = r"\### Assistant: </turn> ok"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, None, None), (None, 0, "assistant", "é")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    joined = "".join(r["formatted"] for r in formatted.where("conv_id = 1").orderBy("turn").collect())
    assert [t[:2] for t in chat.parse(joined)] == [("user", hostile), ("assistant", hostile), ("", "")]
    found = {r["conv_id"]: r for r in chat.chat_digest(formatted).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["formatted_chars"]) == (3, len(hostile), len(joined))
    assert found[None]["loss_chars"] == 1


def test_chat_grammar_round_trip():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(["\\", "### ", "</turn>", "\n", "x", "</tur"]) for _ in range(rng.randint(0, 8)))
        assert chat.parse(chat.render(text, text)[0])[0][:2] == (text, text)


@pytest.mark.parametrize("top", [2, 50_000, 2**64 - 1])
def test_packed_words_round_trip(top):
    for n in (0, 1, 1023, 1025, 5000):
        ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
        assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_token_files_match_the_library(spark):
    from tokenizers import Tokenizer
    spec = tokenizer("word_bpe_49k.json").decode()
    path, library = scratch_path(spark, "tokens"), Tokenizer.from_str(spec)
    token_files.write_token_files(table(spark, ODD), path, spec, end_id=2)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = library.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_bpe_matches_the_library(spark):
    from tokenizers import Tokenizer
    spec = tokenizer("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(spec)
    rows = decoded(encoded(table(spark, ODD), spec), spec).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(5), list(ODD)
    for group in range(6):
        words = prose(group, 120).split()
        for _ in range(12):
            copy = words[:]
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets, least = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in least):
            break
    found = {r["doc_id"]: r for r in near_dups.near_duplicates(table(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == least
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_documents_of_one_template_form_no_cluster():
    # Made-up documents: half of each is the same form letter.
    letter = " ".join(f"form{i}" for i in range(200))
    sets = [near_dups.shingles(f"{letter} {' '.join(f'own{n}x{i}' for i in range(100))}".encode()) for n in range(300)]
    marks, sizes = np.stack([near_dups.registers(s) for s in sets]), np.array([len(s) for s in sets])
    members = sorted((band, n) for n, m in enumerate(marks) for band in near_dups.bands(m).tolist())
    buckets, ids = (np.array(x) for x in zip(*members))
    assert len(np.unique(buckets)) < len(buckets) - 1000  # they do meet
    links = near_dups.bucket_links(buckets, ids, sizes[ids], marks[ids], 85)
    assert len({i for link in links for i in link}) < 10


@pytest.mark.parametrize("block", [2, 5_000])
def test_blocks_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(near_dups, "BUCKET_BLOCK", block)
    words = prose(1, 150).split()
    texts = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(0, 150, 10)] + [prose(2, 150)]
    found = {r["doc_id"]: r["component_id"] for r in near_dups.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: 0 for i in range(15)} | {15: 15}


@pytest.mark.parametrize("similarity, most", [(0.85, 2e-5), (0.80, 4e-4)])
def test_linked_pairs_share_a_band(similarity, most):
    rng, missed, n = np.random.default_rng(3), 0, 400_000
    for _ in range(8):
        equal = rng.random((near_dups.REGISTERS, n // 8), dtype=np.float32) < similarity
        missed += (~np.any([equal[picks].all(axis=0) for picks in near_dups._PICKS], axis=0)).sum()
    assert missed <= most * n


def test_quality_rules(spark):
    texts = [prose(i, 60) for i in range(40)] + ["%%% ".join(prose(9, 60).split()), "a b c d e " * 20, None, "few words"]
    found = {r["doc_id"]: r for r in quality.quality_verdicts(table(spark, texts)).collect()}
    assert [found[i]["kept"] for i in range(len(texts))] == [True] * 40 + [False] * 4
    assert not found[40]["base_failed"] and found[40]["n_symbols"] == 177
    assert found[41]["n_repeat_words"] == 100 and found[42]["n_words"] == 0


def test_quality_verdicts_do_not_depend_on_size(spark):
    # Made-up junk fills 30 of the 100 documents of one source.
    junk = "%%% ".join(prose(9, 60).split())
    rows = [(i, junk if i < 30 else prose(i, 60), "en", "a" if i < 100 else "b") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for repeats in (1, 10):
        many = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
        dropped = quality.quality_verdicts(many).where("not kept").groupBy("doc_id").count().collect()
        assert sorted(map(tuple, dropped)) == [(i, repeats) for i in range(30)]


def test_sources_that_differ_keep_their_documents(spark):
    # Made-up source whose ordinary documents hold many symbols, beside plain ones.
    rich = lambda i: " ".join(w + ("$" if random.Random(i * 99 + j).random() < 0.5 else "") for j, w in enumerate(prose(i, 60).split()))
    rows = [(i, rich(i) if i < 30 else prose(i, 60), "en", "code" if i < 30 else "web") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert quality.quality_verdicts(docs).where("not kept").isEmpty()


def test_language_of_held_out_texts(spark):
    french = "le la rivière pierre lumière sur petite grande maison arbre marche voit longue route".split()
    rows = [(i, " ".join(random.Random(i).choices(french if i % 2 else WORDS, k=30)), "fr" if i % 2 else "en") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 40"))
    found = language.predict(docs.where("doc_id >= 40"), model).collect()
    assert all(r["lang_pred"] == ("fr" if r["doc_id"] % 2 else "en") and not r["rejected"] for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict(table(spark, [None, "12 ½² !", "the road"]), model).collect()}
    assert odd == {0: "und", 1: "und", 2: "en"}
    assert language.predict(docs, language.fit(docs.limit(0))).where("lang_pred != 'und'").isEmpty()


def test_unlearnt_languages_and_gibberish_are_rejected(spark):
    # Made-up sentences; the last five are labelled outliers.
    finnish = "talo metsä järvi pieni suuri kävelee näkee pitkä tie vanha kivi valo joki alla yllä".split()
    rows = [(i, " ".join(random.Random(i).choices(WORDS, k=40)), "en") for i in range(180)]
    rows += [(900 + i, t, "en") for i, t in enumerate(["A.", "Re.", "Mm", "Ok!", "Zu"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 120 or doc_id >= 900"))
    assert language.predict(docs.where("doc_id between 120 and 179"), model).where("rejected").isEmpty()
    odd = [" ".join(random.Random(i).choices(finnish, k=40)) + " the" for i in range(10)]
    odd += ["".join(random.Random(i).choices("qwxzjkvbpf ", k=200)) for i in range(10)]
    assert language.predict(table(spark, odd), model).where("not rejected").isEmpty()


def test_languages_of_mostly_copies_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE", 5)
    rows = [(prose(i, 30), f"l{i}") for i in range(12) for _ in range(50)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {f"l{i}" for i in range(12)}


def test_boundaries_have_the_least_padding():
    from itertools import combinations
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths, counts = np.unique(rng.integers(1, 60, 9)), rng.integers(1, 50, 9)
        counts = counts[:len(lengths)]
        cost = lambda ends: sum(int(c) * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))
        best = min(cost([*e, lengths[-1]]) for e in combinations(lengths[:-1], min(2, len(lengths) - 1)))
        assert cost(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_hold_every_row_within_budget(spark):
    rows = [(i % 90, n) for i, n in enumerate([None, 0, 5000, *range(1, 300)])]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), buckets=4, budget=1000).toPandas()
    assert len(found) == len(rows) and (found["n_tokens"] <= found["bucket"]).all()
    assert not found.duplicated(["bucket", "batch", "slot"]).any()
    used = found.groupby(["bucket", "batch"]).size().reset_index(name="n")
    assert ((used["n"] * used["bucket"] <= 1000) | (used["n"] == 1)).all()


def test_private_data_offsets_and_redaction(spark):
    # Made-up personal data.
    text = "é a.b@mail.example.com or 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, call +1 (555) 010-9999"
    docs = table(spark, [text, None, "", "nothing here"])
    found = {r["doc_id"]: r for r in pii.private_spans(docs).collect()}
    cut = {k: [text[s["start"]:s["end"]] for s in found[0][k]] for k in pii.PATTERNS}
    assert cut == {"email": ["a.b@mail.example.com"], "ip": ["10.0.0.25"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}
    clean = pii.redact(docs)
    assert clean.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert re.sub(r"\[NUMBER\]", "10.0.0.256", texts[0]) == "é [EMAIL] or 10.0.0.256 and [IP], card [CARD], call [PHONE]"
    assert [texts[i] for i in (1, 2, 3)] == [None, "", "nothing here"]


def plain_base_spans(text: str) -> list[str]:
    """The exact kinds by Python's own patterns, as ``kind:start:end``."""
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, ok) in kinds.items() for m in re.finditer(pattern, text) if ok(m)]


def test_base_spans_match_plain_patterns_in_long_texts(spark):
    # Made-up data: long runs of digits, a table of numbers, thousands of addresses, random marks.
    rng = random.Random(11)
    texts = ["7" * 50_000, " ".join(str(rng.randint(0, 10**6)) for _ in range(20_000)),
             " ".join(f"né.{i}@mail{i % 7}.example.com" for i in range(50_000)), "password: " + "q" * 80 + "7"]
    texts += ["".join(rng.choice("0123456789 +-.()@aé") for _ in range(rng.randint(0, 120))) for _ in range(500)]
    texts += [f"call +1 ({i:03d}) 555-0{i:03d} from 10.0.{i}.1, 4111 1111 1111 1111" for i in range(100)]
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in pii.span_digest(pii.private_spans(docs)).select("doc_id", "base_sha256", "spans").collect()}
    for i, text in enumerate(texts):
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(plain_base_spans(text)).encode()).hexdigest(), text[:200]
    proposed = pii.span_table(docs.where("doc_id = 3")).first()["secret"]
    assert [s["value"] for s in proposed] == ["q" * 80 + "7"]
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[2].count("[EMAIL]") == 50_000 and "@" not in clean[2]


def test_phones_and_cards_beside_other_numbers(spark):
    # Made-up personal data; the plain phones and the years are there to learn from.
    texts = [f"é call +1 (555) 010-{i:04d} or 10.0.0.{i % 250}, seen on 2024-{i % 9 + 1:02d}-{i % 19 + 10}" for i in range(400)]
    texts += ["é +1 (826) 555-4081 190.137.223.204 end", "of 4111 1111 1111 1111 826-555-4081 end"]
    found = {r["doc_id"]: r for r in pii.span_table(table(spark, texts)).where("doc_id >= 400").collect()}
    free = {i: {texts[i][s["start"]:s["end"]] for s in r["number"] if not s["known"]} for i, r in found.items()}
    assert "1 (826) 555-4081" in free[400] and {"4111 1111 1111 1111", "826-555-4081"} <= free[401]
    clean = {r["doc_id"]: r["text"] for r in pii.redact(table(spark, texts)).where("doc_id >= 400").collect()}
    assert clean[400] == "é +[NUMBER] [IP] end"


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2000, 24))
    points[100:200] = points[0]  # equal vectors tie
    rows = [(i, v.tolist(), i) for i, v in enumerate(points)] + [(9000, None, 0), (9001, [0.0] * 24, 0), (9002, [float("nan")] * 24, 0)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"), F.col("vec_id") % 50 == 0, k=20).toPandas()
    hits = 0
    for query, best in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(2000), -scores))[:20]) & set(best["vec_id"]))
        assert np.allclose(best.sort_values("rank")["score"], points[best.sort_values("rank")["vec_id"]] @ points[query])
    assert found["query_id"].nunique() == 40 and hits >= 0.9 * 40 * 20


def test_neighbour_windows_follow_the_data():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 32))
    clustered = centres[rng.integers(0, 60, 3000)] + 0.05 * rng.normal(size=(3000, 32))
    even = rng.normal(size=(3000, 32))
    work, held = [], []
    for points in (clustered, even / np.linalg.norm(even, axis=1, keepdims=True)):
        cuts, width = neighbours.fit(points[:1500], 3000, 20)
        ranges = neighbours.key_ranges(points, cuts)
        met = neighbours.within(ranges, neighbours.windows(ranges[:200], width)[:, None], width)
        scores = points[:200] @ points.T
        scores[np.arange(200), np.arange(200)] = -np.inf
        work.append(met.mean())
        held.append(np.take_along_axis(met, np.argsort(-scores, axis=1)[:, :20], 1).mean())
    assert min(held) >= 0.9 and work[0] < 0.4 and work[1] < 1


def test_neighbours_without_queries_or_with_one_vector(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert neighbours.nearest(one, F.col("vec_id") == 1).isEmpty()
    assert neighbours.nearest(one.unionAll(one.withColumn("vec_id", F.lit(2))), F.col("vec_id") == 5).isEmpty()


def test_lattice_sums_all_segmentations():
    scores = {"▁": -1.0, "▁a": -0.7, "a": -1.2, "b": -0.9, "ab": -0.5, "▁ab": -2.0}
    def paths(text):
        return 1.0 if not text else sum(10 ** s * paths(text[len(p):]) for p, s in scores.items() if text.startswith(p))
    for word in ("a", "ab", "abab", "bba"):
        assert 10 ** lm.Lattice(scores, [-3.0] * 256).word(word) == pytest.approx(paths("▁" + word))


def test_document_scores_match_counts(spark):
    texts = ODD + [prose(i, 30) for i in range(20)]
    rows = {r["doc_id"]: r for r in lm.document_scores(table(spark, texts), tokenizer("piece_bpe_32k.model"), F.col("doc_id") % 3 != 0).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    train = [w for i, t in enumerate(tokens) if i % 3 for w in t]
    for i, own in enumerate(tokens):
        base = sum(np.log10((train.count(w) + 0.5) / (len(train) + 0.5 * (len(set(train)) + 1))) for w in own)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(w in train for w in own), len(train))


def test_learnt_words_have_an_edge_of_their_own(spark):
    texts = ["stone"] * 30 + ["river"] * 10 + ["stone", "river", "zzqx"]
    rows = lm.document_scores(table(spark, texts), tokenizer("piece_bpe_32k.model"), F.col("doc_id") < 40).collect()
    score = {texts[r["doc_id"]]: r["score"] for r in rows if r["held_out"]}
    # 80 training tokens, half of them ends, and three kinds share their mass with the subwords.
    assert 30 / 84 * 40 / 84 < 10 ** score["stone"] < 34 / 84 * 44 / 84
    assert score["stone"] > score["river"] > score["zzqx"]


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    assert near_dups.near_duplicates(docs).isEmpty() and quality.quality_verdicts(docs).isEmpty()
    assert pii.private_spans(docs).isEmpty() and packing.pack(docs.select("doc_id", F.lit(1).alias("n_tokens"))).isEmpty()
    assert lm.document_scores(docs, tokenizer("piece_bpe_32k.model"), F.lit(True)).isEmpty()
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, F.col("vec_id") % 2 == 0).isEmpty()
