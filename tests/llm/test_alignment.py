"""Alignments of two tokenizers against whole-text encoding by their own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from hotcube.llm import alignment as al
from hotcube.llm.jobs import documents, tokenizer_file
from hotcube.llm.pretokens import byte_characters


@pytest.fixture(scope="module")
def align_text():
    """Tokens, groups and links of one text, encoded whole."""
    import sentencepiece
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    byte = {c: i for i, c in enumerate(byte_characters())}

    def of_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def run(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        raw = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]], [of_b(i) for i in ids[1]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in raw):
            return None
        owners = [np.repeat(np.arange(len(x)), [len(t) for t in x]).tolist() for x in raw]
        links = [(ids[0][i], ids[1][j]) for i, j in dict.fromkeys(zip(*owners))]
        ends = [np.cumsum([len(t) for t in x]).tolist() for x in raw]
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
            groups.append(",".join(map(str, ids[0][i:k])) + "|" + ",".join(map(str, ids[1][j:m])))
            i, j = k, m
        return len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    return run


def plain_digest(rows, align_text):
    found = {i: align_text(text or "") for i, text in rows}
    counts = Counter(pair for x in found.values() if x for pair in set(x[3]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {(i, 0, 0, 0, 0, 0, 0, "") if x is None else
            (i, *x[:3], len(x[3]), sum(counts[p] == best[p[0]] for p in x[3]), sum(counts[p] for p in x[3]), x[4])
            for i, x in found.items()}


def digest(docs):
    return {tuple(r) for r in al.alignment_digest(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")).collect()}


def test_shared_cuts_are_the_common_ends():
    rng = random.Random(5)
    for _ in range(2000):
        n = rng.randint(1, 40)
        a, b = (np.array(sorted({n, *rng.sample(range(1, n + 1), rng.randint(1, n))})) for _ in range(2))
        assert a[al.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_of_all_documents(spark, sf001, odd, align_text):
    for folder in (sf001, odd):
        docs = documents(spark, folder)
        assert digest(docs) == plain_digest([tuple(r) for r in docs.select("doc_id", "text").collect()], align_text)


def test_alignment_of_odd_texts(spark, align_text, monkeypatch):
    # White space in all places, special tokens as plain text, bytes that one tokenizer changes, long words.
    texts = [None, "", " ", "\n", "a  b", "  a ", "a\n\n b", "a \n \t b  c", "<|endoftext|> x </s> <unk>", "ﬁ x", "\x00a b", "a▁b", "é x",
             "a　b", "a\x85 b", " \x1cb c", "日本語 テスト🙂 ok", "a\xa0 b", "don't  's 12,5", "x" * 5000 + " ", "1" * 5000, "$ $$  $$$   $"]
    rng = random.Random(3)
    texts += ["".join(rng.choice(" \n\tab,.é1'日🙂▁") for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    monkeypatch.setattr(al, "BROADCAST_PAIRS", 0)
    rows = list(enumerate(texts))
    assert digest(spark.createDataFrame(rows, "doc_id long, text string")) == plain_digest(rows, align_text)


def test_alignment_of_repeated_rows_and_clashing_columns(spark, align_text):
    schema = "doc_id long, text string, pair string, row int, count int"
    rows = [(1, "same text", "p", 1, 1)] * 3 + [(None, "same text", "p", 1, 1)]
    got = al.alignment_digest(spark.createDataFrame(rows, schema), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")).collect()
    assert sorted((r.doc_id is None, r.count_sum) for r in got) == [(False, 4 * r.n_links) for r in got[:3]] + [(True, 4 * got[0].n_links)]
    assert digest(spark.createDataFrame([], schema)) == set()
