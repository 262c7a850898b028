"""Chat digests and quality counts against plain versions that follow their
definitions word for word, and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

from hotcube.llm import bpe, chat, quality, token_files
from hotcube.llm.tables import scratch_path
from tests.llm.test_text_operators import table, tokenizer


def test_chat_digests(spark):
    # Made-up turns, many of which hold the template's own marks.
    rng, rows = random.Random(4), []
    for conv in range(60):
        for turn in range(rng.randint(1, 9)):
            said = "".join(rng.choice(["\\", "### ", "</turn>", "\n", "é", "word ", "### Assistant:"]) for _ in range(rng.randint(0, 12)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "system"]), said if rng.random() < 0.9 else None))
    rows.append((60, 0, "assistant", "long text \n" * 50_000))
    expected = {}
    for conv in range(61):
        turns = [(role, said or "") for c, _, role, said in rows if c == conv]
        learnt = "".join(said for role, said in turns if role == "assistant")
        expected[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{s}\n" for r, s in turns).encode()).hexdigest(),
                          len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    rng.shuffle(rows)
    found = chat.chat_digest(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in found.collect()} == expected


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            repeated |= set(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_counts(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source")
    # Made-up texts with odd white space, repeated lines and a very long one.
    odd = [None, "", " \n\t", "a b   c", "x y\n\nx y\n x y\nx y", "a a a a a a", "one two three four five six\n" * 20_000]
    rows = docs.unionByName(spark.createDataFrame([(-1 - i, t, None, "odd") for i, t in enumerate(odd)], docs.schema))
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = {r["doc_id"]: tuple(r[c] for c in names) for r in quality.quality_verdicts(rows).collect()}
    assert found == {i: plain_counts(t) for i, t in texts.items()}


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.chat_digest(chat.format_turns(turns)).isEmpty()
    assert bpe.round_trip_digest(docs, tokenizer("byte_bpe_50k.json")).isEmpty()
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer("word_bpe_49k.json").decode(), end_id=2)
    assert token_files.read_token_files(spark, path).isEmpty()
