"""Byte-level BPE through a pair occurrence index.

All distinct pre-tokens of a batch stand in one symbol sequence. An index maps
each mergeable pair to every position where it occurs. The lowest active rank
is taken first, merged at all of its positions from left to right, and the
pairs that this makes on both sides join the index. A pre-token ends up as if
it had been merged alone, because merges never cross its ends.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.llm.pretokens import REMEMBERED, TOGETHER, Pretokens, byte_characters, is_plain, latin_pattern

#: The usual split pattern of byte-level BPE vocabularies, classes in brackets.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![\S])|[\s]+"
#: Pre-tokens indexed together; it bounds the memory of the index.
INDEXED = 100_000


class PairIndexCodec:
    """Encodes and decodes with the merges of a byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, letters = spec["model"]["vocab"], byte_characters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.first = np.array([vocab[c] for c in letters])
        self.merged = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        keys = np.array([a << 32 | b for a, b, _ in self.merged])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        # Ranks of the pairs that each symbol forms with a next and a previous one.
        self.with_next: dict[int, dict[int, int]] = {}
        self.with_previous: dict[int, dict[int, int]] = {}
        for rank, (a, b, _) in enumerate(self.merged):
            self.with_next.setdefault(a, {})[b] = rank
            self.with_previous.setdefault(b, {})[a] = rank
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in enumerate(letters)}
        self.bytes = {i: bytes(byte[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.any = regex.compile(SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.latin = latin_pattern(SPLIT)
        self.table = Pretokens(self.split, self.merge)

    def merge(self, pretokens: list[str]) -> list[list[int]]:
        """The ids of each pre-token; a special token's string has its own id."""
        out: list[list[int]] = []
        for at in range(0, len(pretokens), INDEXED):
            out += self._merge(pretokens[at:at + INDEXED])
        return out

    def _merge(self, pretokens: list[str]) -> list[list[int]]:
        # An id of -1 after each pre-token is in no pair, so merges stop there.
        joined = [[self.special[t]] if t in self.special else self.first[np.frombuffer(t.encode(), np.uint8)]
                  for t in pretokens] if self.special.keys() & set(pretokens) else None
        if joined is None:
            raw = [t.encode() for t in pretokens]
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            ids = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        else:
            lengths = np.fromiter(map(len, joined), np.int64, len(joined))
            ids = np.concatenate(joined)
        bounds = np.concatenate(([0], np.cumsum(lengths + 1)))
        symbols_array = np.full(bounds[-1], -1)
        symbols_array[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids

        # The index: positions by the rank of the pair that starts there.
        index: list[list[int] | None] = [None] * len(self.merged)
        pairs = symbols_array[:-1] << 32 | symbols_array[1:]
        slots = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[slots] == pairs)
        ranks = self.ranks[slots[at]]
        order = np.argsort(ranks, kind="stable")
        active, cuts = np.unique(ranks[order], return_index=True)
        for rank, positions in zip(active.tolist(), np.split(at[order], cuts[1:])):
            index[rank] = positions.tolist()

        active = active.tolist()  # sorted, hence a heap
        symbols = symbols_array.tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, whole = self.merged[rank]
            positions, index[rank] = sorted(index[rank]), None
            next_ranks, previous_ranks = self.with_next.get(whole, {}), self.with_previous.get(whole, {})
            for at in positions:
                gone = after[at]
                if symbols[at] != left or symbols[gone] != right:
                    continue  # a neighbour took one of the two
                following, previous = after[gone], before[at]
                symbols[at], symbols[gone] = whole, -2
                after[at], before[following] = following, at
                for found, start in ((previous_ranks.get(symbols[previous]), previous), (next_ranks.get(symbols[following]), at)):
                    if found is not None:
                        if index[found] is None:
                            index[found] = [start]
                            heapq.heappush(active, found)
                        else:
                            index[found].append(start)
        kept = np.array(symbols)
        ends = np.cumsum(kept >= 0)[bounds[1:] - 1].tolist()
        merged = kept[kept >= 0].tolist()
        return [merged[a:b] for a, b in zip([0, *ends], ends)]

    def split(self, chunk: str) -> list[str]:
        """Pre-tokens of a chunk; strings of special tokens stand alone."""
        if self.cut and self.cut.search(chunk):
            return [t for part in self.cut.split(chunk) for t in ([part] if part in self.special else self.any.findall(part))]
        return (self.latin if is_plain(chunk) else self.any).findall(chunk)

    def chunks(self, text: str) -> list[str]:
        """Cut before each space, where a pre-token always begins if no other
        white space follows; a text with such runs stays whole."""
        if not text or "<|" in text or text[-1] == " " or any(x in text for x in ("  ", " \n", " \t", " \r", " \xa0")) or not is_plain(text):
            return [text] if text else []
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)] if first else [*map(" ".__add__, rest)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null one has none."""
        if len(self.table) > REMEMBERED:
            self.table.restart()
        numbers = [self.table.numbers(self.chunks(text or "")) for text in texts]
        self.table.settle()
        return [self.table.ids(n).astype("<u4") for n in numbers]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> PairIndexCodec:
    """One codec per worker and tokenizer."""
    return PairIndexCodec(tokenizer_json)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER))


def encoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, as binary
    little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. A
    null text counts as empty and has no ids. Every row of ``docs`` gives one
    row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rows(batches):
            ids = codec(tokenizer_json).encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decoded(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids, text``: the text of each row's ids, special tokens included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(tokenizer_json).decode(memoryview(ids).cast("I").tolist()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])
    return tokens.mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids, text``: :func:`decoded` of :func:`encoded`, by one worker per
    task, which then holds the vocabulary and its words only once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_json)
        for batch in _rows(batches):
            ids = own.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([own.decode(x.tolist()) for x in ids], pa.string())],
                ["doc_id", "ids", "text"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip_digest(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoding and decoding every text."""
    return round_trip(docs, tokenizer_json).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
