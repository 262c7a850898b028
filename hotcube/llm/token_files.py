"""Token-id files in a word-aligned code (Simple-8b: Anh and Moffat, "Index
compression using 64-bit words", 2010).

Each 64-bit word holds a 4-bit selector and 60 bits of ids, all of the width
that the selector names. Ids too wide for any selector are escaped: the word
then holds their place in a list of full 64-bit values. Ids are coded in
blocks of 1,024 with the offset of each block's first word, so all blocks of a
segment decode at once with array operations.

The table's rows are segments of whole documents. They lie in ascending
``doc_id`` order: files by range, segments within a file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.llm.pretokens import REMEMBERED, TOGETHER, Pretokens, byte_characters, is_plain, latin_pattern

WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
ESCAPE = 15
BLOCK = 1024
#: Ids gathered before a segment is written; a longer document is one segment.
SEGMENT = 1 << 18

SCHEMA = ("shard int, segment int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "words binary, offsets binary, escapes binary")
SPLIT = r"[\p{L}]+|[\p{N}]|'s|'t|'re|'ve|'m|'ll|'d|[^\s\p{L}\p{N}]+"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, offsets, escapes`` of unsigned 64-bit ids."""
    n = len(ids)
    rows = -(-n // BLOCK)
    values = np.zeros(rows * BLOCK, np.uint64)
    values[:n] = ids
    bits = np.frexp(values.astype(np.float64))[1]
    need = np.searchsorted(WIDTHS, np.arange(66))[bits].astype(np.int8).reshape(rows, BLOCK)
    column = np.arange(BLOCK, dtype=np.int16)
    choice = np.full((rows, BLOCK), len(WIDTHS), np.int8)
    for s in range(len(WIDTHS) - 1, need.min(initial=0) - 1, -1):
        # Distance to the next id that is too wide; a block's end never is.
        wide = np.where(need > s, column, np.int16(2 * BLOCK))
        free = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1] - column
        np.copyto(choice, np.int8(s), where=free >= COUNTS[s])
    steps = np.append(COUNTS, 1)[choice].ravel()
    limit = np.minimum(np.arange(1, rows + 1) * BLOCK, n)
    at, blocks = np.arange(rows) * BLOCK, np.arange(rows)
    starts, owners = [], []
    while len(at):
        starts.append(at)
        owners.append(blocks)
        at = at + steps[at]
        go = at < limit[blocks]
        at, blocks = at[go], blocks[go]
    starts = np.concatenate([np.empty(0, np.int64), *starts])
    owners = np.concatenate([np.empty(0, np.int64), *owners])
    order = np.argsort(starts, kind="stable")
    starts, owners = starts[order], owners[order]
    chosen = choice.ravel()[starts]
    words = np.empty(len(starts), np.uint64)
    for s in np.unique(chosen):
        mine = chosen == s
        if s == len(WIDTHS):
            escapes = values[starts[mine]]
            words[mine] = np.arange(len(escapes), dtype=np.uint64) | np.uint64(ESCAPE << 60)
            continue
        place = np.arange(COUNTS[s])
        inside = starts[mine][:, None] + place
        packed = np.where(inside < (owners[mine][:, None] + 1) * BLOCK, values[np.minimum(inside, len(values) - 1)], np.uint64(0))
        words[mine] = np.bitwise_or.reduce(packed << (place * WIDTHS[s]).astype(np.uint64), axis=1) | np.uint64(int(s) << 60)
    offsets = np.searchsorted(owners, np.arange(rows)).astype(np.uint32)
    return words, offsets, escapes if len(WIDTHS) in chosen else np.empty(0, np.uint64)


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ids that :func:`pack` coded."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [1, 1])[selectors]
    before = np.cumsum(counts) - counts
    owners = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets.astype(np.int64), len(words))))
    starts = before - before[offsets.astype(np.int64)][owners] + owners * BLOCK
    out = np.zeros(len(offsets) * BLOCK, np.uint64)
    for s in np.unique(selectors):
        mine = selectors == s
        if s == ESCAPE:
            out[starts[mine]] = escapes[(words[mine] & np.uint64(2**60 - 1)).astype(np.int64)]
            continue
        place = np.arange(COUNTS[s])
        values = (words[mine][:, None] >> (place * WIDTHS[s]).astype(np.uint64)) & np.uint64(2 ** int(WIDTHS[s]) - 1)
        to = starts[mine][:, None] + place
        inside = to < (owners[mine][:, None] + 1) * BLOCK
        out[to[inside]] = values[inside]
    return out[:n]


class LibraryEncoder:
    """Ids from the tokenizers library for a lower-casing word BPE.

    The library cuts a text into pre-tokens and merges each alone, so each
    distinct pre-token is given to its model once. Texts beyond Latin-1, or
    that may name special tokens, go through the library whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_characters()
        self.table = Pretokens(latin_pattern(SPLIT).findall, self.encode_new)

    def encode_new(self, pretokens: list[str]) -> list[list[int]]:
        model = self.tokenizer.model
        spelt = (t if t.isascii() else t.encode().decode("latin-1").translate(self.letters) for t in pretokens)
        return [[x.id for x in model.tokenize(t)] for t in spelt]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; a null text has none."""
        for at in range(0, len(texts), TOGETHER):
            yield from self._encode(texts[at:at + TOGETHER])

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.table) > REMEMBERED:
            self.table.restart()
        found = []
        for text in texts:
            text = text or ""
            if is_plain(text) and not any(s in text for s in self.special):
                found.append((True, self.table.numbers(text.lower().split())))
            else:
                found.append((False, np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)))
        self.table.settle()
        return [self.table.ids(x) if known else x for known, x in found]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> LibraryEncoder:
    """One encoder per worker and tokenizer."""
    return LibraryEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text of ``docs``, append ``end_id`` to each, and
    write the ids to a new table at ``path`` in ascending ``doc_id`` order.

    A null or empty text is the end id alone. Rows with equal ``doc_id`` are
    ordered by text; a null ``doc_id`` comes first. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, before = TaskContext.get().partitionId(), 0, 0
        ids, docs_in, size = [], [], 0

        def done() -> pa.RecordBatch:
            words, offsets, escapes = pack(np.concatenate(ids))
            row = [shard, segment, before, size, docs_in, [len(x) for x in ids],
                   words.astype("<u8").tobytes(), offsets.astype("<u4").tobytes(), escapes.astype("<u8").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)],
                                              [c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for doc, found in zip(batch["doc_id"].to_pylist(), encoder(tokenizer_json).encode(batch["text"].to_pylist())):
                ids.append(np.append(found, np.uint32(end_id)))
                docs_in.append(doc)
                size += len(ids[-1])
                if size >= SEGMENT:
                    yield done()
                    segment, before = segment + 1, before + size
                    ids, docs_in, size = [], [], 0
        if ids:
            yield done()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document of a token table, with
    the number of ids before it and its own as little-endian unsigned 32-bit
    integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = unpack(*(np.frombuffer(x[c], t) for c, t in (("words", "<u8"), ("offsets", "<u4"), ("escapes", "<u8"))),
                             x["n_ids"]).astype("<u4")
                ends = np.cumsum(x["lengths"])
                starts = ends - x["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["shard"]] * len(ends), pa.int32()), pa.array(x["doc_ids"], pa.int64()),
                     pa.array(starts + x["ids_before"], pa.int64()), pa.array(x["lengths"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["shard", "doc_id", "start", "n_tokens", "ids"])

    table = spark.read.schema(SCHEMA).parquet(path)
    # One row per file: where each range of documents begins.
    shards = (table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start")))
    return (table.mapInArrow(run, "shard int, doc_id long, start long, n_tokens long, ids binary")
            .join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))


def token_digest(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of a table read by :func:`read_token_files`."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
