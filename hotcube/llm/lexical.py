"""Ranked lexical search: the best documents for each of a set of queries.

A document's score for a query sums the weights of the query's terms that it
holds, each damped by how often it occurs and by the length of the document. All
arithmetic is in whole numbers, so ranks never depend on the order of additions.

Documents are searched in blocks. A block has one bitmap per term, and a query's
bitmaps side by side give each document a mask of the terms that it holds.
Documents with the same mask form a group, whose scores are at most the sum of
the largest contributions that any document of the block gets from each of its
terms. Groups are scored from the highest bound down, until the bound is below
the last of the best documents found so far. Most documents are never scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.llm.tables import save
from hotcube.operators.ranking import top_k_per_group

#: Documents in a block, and different terms of the queries that are answered in
#: one pass; a block holds a number for each of both.
BLOCK, TERMS = 1024, 8192
#: Groups scored first; each further step takes four times as many.
STEP = 8

#: Terms consist of letters and digits in ASCII, lower-cased, and of all characters beyond it.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

Query = tuple[int | None, list[bytes]]


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text, in order."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def query_blocks(items: DataFrame) -> Iterator[list[Query]]:
    """The queries, one at a time from the cluster, in blocks whose terms fit in
    one pass. Rows with equal ``item_id`` are one query with the terms of all."""
    block: list[Query] = []
    held: set[bytes] = set()
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).orderBy("item_id", "text")
    last: tuple[int | None, set[bytes]] | None = None

    def add(query: tuple[int | None, set[bytes]]) -> Iterator[list[Query]]:
        nonlocal block, held
        if block and len(held | query[1]) > TERMS:
            yield block
            block, held = [], set()
        held |= query[1]
        block.append((query[0], sorted(query[1])))

    for row in rows.toLocalIterator():
        found = set(terms(row["text"]))
        if last is not None and last[0] == row["item_id"]:
            last[1].update(found)
            continue
        if last is not None:
            yield from add(last)
        last = row["item_id"], found
    if last is not None:
        yield from add(last)
    if block:
        yield block


def matched(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, times``: each document's length in terms, and how
    often it holds those of ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                lengths.append(len(words))
                known = np.fromiter((i for i in map(vocabulary.get, words) if i is not None), np.int32)
                ids, n = np.unique(known, return_counts=True)
                found.append(ids)
                times.append(n.astype(np.int32))
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in found]))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(found)),
                 pa.ListArray.from_arrays(offsets, np.concatenate(times))], ["doc_id", "n_terms", "terms", "times"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<int>"))


class Search:
    """Keeps the ``k`` best documents of each query while blocks of them pass by."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int):
        self.queries, self.weights, self.documents, self.total, self.k = queries, weights, documents, total, k
        self.ids = [np.empty(0, np.int64)] * len(queries)
        self.scores = [np.empty(0, np.int64)] * len(queries)

    def block(self, ids: np.ndarray, lengths: list[int], owners: np.ndarray, found: np.ndarray, times: np.ndarray) -> None:
        """Search the documents ``ids``. ``owners``, ``found`` and ``times`` say which
        of them holds which term how often."""
        damping = np.array([10 + 90 * n * self.documents // self.total for n in lengths], np.int64)[owners]
        adds = np.zeros((len(self.weights), len(ids)), np.int64)
        adds[found, owners] = self.weights[found] * (1_000_000_000 * times // (1000 * times + 8 * damping))
        bitmaps, most = adds > 0, adds.max(axis=1)
        for number, held in enumerate(self.queries):
            held = held[most[held] > 0]
            if most[held].sum() >= self.least(number):
                self.groups(number, ids, adds, held, bitmaps[held], most[held])

    def least(self, number: int) -> int:
        """The score below which a document is not among the best."""
        return self.scores[number][-1] if len(self.scores[number]) == self.k else 1

    def groups(self, number: int, ids: np.ndarray, adds: np.ndarray, held: np.ndarray, bits: np.ndarray, most: np.ndarray) -> None:
        """Score one query's documents, group by group of equal masks."""
        masks = np.ascontiguousarray(np.packbits(bits, axis=0).T)
        _, first, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
        bounds = most @ bits[:, first]
        order = np.argsort(-bounds, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        place, at, step = place[group], 0, STEP
        while at < len(order) and bounds[order[at]] >= self.least(number):
            now = np.flatnonzero((place >= at) & (place < at + step))
            found = np.append(self.ids[number], ids[now])
            scores = np.append(self.scores[number], adds[held][:, now].sum(axis=0))
            best = np.lexsort((found, -scores))
            best = best[scores[best] > 0][:self.k]
            self.ids[number], self.scores[number] = found[best], scores[best]
            at, step = at + step, step * 4


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents for each
    query in ``items`` (``item_id, text``), best first, equal scores by ``doc_id``.

    Only scores above 0 count, so a query may have fewer results or none. Null texts
    have no terms. Rows of ``items`` with equal ids are one query with the terms of
    all. Repeated documents are documents like all others; one without a ``doc_id``
    counts in the statistics but is no result. Other columns are ignored.

    The queries are known beforehand and go to the documents, so the texts are read
    once for each block of queries and never shuffled. Every task returns its best
    ``k`` for each query.
    """
    results = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in query_blocks(items):
        results = results.unionByName(_best_of_tasks(docs, block, k))
    return top_k_per_group(results, ["item_id"], "score", k, ties=["doc_id"]).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def _best_of_tasks(docs: DataFrame, queries: list[Query], k: int) -> DataFrame:
    """``item_id, doc_id, score``: the ``k`` best documents of each task's share."""
    names = sorted(set().union(*(wanted for _, wanted in queries)))
    vocabulary = {name: i for i, name in enumerate(names)}
    table = save(matched(docs, vocabulary), "matched")
    documents, total = table.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(names), np.int64)
    # One row for each term of the queries at most.
    for term, n in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    wanted = [np.array([vocabulary[t] for t in found], np.int64) for _, found in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(wanted, weights, documents, total, k)
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            counts = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
            best.block(batch["doc_id"].to_numpy(), batch["n_terms"].to_pylist(), np.repeat(np.arange(len(counts)), counts),
                       batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64))
        sizes = [len(x) for x in best.ids]
        items = [item for (item, _), size in zip(queries, sizes) for _ in range(size)]
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
                                         ["item_id", "doc_id", "score"])
    return table.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")
