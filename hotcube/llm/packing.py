"""Batches of similar length with as little padding as possible.

A histogram of all sequence lengths goes through a dynamic programme that
finds the bucket boundaries with the least padding in total. Within a bucket
every sequence is padded to the boundary, and batches fill a budget of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.llm.tables import save
from hotcube.llm.token_files import encoder

BUCKETS = 16
#: Lengths are rounded up to a multiple of this, as hardware prefers.
ALIGNED = 16
#: Tokens in a batch, padding included; a longer sequence is a batch of its own.
BUDGET = 65_536
#: Sequences numbered by one task.
NUMBERED = 100_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Boundaries, ascending, that minimise the padded total.

    ``lengths`` are distinct and ascending. The best last cut never moves back
    as more lengths are covered, so each layer is solved by halving.
    """
    n, below = len(lengths), np.concatenate(([0], np.cumsum(counts))).astype(np.float64)
    cost = np.concatenate(([0.0], np.full(n, np.inf)))
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            i = (low + high) // 2
            j = np.arange(first, min(last, i - 1) + 1)
            totals = cost[j] + lengths[i - 1] * (below[i] - below[j])
            best = int(totals.argmin())
            new[i], cut[i] = totals[best], j[best]
            todo += [(low, i - 1, first, cut[i]), (i + 1, high, cut[i], last)]
        cost = new
        cuts.append(cut)
    found, i = [], n
    for cut in reversed(cuts):
        if i:
            found.append(int(lengths[i - 1]))
            i = cut[i]
    return found[::-1]


def token_lengths(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text, with one end token; a null text is
    that token alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(x) + 1 for x in encoder(tokenizer_json).encode(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])
        # The worker goes on to other jobs, which need the memory more than these words.
        encoder(tokenizer_json).table.restart()
        pa.default_memory_pool().release_unused()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_tokens long")


def pack(lengths: DataFrame, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """``doc_id, n_tokens, bucket, batch, slot`` for every row of ``lengths``.

    ``bucket`` is the length to pad to, ``batch`` numbers the batches of a
    bucket from 0 and ``slot`` the sequences of a batch. Nothing is cut or
    dropped: the last bucket holds the longest sequence. Null lengths count
    as 0. Repeated rows are packed each on its own.
    """
    # Rows are dealt into parts by a number of their own, as many may share a doc_id.
    lengths = save(lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), F.monotonically_increasing_id().alias("row")), "lengths")
    aligned = (F.ceil(F.greatest("n_tokens", F.lit(1)) / ALIGNED) * ALIGNED).cast("long")
    # One row for each aligned length that occurs.
    histogram = lengths.groupBy(aligned.alias("length")).count().orderBy("length").collect()
    ends = best_boundaries(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets) if histogram else [ALIGNED]
    bucket = F.coalesce(*(F.when(F.col("n_tokens") <= end, F.lit(end)) for end in ends)).cast("long")
    groups = sum(r[1] for r in histogram) // NUMBERED + 1
    dealt = lengths.withColumn("bucket", bucket).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    # Rows are numbered within parts of a bucket; parts follow each other.
    own = Window.partitionBy("bucket").orderBy("part")
    before = dealt.groupBy("bucket", "part").count().select("bucket", "part", (F.sum("count").over(own) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("doc_id", "n_tokens")) - 1
    size = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket"))).cast("long")
    return (dealt.withColumn("number", number).join(before, ["bucket", "part"])
            .withColumn("number", F.col("number") + F.col("before"))
            .select("doc_id", "n_tokens", "bucket", F.floor(F.col("number") / size).alias("batch"), (F.col("number") % size).alias("slot")))
