"""Nearest neighbours by inner product through shifted space-filling curves.

Vectors are rotated at random, a few coordinates are cut into cells, and a
Hilbert curve through the cells orders them. Close vectors mostly get close
keys; several orderings, each with its own rotation and shift, make up for the
places where one curve tears neighbours apart. Each ordering is cut into key
ranges of equal size, and the first one partitions the table. A query meets the
vectors that lie in the window of ranges around its own key in any ordering,
each of them once, by exact inner product.

How wide the windows must be depends on the data: a bounded sample tells. They
are narrow where vectors form clusters, and never cost more than a full search.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcube.llm.tables import save

#: Orderings, coordinates per curve, and bits per coordinate.
CURVES, COORDINATES, BITS = 3, 3, 10
#: Key ranges of each ordering.
RANGES = 16
#: Vectors that set the cuts between ranges and the width of the windows, on average,
#: and the part of their neighbours that the windows must hold.
SAMPLE, RECALL = 4096, 0.95
#: Vectors and queries that meet in one task; larger ranges are dealt into blocks.
BLOCK = 16_384


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer cells, one row each
    (J. Skilling, "Programming the Hilbert curve", 2004)."""
    x = cells.T.astype(np.int64).copy()
    for shift in range(bits - 1, 0, -1):
        bit, low = 1 << shift, (1 << shift) - 1
        for i in range(len(x)):
            upper = (x[i] & bit) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> shift & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors in one ordering; only their direction counts."""
    rng = np.random.default_rng([curve, vectors.shape[1]])
    turn = np.linalg.qr(rng.normal(size=(vectors.shape[1], vectors.shape[1])))[0][:, :COORDINATES]
    shift = rng.uniform(0, 1, turn.shape[1])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # Coordinates of a direction spread about one over the root of the dimension.
    spread = unit @ turn * np.sqrt(vectors.shape[1])
    return hilbert_keys(np.clip((spread + 4) / 8 * ((1 << BITS) - 1) + shift, 0, (1 << BITS) - 1).astype(np.int64))


def key_ranges(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The range of each vector (row) in each ordering (column)."""
    return np.stack([np.searchsorted(own, curve_keys(vectors, curve), "right") for curve, own in enumerate(cuts)], axis=1)


def windows(ranges: np.ndarray, width: int) -> np.ndarray:
    """First range of the window around each range. Windows at either end of a
    curve are moved inwards, so that all are equally wide."""
    return np.clip(ranges - width // 2, 0, RANGES - width)


def within(ranges: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Whether vectors lie in a query's window in any ordering (last axis)."""
    return ((ranges >= first) & (ranges < first + width)).any(axis=-1)


def fit(sample: np.ndarray, n: int, k: int) -> tuple[np.ndarray, int]:
    """Cuts between the ranges of each ordering, and the least width of windows
    that hold ``RECALL`` of the neighbours.

    Of the ``k`` nearest among ``n`` vectors, a sample holds its share, so only
    that many of its nearest are looked for.
    """
    keys = [curve_keys(sample, curve) for curve in range(CURVES)]
    cuts = np.stack([np.quantile(own, np.arange(1, RANGES) / RANGES, method="higher") for own in keys])
    if len(sample) < 2:
        return cuts, RANGES
    asked = np.arange(min(len(sample), 1000))
    scores = sample[asked] @ sample.T
    scores[asked, asked] = -np.inf
    share = min(len(sample) - 1, math.ceil(k * len(sample) / n))
    best = np.argpartition(-scores, share - 1, axis=1)[:, :share]
    ranges = key_ranges(sample, cuts)
    for width in range(1, RANGES):
        if within(ranges[best], windows(ranges[asked], width)[:, None], width).mean() >= RECALL:
            return cuts, width
    return cuts, RANGES


def flat(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The elements of a column of lists, joined."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False)


def best_matches(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``k`` best of ``vectors``, ties by id.

    ``scores`` are products from one matrix multiplication, whose last digits
    depend on its shape; they only choose whom to measure again.
    """
    scores = np.where(ids == query_id, -np.inf, scores)
    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    found = np.flatnonzero((scores >= least - 1e-9 * max(1.0, abs(least) if np.isfinite(least) else 1.0)) & (ids != query_id))
    exact = (vectors[found] * query).sum(axis=1)
    order = np.lexsort((ids[found], -exact))[:k]
    return ids[found][order], exact[order]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` that
    ``is_query`` selects, the ``k`` other rows of largest inner product found.

    Scores are exact, in double precision; ties go to the smaller ``vec_id``.
    Rows take no part if their id or ``embedding`` is null, all zero, or holds
    a null or non-finite component, or if its length is not the most common.
    Of equal vectors only the ``k + 1`` smallest ids are searched, as no more
    can be among the results. Other columns are ignored.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.where(is_query.isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    rows = save(rows, "vectors")
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.count_if("is_query")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, _, n_queries = sizes
    rows = rows.where(F.size("embedding") == size)

    def matrix(batch) -> np.ndarray:
        return flat(batch["embedding"]).reshape(-1, size)

    own = Window.partitionBy("embedding").orderBy("vec_id")
    searched = save(rows.withColumn("copy", F.row_number().over(own)).where(F.col("copy") <= k + 1).select("vec_id", "embedding"), "searched")
    n = searched.count()
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = matrix(searched.where(draw * n < SAMPLE).select("embedding").toArrow())
    cuts, width = fit(sample, n, k)
    # Ranges that hold more than others, such as near copies, get more blocks.
    shares = np.bincount(key_ranges(sample, cuts)[:, 0], minlength=RANGES) / len(sample)
    blocks = np.ceil(np.maximum(shares * n / BLOCK, 1)).astype(int)
    before = np.cumsum(blocks) - blocks
    asked_blocks = n_queries // BLOCK + 1

    def place(batches):
        for batch in batches:
            ranges = key_ranges(matrix(batch), cuts)
            lists = pa.ListArray.from_arrays(np.arange(len(ranges) + 1, dtype=np.int32) * CURVES, pa.array(ranges.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "ranges"])

    placed = lambda df: df.select("vec_id", "embedding").mapInArrow(place, "vec_id long, embedding array<double>, ranges array<long>")
    of_range = lambda values: F.get(F.array(*map(F.lit, values.tolist())), F.col("ranges")[0].cast("int"))
    block = lambda salt, count: F.pmod(F.xxhash64("vec_id", F.lit(salt)), count)
    each = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    stock = (placed(searched).withColumn("part", (of_range(before) + block(1, of_range(blocks))).cast("int"))
             .select("*", each(asked_blocks, "asked")))
    visits = (placed(rows.where("is_query")).withColumn("asked", block(2, F.lit(asked_blocks)).cast("int"))
              .select("*", each(int(blocks.sum()), "part")))

    def search(stock: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids, found = stock["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), []
        if len(ids) and len(query_ids):
            held, asked = matrix(stock), matrix(queries)
            ranges = flat(stock["ranges"]).reshape(-1, CURVES)
            first = windows(flat(queries["ranges"]).reshape(-1, CURVES), width)
            # All vectors here share their first range. Queries whose first window holds it
            # meet them all; others meet a selection, made once for those with equal windows.
            whole = within(ranges[0, :1], first[:, :1], width)
            first[:, 0] = RANGES
            first[whole] = -1
            kinds, kind = np.unique(first, axis=0, return_inverse=True)
            for i, window in enumerate(kinds):
                met = slice(None) if window[0] < 0 else np.flatnonzero(within(ranges, window, width))
                near, near_ids, members = held[met], ids[met], np.flatnonzero(kind.ravel() == i)
                for at in range(0, len(members) if len(near_ids) else 0, 256):
                    some = members[at:at + 256]
                    for q, scores in zip(some, asked[some] @ near.T):
                        found.append((query_ids[q], *best_matches(near, near_ids, asked[q], query_ids[q], scores, k)))
        return pa.table({"query_id": pa.array([x[0] for x in found], pa.int64()),
                         "vec_ids": pa.array([x[1] for x in found], pa.list_(pa.int64())),
                         "scores": pa.array([x[2] for x in found], pa.list_(pa.float64()))})

    group = ["part", "asked"]
    found = stock.groupBy(*group).cogroup(visits.groupBy(*group)).applyInArrow(search, "query_id long, vec_ids array<long>, scores array<double>")
    # At most one list of k matches for each block of vectors.
    pairs = F.transform(F.arrays_zip("vec_ids", "scores"), lambda x: F.struct((-x["scores"]).alias("far"), x["vec_ids"].alias("vec_id")))
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(pairs)))), 1, k).alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("x.vec_id").alias("vec_id"), (-F.col("x.far")).alias("score"))
