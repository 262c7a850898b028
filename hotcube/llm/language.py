"""Language identification by the nearest centroid.

A text is a vector of hashed letter trigrams, weighted by log frequency and
inverse document frequency and scaled to length one. Each language has several
centroids, found by clustering a sample of its documents, so that styles within
a language don't blur into one mean. The closest centroid by cosine names the
language; a text closer to none than the radius of that language is rejected.

Short texts share few trigrams with any centroid, so cosines are compared to
what a text of that many trigrams can reach. A language's radius follows from a
low quantile of its training texts, each held against centroids without itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.llm.tables import save, small_side

DIMENSIONS = 1 << 13
CENTROIDS = 4
#: Different training texts per language that are clustered, on average;
#: document frequencies come from all of them.
SAMPLE = 1500
UNKNOWN = "und"
#: Trigrams at which a text reaches 0.7 of the cosine that a long one does.
HALF_REACH = 200
#: The radius is this part of the training closeness at this quantile.
QUANTILE, PART = 0.05, 0.6

_BLANK = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """How often each hashed trigram of UTF-8 bytes occurs in the lower-cased
    words of a text; other ASCII characters count as spaces."""
    joined = b" %b " % b" ".join(text.lower().encode().translate(_BLANK).split())
    raw = np.frombuffer(joined, np.uint8).astype(np.uint32)
    codes = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761) >> np.uint32(19)
    return np.bincount(codes, minlength=DIMENSIONS)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Unit vectors, one row for each text."""
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(found, texts):
        row[:] = trigrams(text)
    # In place, as a sample of a language takes tens of megabytes.
    np.log1p(found, out=found)
    found *= idf
    found /= np.maximum(np.sqrt(np.einsum("ij,ij->i", found, found)), 1e-9)[:, None]
    return found


def cluster_sums(points: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """The sum of the points of each cluster."""
    return (np.arange(k)[:, None] == nearest).astype(np.float32) @ points


def cluster(points: np.ndarray, k: int = CENTROIDS, steps: int = 10) -> np.ndarray:
    """Spherical k-means from the points that lie farthest apart."""
    centres = points[:1]
    while len(centres) < min(k, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(steps):
        nearest = (points @ centres.T).argmax(axis=1)
        filled = np.bincount(nearest, minlength=len(centres))[:, None] > 0
        sums = np.where(filled, cluster_sums(points, nearest, len(centres)), centres)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def reach(points: np.ndarray) -> np.ndarray:
    """The cosine to expect of each text in a learnt language, by its trigrams."""
    n = np.count_nonzero(points, axis=1)
    return np.sqrt(np.maximum(n, 1) / (n + HALF_REACH))


def radius(points: np.ndarray, centres: np.ndarray) -> float:
    """The least accepted closeness. Each point is taken out of its cluster's
    mean before it is compared, so that few points don't confirm themselves."""
    near = points @ centres.T
    rows, own = np.arange(len(points)), near.argmax(axis=1)
    sums = cluster_sums(points, own, len(centres))
    along = (points @ sums.T)[rows, own]
    rest = (sums ** 2).sum(axis=1)[own] - 2 * along + 1
    near[rows, own] = np.where(rest > 1e-3, (along - 1) / np.sqrt(np.maximum(rest, 1e-3)), 0)
    return PART * max(0.0, float(np.quantile(near.max(axis=1) / reach(points), QUANTILE)))


@dataclass
class LanguageModel:
    """Centroids with the language and the least accepted closeness of each."""
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from rows with ``text`` and a non-null ``lang``."""
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(DIMENSIONS + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                found[:-1] += trigrams(text) > 0
                n += 1
        found[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(found)], ["dimension", "n"])

    counts = np.zeros(DIMENSIONS + 1)
    for dimension, n in rows.mapInArrow(frequencies, "dimension long, n long").groupBy("dimension").agg(F.sum("n")).collect():
        counts[dimension] = n
    idf = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)

    def centres(table: pa.Table) -> pa.Table:
        points = vectors(table["text"].to_pylist(), idf)
        found = cluster(points)
        least = radius(points, found)
        return pa.table({"lang": [table["lang"][0].as_py()] * len(found), "radius": [least] * len(found),
                         "centroid": [c.tolist() for c in found]},
                        schema=pa.schema([("lang", pa.string()), ("radius", pa.float64()), ("centroid", pa.list_(pa.float32()))]))

    # Filtered where the texts are read, so that only the sample is shuffled.
    # Copies are drawn together and count once, so the rate follows from different texts.
    sizes = small_side(save(rows.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("n")), "languages"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(sizes, "lang").where(draw * F.col("n") < SAMPLE).select("lang", "text").distinct()
    found = sample.groupBy("lang").applyInArrow(centres, "lang string, radius double, centroid array<float>").orderBy("lang").collect()
    return LanguageModel(idf, [r["lang"] for r in found],
                         np.array([r["centroid"] for r in found], np.float32).reshape(-1, DIMENSIONS),
                         np.array([r["radius"] for r in found]))


def predict(docs: DataFrame, model: LanguageModel, keep: Column | None = None) -> DataFrame:
    """``keep`` (``doc_id`` by default) with ``lang_pred, score, rejected`` for
    every row of ``docs``.

    ``score`` is the cosine of the best language relative to the runner-up:
    0.5 for a tie, 1 without a rival. Null texts and texts without letters are
    ``und`` with a score of 0, and rejected; so are all if nothing was learnt.
    Only the texts go to Python, so ``keep`` may hold whole rows.
    """
    names = sorted(set(model.languages))
    groups = [np.flatnonzero([x == name for x in model.languages]) for name in names]

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            langs, scores, far = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            known = [i for i, t in enumerate(texts) if names and t and any(map(str.isalpha, t))]
            for at in range(0, len(known), 128):
                rows = np.array(known[at:at + 128])
                points = vectors([texts[i] for i in rows], model.idf)
                near = points @ model.centroids.T
                best = np.stack([near[:, g].max(axis=1) for g in groups], axis=1)
                top = best.argmax(axis=1)
                first = best[np.arange(len(rows)), top]
                second = np.partition(best, -2, axis=1)[:, -2] if len(names) > 1 else np.zeros(len(rows))
                scores[rows] = np.clip(np.where(first > 0, first / np.maximum(first + second, 1e-9), 0.5), 0, 1)
                far[rows] = first / reach(points) < np.array([model.radii[g[0]] for g in groups])[top]
                for i, t in zip(rows, top):
                    langs[i] = names[t]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores), pa.array(far)],
                                             ["lang_pred", "score", "rejected"])
    keep = F.col("doc_id").cast("long").alias("doc_id") if keep is None else keep
    found = docs.select(keep, run(F.col("text").cast("string")).alias("found"))
    return found.select(found.columns[0], "found.*")
