"""Near-duplicate documents by SetSketch registers (Ertl, "SetSketch: Filling
the Gap between MinHash and HyperLogLog", VLDB 2021).

A document is the set of its distinct five-word shingles, lower-cased in
ASCII. Two documents are linked when the Jaccard similarity of their sets
reaches the threshold; linked documents form components, and each component
keeps its smallest ``doc_id``.

1. Exact copies (same words in the same order) collapse to one representative.
2. Each text gets registers: exponentially spaced, truncated minima of its
   shingle hashes, so registers of a union are the maxima of its parts'.
   Bands of registers that agree put documents into the same bucket.
3. Within a bucket, a likelihood estimate over the registers tells which
   documents are probably linked. Buckets with the same documents are looked at
   once. Documents that only share a template meet in buckets but part here.
4. Probable links form *candidate clusters*. Every link lies inside one, and
   each document is in one cluster only. Full shingle sets confirm the links.

Large buckets and clusters are compared block by block, so no task holds more
than two blocks, and only links that join two groups leave a task.

A linked pair shares no band, and is missed, with a probability of about 3e-6
at a similarity of 0.85 and 1.5e-4 at 0.80, and less above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.llm.tables import save, small_side
from hotcube.llm.text import mix, window_hashes
from hotcube.operators.components import connected_components

REGISTERS, BANDS, BAND_SIZE = 160, 40, 6
BASE, TOP = 1.02, 2**16 - 2
#: Weight of a block: a document counts its shingles and a fixed 500.
BLOCK = 2_000_000
#: Documents of a bucket, with their registers, in a block.
BUCKET_BLOCK = 5_000
#: Estimates this far below the threshold (four standard errors at 0.80) are ruled out.
MARGIN = 0.13

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PICKS = np.stack([_rng.choice(REGISTERS, BAND_SIZE, replace=False) for _ in range(BANDS)])
_WEIGHTS = _rng.integers(0, 2**63, (BANDS, BAND_SIZE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(window_hashes(text.lower().split()))


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers ``max floor(1 - log_b h_i)`` over exponential hashes ``h_i``.

    The logarithm is monotone, so it is taken once of each smallest hash.
    """
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for part in np.array_split(hashes, len(hashes) // 512 + 1):
        if len(part):
            least = np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1))
    uniform = (least.astype(np.float64) + 1) / 2.0**64
    exponential = np.maximum(-np.log1p(-np.minimum(uniform, 1 - 1e-16)), 1e-300)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 256, 0, TOP).astype(np.uint16)


def bands(values: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each band of register values."""
    mixed = (mix(values[_PICKS].astype(np.uint64) + np.uint64(1)) * _WEIGHTS).sum(axis=1)
    return mix(mixed + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of each ``b`` and its ``a``, or the
    only one, from how many registers differ in which direction and the set sizes."""
    greater, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    grid = np.linspace(0, 1, 101)[:, None] * np.minimum(u / v, v / u)[None, :]
    above = -np.log1p(-np.maximum(u - v * grid, 0) * (BASE - 1) / BASE) / np.log(BASE)
    below = -np.log1p(-np.maximum(v - u * grid, 0) * (BASE - 1) / BASE) / np.log(BASE)
    fit = (greater * np.log(above + 1e-12) + less * np.log(below + 1e-12)
           + (REGISTERS - greater - less) * np.log(np.maximum(1 - above - below, 1e-12)))
    return grid[fit.argmax(axis=0), np.arange(len(n_b))]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, sizes, marks, found = [], [], [], [], []
        for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            words = (text or b"").lower().split()
            hashes = np.unique(window_hashes(words))
            ids.append(i)
            keys.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
            sizes.append(len(hashes))
            marks.append(registers(hashes) if words else np.empty(0, np.uint16))
            found.append(bands(marks[-1]) if words else np.empty(0, np.int64))
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
            pa.array([x.tobytes() for x in marks], pa.binary()),
            pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *found]))],
            ["doc_id", "text_key", "n_shingles", "registers", "bands"])


def spanning_links(ids: np.ndarray, sizes: np.ndarray, marks: np.ndarray, threshold: int,
                   confirm: Callable[[int, np.ndarray], np.ndarray] = lambda a, likely: likely) -> list[tuple[int, int]]:
    """Links that span every component of one block of documents.

    Each document is compared once, with those that no component has reached
    yet, by set sizes and registers. ``confirm(a, likely)`` says which of the
    positions that look linked to ``a`` are.
    """
    rest, links = np.argsort(ids, kind="stable")[::-1], []
    while len(rest):
        queue, rest = [rest[-1]], rest[:-1]
        while queue and len(rest):
            a = queue.pop()
            near = rest[100 * np.minimum(sizes[rest], sizes[a]) >= threshold * np.maximum(sizes[rest], sizes[a])]
            if len(near):
                near = near[likely_similarity(marks[a], marks[near], sizes[a], sizes[near]) >= threshold / 100 - MARGIN]
            if len(near):
                near = confirm(a, near)
                links += [(ids[a], ids[b]) for b in near]
                queue += near.tolist()
                rest = rest[~np.isin(rest, near)]
    return links


def cluster_links(ids: list[int], texts: list[bytes], threshold: int) -> list[tuple[int, int]]:
    """The spanning links of a block by full sets. Sizes are whole numbers, so a
    similarity exactly at the threshold is decided exactly."""
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    present = np.zeros(codes.max(initial=0) + 1, np.int64)

    def confirm(a: int, likely: np.ndarray) -> np.ndarray:
        own = codes[starts[a]:starts[a + 1]]
        present[own] = 1
        common = np.array([present[codes[starts[b]:starts[b + 1]]].sum() for b in likely])
        present[own] = 0
        return likely[100 * common >= threshold * (sizes[a] + sizes[likely] - common)]

    return spanning_links(np.array(ids), sizes, np.stack([registers(s) for s in sets]), threshold, confirm)


def bucket_links(buckets: np.ndarray, ids: np.ndarray, sizes: np.ndarray, marks: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Probable links within each run of equal ``buckets``. Most hold two
    documents; these are compared all at once."""
    starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1]))[:len(buckets)])
    ends = np.append(starts[1:], len(buckets))
    a = starts[ends - starts == 2]
    a = a[100 * np.minimum(sizes[a], sizes[a + 1]) >= threshold * np.maximum(sizes[a], sizes[a + 1])]
    a = a[likely_similarity(marks[a], marks[a + 1], sizes[a], sizes[a + 1]) >= threshold / 100 - MARGIN]
    links = list(zip(ids[a], ids[a + 1]))
    for start, end in zip(starts, ends):
        if end - start > 2:
            links += spanning_links(ids[start:end], sizes[start:end], marks[start:end], threshold)
    return links


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _probable_links(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last bucket of a batch may go on in the next one.
        held = [np.empty(0, np.int64)] * 3 + [np.empty((0, REGISTERS), np.uint16)]
        for batch in batches:
            new = [batch[c].to_numpy() for c in ("bucket", "id", "n_shingles")]
            new.append(np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS))
            held = [np.concatenate(x) for x in zip(held, new)]
            whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            yield _pairs(bucket_links(*(x[:whole] for x in held), threshold))
            held = [x[whole:] for x in held]
        yield _pairs(bucket_links(*held, threshold))
    return run


def _links(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []

        def done() -> pa.RecordBatch:
            return _pairs(cluster_links(ids, texts, threshold) if len(ids) > 1 else [])

        for batch in batches:
            for now, i, text in zip(zip(*(batch[c].to_pylist() for c in ("cluster", "block_a", "block_b"))),
                                    batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                if now != key and ids:
                    yield done()
                    ids, texts = [], []
                key = now
                ids.append(i)
                texts.append(text)
        if ids:
            yield done()
    return run


def _in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Every row once for each pair of blocks that its own one forms, as
    ``block_a, block_b``; ``n_blocks`` says into how many its group is dealt."""
    own = F.pmod(F.xxhash64(key), F.col("n_blocks")).cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")})
            .drop("own", "other", "n_blocks"))


def near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``threshold`` is the least Jaccard similarity of a link, in hundredths.
    Texts that are null, empty or only white space have no shingles and link
    with nothing. A text of one to four words is a single shingle. Repeated
    rows are copies of each other, and rows that share a ``doc_id`` count as
    one document. A row without a ``doc_id`` takes no part in links: its
    component is null and it is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = save(docs.mapInArrow(_sketch, "doc_id long, text_key binary, n_shingles long, registers binary, bands array<long>"),
                    "sketches")
    copies = (sketches.where("text_key is not null and doc_id is not null").groupBy("text_key")
              .agg(F.min("doc_id").alias("id"), *(F.any_value(c).alias(c) for c in ("n_shingles", "registers", "bands"))))
    copies = save(copies.withColumn("copy", F.monotonically_increasing_id()), "copies")

    banded = copies.select("copy", F.explode("bands").alias("band"))
    same = [F.count("copy").alias("members"), F.min("copy").alias("first"), F.max("copy").alias("last"), F.bit_xor(F.xxhash64("copy")).alias("mix")]
    buckets = (banded.groupBy("band").agg(*same).where("members > 1").groupBy("members", "first", "last", "mix")
               .agg(F.min("band").alias("band")).select("band", F.ceil(F.col("members") / BUCKET_BLOCK).cast("int").alias("n_blocks")))
    members = (_in_blocks(banded.join(buckets, "band"), "copy")
               .select("copy", F.xxhash64("band", "block_a", "block_b").alias("bucket"))
               .join(copies.select("copy", "id", "n_shingles", "registers"), "copy"))
    pairs = (members.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_probable_links(threshold), "a long, b long").where("a != b").distinct())
    pairs = save(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    clusters = save(connected_components(ids, pairs), "clusters")

    blocks = (clusters.join(copies.select("id", (F.col("n_shingles") + 500).alias("weight")), "id").groupBy("component")
              .agg(F.ceil(F.sum("weight") / BLOCK).cast("int").alias("n_blocks")))
    placed = _in_blocks(clusters.join(blocks, "component"), "id").select(
        F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "block_a", "block_b")
    grouped = docs.join(small_side(save(placed, "placed")), "doc_id").repartition("cluster", "block_a", "block_b")
    links = save(grouped.sortWithinPartitions("cluster", "block_a", "block_b")
                 .mapInArrow(_links(threshold), "a long, b long"), "links")
    components = connected_components(links.select(F.col("a").alias("id")).union(links.select("b")).distinct(), links)

    first = copies.select("text_key", "id").join(components, "id", "left").select(
        "text_key", F.coalesce("component", "id").alias("component_id"))
    return (sketches.select("doc_id", "text_key", "n_shingles").join(first, "text_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
