"""Language-model scores that weigh every way to cut a text into subwords.

The pieces come from an existing subword vocabulary; their unigram
probabilities are learnt from the training documents. A word's probability is
the sum over all its segmentations, by a forward recursion in log space, and a
document's is the product over its words and one end symbol. Nothing is
decided by the single best segmentation.

A word seen in training also has an edge of its own across the whole lattice.
Edges of that kind share their mass with the subwords by the rule of Witten
and Bell ("The zero-frequency problem", 1991): the more distinct words the
training texts hold for their length, the more the subwords count.

Each distinct word is scored once for the whole corpus. Documents are dealt
into chunks of bounded size; a chunk's distinct words meet the word table in
one join and come back as the dictionary with which the chunk is summed up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.llm.tables import save

#: Bytes of text in a chunk, on average; a longer document is a chunk's main part.
CHUNK_BYTES = 24_000_000
#: Distinct words that one task scores; they are small to store but slow to score.
SCORED = 100_000
START = "▁"
LOG_2 = math.log10(2)


class Lattice:
    """Log10 probabilities of words under a unigram distribution of pieces."""

    def __init__(self, scores: dict[str, float], byte_scores: list[float]):
        self.scores, self.byte_scores = scores, byte_scores
        self.longest = max(map(len, scores), default=1)

    def word(self, word: str) -> float:
        """The log10 sum over all segmentations; characters that no piece
        holds alone are spelt in bytes."""
        text, scores, longest = START + word, self.scores, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            paths = [forward[at] + found for at in range(max(0, end - longest), end)
                     if (found := scores.get(text[at:end])) is not None]
            if text[end - 1] not in scores:
                paths.append(forward[end - 1] + sum(self.byte_scores[b] for b in text[end - 1].encode()))
            top = max(paths)
            forward.append(top if len(paths) == 1 else top + math.log10(sum(10 ** (p - top) for p in paths)))
        return forward[-1]


def fit_pieces(words: DataFrame, ends: int, vocabulary: bytes) -> tuple[Lattice, float]:
    """Piece probabilities from counted training words, and the log10
    probability of the end symbol. ``vocabulary`` is a sentencepiece file."""
    from sentencepiece import SentencePieceProcessor

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=vocabulary)
        found = np.zeros(pieces.get_piece_size())
        for batch in batches:
            cut = pieces.encode(batch["word"].to_pylist(), num_threads=1)
            lengths = np.fromiter(map(len, cut), np.int64, len(cut))
            ids = np.fromiter((i for x in cut for i in x), np.int64, lengths.sum())
            found += np.bincount(ids, np.repeat(batch["n"].to_numpy(), lengths), len(found))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["piece", "n"])

    vocab = SentencePieceProcessor(model_proto=vocabulary)
    size = vocab.get_piece_size()
    counts = np.full(size, 0.5)
    for piece, n in words.where("n > 0").mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] += n
    used = [i for i in range(size) if not vocab.is_control(i) and not vocab.is_unknown(i)]
    total = counts[used].sum() + ends + 0.5
    logs = np.log10(counts / total)
    in_bytes = {vocab.id_to_piece(i): logs[i] for i in used if vocab.is_byte(i)}
    scores = {vocab.id_to_piece(i): float(logs[i]) for i in used if not vocab.is_byte(i)}
    return Lattice(scores, [float(in_bytes.get(f"<0x{b:02X}>", -math.log10(total) - 3)) for b in range(256)]), math.log10((ends + 0.5) / total)


def document_scores(docs: DataFrame, vocabulary: bytes, training) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``
    for every row of ``docs``.

    ``training`` is a condition on ``doc_id`` that selects the documents to
    learn from. Tokens are the words, lower-cased in ASCII, and one end per
    document, so a null or empty text has one token. ``base_score`` is the
    log10 probability under smoothed word counts, ``score`` that under the
    lattice of learnt words and subwords. A row without a ``doc_id`` is held
    out. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("train", F.coalesce(training, F.lit(False)))
    size, ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(F.col("train"))).first()
    chunks = size // CHUNK_BYTES + 1
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def count(table: pa.Table) -> pa.Table:
        learnt, other = Counter(), set()
        for text, train in zip(table["text"].cast(pa.binary()).to_pylist(), table["train"].to_pylist()):
            learnt.update((text or b"").lower().split()) if train else other.update((text or b"").lower().split())
        other -= learnt.keys()
        words = pa.array([*learnt, *other], pa.binary()).cast(pa.string())
        return pa.table([pa.repeat(table["chunk"][0], len(words)), words, pa.array([*learnt.values()] + [0] * len(other), pa.int64())],
                        ["chunk", "word", "n"])

    uses = save(docs.groupBy("chunk").applyInArrow(count, "chunk long, word string, n long"), "uses")
    words = save(uses.groupBy("word").agg(F.sum("n").alias("n")), "words")
    n_words, distinct, n_rows = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count("*")).first()
    total, kinds = n_words + ends, distinct + (ends > 0)
    base = lambda n: np.log10((n + 0.5) / (total + 0.5 * (kinds + 1)))

    def with_own_edge(n: np.ndarray, subwords: np.ndarray) -> np.ndarray:
        """Log10 of ``(n + (kinds + 1) * 10**subwords) / (total + kinds + 1)``."""
        own = np.where(n > 0, np.log10(np.maximum(n, 1)), -np.inf)
        return np.logaddexp2(own / LOG_2, (subwords + np.log10(kinds + 1)) / LOG_2) * LOG_2 - np.log10(total + kinds + 1)

    lattice, end_score = fit_pieces(words, ends, vocabulary)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array([lattice.word(w) for w in batch["word"].to_pylist()], pa.float64())],
                                             ["word", "n", "log_p"])

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        place = {w: i for i, w in enumerate(words["word"].cast(pa.binary()).to_pylist())}
        counts = words["n"].to_numpy()
        plain, lattice_scores = base(counts), with_own_edge(counts, words["log_p"].to_numpy())
        rows = []
        for text in texts["text"].cast(pa.binary()).to_pylist():
            found = (text or b"").lower().split()
            at = np.fromiter(map(place.__getitem__, found), np.int64, len(found))
            rows.append((len(found) + 1, int((counts[at] > 0).sum()) + (ends > 0), float(plain[at].sum() + base(ends)),
                         float(lattice_scores[at].sum() + with_own_edge(ends, end_score))))
        tokens, known, plainly, marginal = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"doc_id": texts["doc_id"], "held_out": pa.array([not t for t in texts["train"].to_pylist()], pa.bool_()),
                         "n_tokens": pa.array(tokens, pa.int64()), "n_known": pa.array(known, pa.int64()),
                         "train_tokens": pa.array([total] * len(rows), pa.int64()),
                         "base_score": pa.array(plainly, pa.float64()), "score": pa.array(marginal, pa.float64())})

    scored = words.repartition(n_rows // SCORED + 1).mapInArrow(weigh, "word string, n long, log_p double")
    dictionaries = uses.select("chunk", "word").join(scored, "word")
    return docs.groupBy("chunk").cogroup(dictionaries.groupBy("chunk")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
