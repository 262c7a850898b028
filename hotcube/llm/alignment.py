"""Which tokens of one tokenizer correspond to which tokens of another.

Both cut the same bytes. Wherever a token of each ends at the same byte, the text
can be cut without cutting through a token; the stretches between such shared cuts
are the smallest groups of tokens that correspond. They are found by divide and
conquer: look for a common end near the middle by bisection, go on with both
halves, and stop where none is left.

Neither tokenizer has a token that reaches across the start of a word, so every
distinct word is aligned once per worker and a text is put together from its words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.llm.pretokens import byte_characters
from hotcube.llm.tables import save

#: The usual split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words a worker remembers before it starts afresh (about 400 bytes each).
REMEMBERED = 600_000
#: New words that are encoded as one text.
LINE = 500
#: Linked pairs of ids whose counts are broadcast at most (about 50 bytes each).
BROADCAST_PAIRS = 2_000_000
#: A word begins at a single space before a visible character.
WORD_START = re.compile(r"(?<! ) (?=\S)")
#: Spaces that do not all begin a word.
IRREGULAR = re.compile(r"\A | \s| \Z")

SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` holds too. Both ascend and end alike.

    All open stretches are halved together: each looks up the values around its
    middle in ``b`` by bisection, further and further out, and is cut at the first
    that is shared. What was passed on the way is known to hold none, so no value is
    looked up twice.
    """
    def shared(at: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        found = np.zeros(len(at), bool)
        values = a[at[allowed]]
        found[allowed] = b[np.searchsorted(b, values)] == values
        return found

    cuts = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    below = (low + high) // 2
    above = below + 1
    while len(low):
        left = shared(below, (low <= below) & (below < high))
        right = shared(above, (above < high) & ~left)
        cut = left | right
        cuts.append(np.where(left, below, above)[cut])
        wider = ~cut & ((below > low) | (above < high - 1))
        # The halves of what was cut, and the rest of what has further values to try.
        halves = np.concatenate((low[cut], (above + right)[cut])), np.concatenate((below[cut], high[cut]))
        open_halves = halves[0] < halves[1]
        new_low, new_high = halves[0][open_halves], halves[1][open_halves]
        middle = (new_low + new_high) // 2
        low, high = np.concatenate((low[wider], new_low)), np.concatenate((high[wider], new_high))
        below, above = np.concatenate((below[wider] - 1, middle)), np.concatenate((above[wider] + 1, middle + 1))
    return np.sort(np.concatenate(cuts))


class WordAligner(dict):
    """Aligns a byte-level BPE (``tokenizers`` JSON without a normalizer) with a sentencepiece model
    that adds a space before each text. Numbers the distinct words it meets."""

    def __init__(self, bpe_json: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        # Ids of such a vocabulary ascend with the rank of the merge that makes them.
        spec = json.loads(bpe_json)
        vocab, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
        byte = str.maketrans({c: chr(b) for b, c in enumerate(byte_characters())})
        ranks = {token.translate(byte).encode("latin-1"): i for token, i in vocab.items() if token not in special}
        self.a = Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size_a = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.size_a[i] = len(token)
        self.b = SentencePieceProcessor(model_proto=pieces)
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("\u2581", " ").encode()
        self.bytes_b = [piece(i) for i in range(self.b.get_piece_size())]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        # Every id as it is written: of a before another and as a group's last, then of b.
        n_a, n_b = len(self.size_a), len(self.size_b)
        self.marks = np.array([f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)], object)
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.new: list[str] = []
        #: For each word: tokens of a and b, groups, links, and whether its bytes agree.
        self.counts = np.empty((0, 5), np.int64)
        self.written: list[str] = []
        self.starts = np.empty(0, np.int64)
        self.pairs = np.empty(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def words(self, text: str) -> np.ndarray:
        """The numbers of a text's words, each without the space that begins it.
        Other white space stays with the word before it."""
        if IRREGULAR.search(text):
            first, *words = WORD_START.split(" " + text)
            words = [first[1:], *words] if first else words
        else:
            words = text.split(" ")
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def encode(self, lines: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return [self.a.encode_ordinary(" " + x) for x in lines], self.b.encode(lines, num_threads=1)

    def agrees(self, line: str, ids: list[int]) -> bool:
        return b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + line.encode()

    def settle(self) -> None:
        """Align the words met since the last call. They are encoded many to a
        line; those whose white space could reach into a neighbour stand alone."""
        new, self.new = self.new, []
        alone = [i for i, w in enumerate(new) if not w or w[0].isspace() or w[-1] == " "]
        apart = set(alone)
        together = [i for i in range(len(new)) if i not in apart]
        lines = [together[at:at + LINE] for at in range(0, len(together), LINE)] + [[i] for i in alone]
        ids = self.encode([" ".join(map(new.__getitem__, line)) for line in lines])
        good, kept = [], ([], [])
        for line, ids_a, ids_b in zip(lines, *ids):
            if self.agrees(" ".join(map(new.__getitem__, line)), ids_b):
                good += line
                kept[0].append(ids_a)
                kept[1].append(ids_b)
            elif len(line) > 1:
                for i, one_a, one_b in zip(line, *self.encode([new[i] for i in line])):
                    if self.agrees(new[i], one_b):
                        good.append(i)
                        kept[0].append(one_a)
                        kept[1].append(one_b)
        self.counts = np.concatenate((self.counts, np.zeros((len(new), 5), np.int64)))
        self.starts = np.concatenate((self.starts, np.zeros(len(new), np.int64)))
        self.written += [""] * len(new)
        if good:
            self.align([new[i] for i in good], np.array(good) + len(self) - len(new),
                       *(np.fromiter(chain.from_iterable(k), np.int64) for k in kept))

    def align(self, words: list[str], numbers: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Align the ids of ``words``, laid end to end, and note the results of
        each under its number."""
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) + 1)
        cuts_a = shared_cuts(ends_a, ends_b)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
        # Each stretch between two ends of either side lies in one token of each: a link.
        bounds = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        bounds = bounds[np.diff(bounds, append=-1) != 0]
        links = a[np.searchsorted(ends_a, bounds)] << 32 | b[np.searchsorted(ends_b, bounds)]
        until = [np.searchsorted(x, ends) + 1 for x in (ends_a, ends_b, ends_a[cuts_a], bounds)]
        self.counts[numbers] = np.stack([*(np.diff(x, prepend=0) for x in until), np.ones(len(words), np.int64)], axis=1)
        self.starts[numbers] = until[3] - self.counts[numbers, 3] + len(self.pairs)
        self.pairs = np.concatenate((self.pairs, links))

        # In writing, the groups' tokens alternate: those of a, then those of b.
        codes = np.concatenate((a, b + 2 * len(self.size_a)))
        codes[cuts_a] += len(self.size_a)
        codes[len(a) + cuts_b] += len(self.size_b)
        group = np.concatenate((np.searchsorted(cuts_a, np.arange(len(a))), np.searchsorted(cuts_b, np.arange(len(b)))))
        texts = self.marks[codes[np.argsort(group, kind="stable")]].tolist()
        stops = (until[0] + until[1]).tolist()
        for number, start, stop in zip(numbers.tolist(), [0, *stops], stops):
            self.written[number] = "".join(texts[start:stop])

    def links(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs of ids in a text, and how often each occurs."""
        words, times = np.unique(words, return_counts=True)
        lengths = self.counts[words, 3]
        ends = np.cumsum(lengths)
        places = np.arange(lengths.sum()) + np.repeat(self.starts[words] - ends + lengths, lengths)
        pairs, at = np.unique(self.pairs[places], return_inverse=True)
        return pairs, np.bincount(at, np.repeat(times, lengths), len(pairs)).astype(np.int32)


@lru_cache(maxsize=2)
def aligner(bpe_json: str, pieces: bytes) -> WordAligner:
    """One aligner per worker and pair of tokenizers."""
    return WordAligner(bpe_json, pieces)


def aligned(docs: DataFrame, bpe_json: str, pieces: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times`` for every
    row of ``docs``.

    ``pairs`` holds the distinct pairs of linked ids (the first tokenizer's in the
    upper 32 bits) and ``times`` how often each occurs. The digest is that of the
    groups written as ``a1,a2|b1;a3|b2,b3``. A null or empty text has no tokens, and
    neither has one whose bytes a tokenizer changes: its digest is empty. Strings of
    special tokens are plain text. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(bpe_json, pieces)
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            if len(own) > REMEMBERED:
                own.restart()
            texts = [own.words(text) if text else None for text in batch["text"].to_pylist()]
            own.settle()
            totals, digests, pairs, times = [], [], [], []
            for words in texts:
                counts = own.counts[words] if words is not None else np.zeros((1, 5), np.int64)
                if not counts[:, 4].all():
                    totals.append((0, 0, 0, 0))
                    digests.append("")
                    found = np.empty(0, np.int64), np.empty(0, np.int32)
                else:
                    totals.append(counts[:, :4].sum(axis=0))
                    digests.append(hashlib.sha256("".join(map(own.written.__getitem__, words.tolist()))[:-1].encode()).hexdigest())
                    found = own.links(words)
                pairs.append(found[0])
                times.append(found[1])
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in pairs]))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, pa.int64()) for column in np.array(totals, np.int64).reshape(-1, 4).T), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(offsets, np.concatenate(pairs)), pa.ListArray.from_arrays(offsets, np.concatenate(times))],
                [c.split()[0] for c in SCHEMA.split(", ")])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def link_counts(documents: DataFrame) -> DataFrame:
    """``pair, count, best`` of an :func:`aligned` table: how many documents hold
    each linked pair, and whether no other pair with the same first id is in more."""
    counts = save(documents.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")), "pair-counts")
    top = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "count", (F.col("count") == top).alias("best"))


def alignment_digest(docs: DataFrame, bpe_json: str, pieces: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for
    every row of ``docs``: its alignment, and how usual its links are in the corpus.

    ``count_sum`` adds up, over all links, the number of documents that hold the
    same pair; ``n_best`` counts the links that are their first token's most usual,
    ties included. Rules for odd texts are those of :func:`aligned`.
    """
    # The row's number is fixed once it is written, so it can name the row from then on.
    documents = save(aligned(docs, bpe_json, pieces).withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = save(link_counts(documents), "links")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    usual = (documents.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n")))).join(counts, "pair")
             .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return documents.join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
