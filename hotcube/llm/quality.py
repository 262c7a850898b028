"""Quality rules whose limits follow the corpus.

Every document gets a few shares: of symbols, of shouting, of repeated lines
and of repeated passages. Quantile sketches (KLL) summarise each share per
language and source, and merge into those of the language. A document is dropped
if a share lies far above the median of its own source, in units of the spread
between the quartiles of its language, or if it fails the base rules on length
and repetition. Sources whose ordinary documents differ from the rest, such as
those rich in symbols, therefore keep them, and junk in less than half of a source
doesn't lift its limit. The number of documents plays no part, so the same mix
gets the same verdicts at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.llm.tables import save, small_side
from hotcube.llm.text import window_hashes

#: The least spread of each share, so that a group of identical values still
#: tolerates ordinary documents.
SPREADS = {"symbol_share": 0.01, "loud_share": 0.06, "repeated_line_share": 0.12, "repeated_word_share": 0.05}
#: Spreads above the source's median at which a share is out of range.
REACH = 5.5
SKETCH_K = 1024

SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_loud long"
SYMBOLS = b"#*$%&|<>"
LOUD = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!?"
WHITE = b" \t\n\v\f\r"


def repeated_words(words: list[bytes], n: int = 5) -> int:
    """Words that lie in a run of ``n`` words found twice or more."""
    hashes = window_hashes(words, n)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    steps[starts] += 1
    steps[starts + n] -= 1
    return int((np.cumsum(steps[:-1]) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The counts named in :data:`SIGNALS`, of a whole text."""
    words = text.split()
    visible = text.translate(None, WHITE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(visible.decode()), len(visible) - len(visible.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(visible) - len(visible.translate(None, LOUD)))


def _signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([measure(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()], np.int64).reshape(-1, 7)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["source"], *map(pa.array, found.T)],
                                         ["doc_id", "lang", "source", *(c.split()[0] for c in SIGNALS.split(", "))])


def quality_signals(docs: DataFrame) -> DataFrame:
    """Counts and shares of every document; null texts have no words. A null
    language or source forms a group of its own."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text").cast("string"))
    return (texts.mapInArrow(_signals, f"doc_id long, lang string, source string, {SIGNALS}")
            .withColumn("symbol_share", share("n_symbols", "word_chars"))
            .withColumn("loud_share", share("n_loud", "word_chars"))
            .withColumn("repeated_line_share", share("n_dup_lines", "n_lines"))
            .withColumn("repeated_word_share", share("n_repeat_words", "n_words")))


def adaptive_limits(signals: DataFrame) -> DataFrame:
    """The largest share in range, per language, source and kind of share."""
    own = signals.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(c, SKETCH_K).alias(c) for c in SPREADS))
    wide = own.groupBy("lang").agg(*(F.kll_merge_agg_double(c, SKETCH_K).alias(f"{c}_of_lang") for c in SPREADS))

    def limit(c: str):
        quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        spread = quantile(f"{c}_of_lang", 0.75) - quantile(f"{c}_of_lang", 0.25)
        return (quantile(c, 0.5) + REACH * F.greatest(spread, F.lit(SPREADS[c]))).alias(f"{c}_limit")
    return own.join(wide, "lang").select("lang", "source", *map(limit, SPREADS))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    The base rules drop texts of fewer than 10 words, and those with over 20%
    of their words in five-word runs that occur again. Columns other than
    ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
    """
    signals = save(quality_signals(docs), "signals")
    # Few rows, so a source that holds most documents is not shuffled into one task.
    judged = signals.join(small_side(save(adaptive_limits(signals), "limits")), ["lang", "source"])
    in_range = F.lit(True)
    for c in SPREADS:
        in_range = in_range & (F.col(c) <= F.col(f"{c}_limit"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & in_range)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_loud"))
