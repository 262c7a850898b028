"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before has kept. All but the last return the columns of the documents; the last
returns where each document goes in the training batches. A verdict reaches
exactly the row that it is about, also where a ``doc_id`` repeats or is null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm import language
from hotcube.llm.jobs import tokenizer_file
from hotcube.llm.near_dups import near_duplicates
from hotcube.llm.packing import pack, token_lengths
from hotcube.llm.pii import redact
from hotcube.llm.quality import quality_verdicts
from hotcube.llm.tables import save, small_side


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is among those of ``rejected(docs)``.

    For that, every row gets an id of its own in place of its ``doc_id``, so a
    verdict reaches exactly the row that it is about, whatever ids repeat or lack.
    """
    rows = save(docs.select(F.monotonically_increasing_id().alias("own"), F.struct("*").alias("row")), "rows")
    named = rows.select(*(F.col("own").alias(c) if c == "doc_id" else F.col("row")[c].alias(c) for c in docs.columns))
    dropped = save(rejected(named).select(F.col("doc_id").alias("own")), "dropped")
    return rows.join(small_side(dropped), "own", "left_anti").select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the base rules or the adaptive limits reject."""
    return _without(docs, lambda rows: quality_verdicts(rows).where("not kept"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are close to no language of the labelled ones."""
    return language.predict(docs, language.fit(docs), F.struct("*").alias("row")).where("not rejected").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked at a
    similarity of 0.80; repeated rows are such a group too."""
    return _without(docs, lambda rows: near_duplicates(rows, threshold=80).where("not kept"))


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts."""
    return redact(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Length bucket, batch and slot of each document."""
    return pack(token_lengths(docs, tokenizer_file("word_bpe_49k.json").decode()))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("personal data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the saved result of the last."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
