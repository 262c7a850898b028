"""Ready-made jobs over a folder of text tables: each takes
``(spark, tables_dir)``, applies one operator to a whole table and returns a
compact digest of its output, one row per document, conversation or match.

Tokenizer files come from the folder that ``TOKENIZER_DIR`` names. They are
read where the job is planned and travel with it to the executors.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm import language
from hotcube.llm.alignment import alignment_digest
from hotcube.llm.bpe import round_trip_digest
from hotcube.llm.fingerprints import edit_fingerprints
from hotcube.llm.lexical import search
from hotcube.llm.lm import document_scores
from hotcube.llm.near_dups import near_duplicates
from hotcube.llm.neighbours import nearest
from hotcube.llm.packing import pack, token_lengths
from hotcube.llm.pii import private_spans, span_digest
from hotcube.llm.quality import quality_verdicts
from hotcube.llm.tables import scratch_path
from hotcube.llm.token_files import read_token_files, token_digest, write_token_files


def tokenizer_file(name: str) -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_share(column: str, parts: int):
    """Which of ``parts`` equal shares a row's id falls into."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(parts))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json").decode(), end_id=2)
    return token_digest(read_token_files(spark, path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = documents(spark, tables_dir)
    model = language.fit(docs.where(id_share("doc_id", 4) != 2))
    return language.predict(docs, model).select(
        "doc_id", F.coalesce(id_share("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_verdicts(documents(spark, tables_dir))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of their decoding."""
    return round_trip_digest(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json").decode())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, at a similarity of 0.85."""
    return near_duplicates(documents(spark, tables_dir), threshold=85)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of every document, learnt from four fifths of them."""
    return document_scores(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), id_share("doc_id", 5) != 1)


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and offsets of the personal data in every document."""
    return span_digest(private_spans(documents(spark, tables_dir)))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length bucket, batch and slot of every document."""
    return pack(token_lengths(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json").decode()))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id 20 divides."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, before and after an edit of its last third."""
    return edit_fingerprints(documents(spark, tables_dir))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment_digest(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best of all documents for each item of the benchmark."""
    return search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), k=10)
