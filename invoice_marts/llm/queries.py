"""One query per corpus operator: ``(spark, data_folder) -> DataFrame``.

Each applies its operator to a whole table of the data folder and derives compact columns,
such as digests, from the operator's output. Tokenizer files are read from the folder named
by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoice_marts.llm import (
    byte_bpe,
    clustering,
    divergence,
    fingerprints,
    language,
    line_dedup,
    main_text,
    near_dedup,
    neighbours,
    packing,
    set_join,
    substring_dedup,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(file_name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed because 50 of them in a row stand in an earlier document; digest of the rest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest()
                for t in batch.column("text").to_pylist()
            ]
            columns = [batch.column(c) for c in ("doc_id", "n_words", "n_removed")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    cleaned = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line, exactly or but for a few edits."""
    cleaned = line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprints, with their likeness to an edited and to another text."""
    return fingerprints.half_replaced(_table(spark, data_dir, "documents"))


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again; digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), percent=85, shingle=3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    texts = main_text.extract(pages, main_text.train(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4,096 tokens."""
    packed = packing.pack(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def similar_document_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by shared three-word shingles, 90 % of them or more; no link is missed."""
    return set_join.similar_documents(_table(spark, data_dir, "documents"), percent=90, shingle=3)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of each source differs from other sources of its language, and by which terms."""
    return divergence.audit(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 40 clusters after five rounds, with exact integer distances."""
    return clustering.cluster(_table(spark, data_dir, "embeddings"))
