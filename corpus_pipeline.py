"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_folder)`` and works on all documents that the one
before it kept. All but the last return the columns of ``docs``. :func:`run` writes every
stage's result before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoice_marts.llm import language, line_dedup, near_dedup, packing, substring_dedup
from invoice_marts.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and fill in missing ``lang`` values.

    If no document has a ``lang`` to learn from, all texts with a letter stay as they are.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_with_row(docs, "text"), model, carry="row")
    found = found.where(F.col("lang_pred") != language.UNKNOWN)
    return _restored(docs, found, text=F.col("text"), lang=F.coalesce("carried.lang", "lang_pred"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that stand in an earlier document; drop documents left without text."""
    cleaned = line_dedup.remove_repeated_lines(_with_row(docs, "text"), carry="row")
    return _shortened(docs, cleaned)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each text.

    Of rows with equal texts, such as a file delivered twice, one with a ``doc_id`` stays if
    there is any. Rows without a text are left alone.
    """
    groups = near_dedup.near_duplicates(docs, percent=80, shingle=5)
    dropped = groups.where("not kept").selectExpr("doc_id as other_id", "text_key as other_key").distinct()
    same = (docs.doc_id == dropped.other_id) & (F.xxhash64(docs.text) == dropped.other_key)
    left = docs.join(dropped, same, "left_anti")
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    once = left.where("text is not null").groupBy("text").agg(
        F.min_by(F.struct(*[c for c in docs.columns if c != "text"]), order).alias("carried")
    )
    return _restored(docs, once, text=F.col("text")).union(left.where("text is null"))


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 50 words that stand in an earlier document; drop emptied documents."""
    cleaned = substring_dedup.remove_repeated_passages(_with_row(docs, "text"), carry="row")
    return _shortened(docs, cleaned)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 4,096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("passages", unrepeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; results between them go to the shared folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def _with_row(docs: DataFrame, *without: str) -> DataFrame:
    """``doc_id`` and ``text`` next to a struct named ``row`` of all columns but ``without``."""
    others = [c for c in docs.columns if c not in without]
    return docs.select("doc_id", "text", F.struct(*others).alias("row"))


def _restored(docs: DataFrame, rows: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from the carried struct, with some of them changed."""
    new = {c: changed.get(c, F.col(f"carried.`{c}`")) for c in docs.columns}
    return rows.select(*[new[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def _shortened(docs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Documents with their shorter texts, but for those that lost all of it."""
    left = cleaned.where("n_removed = 0 or text rlike '[^ \\\\t\\\\r\\\\n]'")
    return _restored(docs, left, text=F.col("text"), n_chars=F.length("text"))
