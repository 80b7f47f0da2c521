"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from MinHash with tensored banding: two small collections of sketches are
computed, and every pair of one sketch from each collection is a table key. ``SKETCHES``
squared tables thus cost only twice ``SKETCHES`` sketches of minhashes. Every candidate link
is confirmed on the full shingle sets, and confirmed links are joined into components.

Documents with equal shingle sets form a class and are compared once. Inside a table's
bucket each class is first compared with one hub class, which joins ordinary groups without
comparing all pairs. Pairs whose minhashes agree far too rarely are dropped before their
shingle sets are fetched; that loses one link in 100,000 at most. Classes of buckets that then
still hold several components are joined exactly (see :mod:`invoice_marts.llm.set_join`), so
no link that the tables offer is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoice_marts.llm import set_join, words
from invoice_marts.llm.components import labelled, numbered_classes, smallest_member
from invoice_marts.session import saved, work_dir

#: Sketches in each of the two collections, and minhashes in each sketch. Documents at a
#: similarity of 0.8 (0.85) miss all tables with a probability of 0.3 (0.04) per cent.
SKETCHES = 9
ROWS = 3

_FACTORS = words.mix(np.arange(7, 7 + 2 * SKETCHES * ROWS, dtype=np.uint64)) | np.uint64(1)
#: Filled anew for each block of shingles.
_TABLE = np.empty((len(_FACTORS), 4096), np.uint64)


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` for every row.

    Words are compared with A-Z in lower case. Documents are linked if ``100 * shared >=
    percent * all`` for their sets of distinct ``shingle``-word sequences; a text with fewer
    words is one sequence. ``component_id`` is the smallest ``doc_id`` reachable over links,
    and ``kept`` marks the document that has it. ``text_key`` is the text's ``xxhash64``.

    Null texts and texts without words have no shingles and are linked with nothing. Rows
    that share a ``doc_id`` are each judged by their own text. A row without a ``doc_id`` is
    linked with nothing and kept, with a null component. Other columns are not read.
    """
    work_dir(docs.sparkSession)
    texts = words.keyed_texts(docs)
    sketches = saved(
        texts.mapInArrow(
            _sketch(shingle),
            "doc_id long, text_key long, n_shingles long, set_key long, sketch array<long>, marks array<long>",
        )
    )
    classes = numbered_classes(sketches, "sketch", "marks")
    buckets = saved(_buckets(classes))
    candidates = classes.join(buckets.select("id").distinct(), "id").select("id", "doc_id", "text_key")
    sets = saved(
        texts.join(candidates, ["doc_id", "text_key"])
        .select("id", "text")
        .mapInArrow(words.shingle_sets(shingle), "id long, shingles array<long>")
        .dropDuplicates(["id"])
    )
    links = _links(buckets, classes.select("id", "marks"), sets, percent)
    return labelled(sketches, classes, links).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        "text_key",
    )


def _buckets(classes: DataFrame) -> DataFrame:
    """The members of every table bucket that holds two classes or more, with a hub."""
    half = F.slice("sketch", 1, SKETCHES), F.slice("sketch", SKETCHES + 1, SKETCHES)
    tables = F.flatten(
        F.transform(half[0], lambda a, i: F.transform(half[1], lambda b, j: F.xxhash64(a, b, i, j)))
    )
    keys = classes.select("id", F.explode(tables).alias("bucket"))
    hubs = (
        keys.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("id").alias("hub_id"),
        )
        .where("size > 1")
        .select("bucket", "hub_id")
    )
    return keys.join(hubs, "bucket")


def _links(buckets: DataFrame, marks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough confirmed links to connect all similar classes that share a bucket.

    Each class is compared with the hub of its buckets. Classes of buckets that still hold
    several components are then joined by their rarest shingles, which compares only those
    that can be similar, however many share the bucket.
    """
    found = saved(_confirmed(buckets.where("id != hub_id").select("id", "hub_id"), marks, sets, percent))
    contested = (
        buckets.join(smallest_member(found), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .groupBy("bucket")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least != most")
        .join(buckets, "bucket")
        .select("id")
        .distinct()
    )
    return found.union(set_join.links(saved(sets.join(contested, "id")), percent))


def _confirmed(pairs: DataFrame, marks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose minhashes and then full shingle sets are similar enough."""
    likely = (
        pairs.toDF("a", "b")
        .distinct()
        .join(marks.toDF("a", "one"), "a")
        .join(marks.toDF("b", "two"), "b")
        .where(_likely(percent))
        .select("a", "b")
    )
    shared = F.size(F.array_intersect("one", "two"))
    return (
        likely.join(sets.toDF("a", "one"), "a")
        .join(sets.toDF("b", "two"), "b")
        .where(100 * shared >= percent * (F.size("one") + F.size("two") - shared))
        .select("a", "b")
    )


def _likely(percent: int) -> Column:
    """Whether the minhash bytes packed in ``one`` and ``two`` differ seldom enough."""
    n, share = len(_FACTORS), percent / 100
    most = n * (1 - share) + 4.5 * math.sqrt(n * share * (1 - share))
    differing = F.lit(0)
    for i in range(-(-n // 8)):
        bits = F.get("one", F.lit(i)).bitwiseXOR(F.get("two", F.lit(i)))
        # The lowest bit of each byte gathers all eight.
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        differing += F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return differing <= most


def _sketch(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            sizes, keys, sketches = [], [], []
            for shingles in words.distinct_shingles(batch.column("text"), length):
                sizes.append(len(shingles))
                keys.append(words.mix(shingles).sum(dtype=np.uint64))
                least = np.zeros(len(_FACTORS), np.uint64)
                for start in range(0, len(shingles), _TABLE.shape[1]):
                    block = shingles[start:start + _TABLE.shape[1]]
                    table = _TABLE[:, :len(block)]
                    np.multiply(block[None, :], _FACTORS[:, None], out=table)
                    least = np.minimum(least, table.min(axis=1)) if start else table.min(axis=1)
                sketches.append(least)
            least = np.array(sketches, np.uint64).reshape(-1, 2 * SKETCHES, ROWS)
            rows = least[:, :, 0]
            for column in range(1, ROWS):
                rows = words.mix(rows) + least[:, :, column]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    words.lists(rows.view(np.int64)),
                    words.lists(_packed(least.reshape(len(rows), -1))),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_key", "sketch", "marks"],
            )

    return emit


def _packed(minhashes: np.ndarray) -> np.ndarray:
    """A byte of each minhash, eight to a number; missing ones are zero.

    Minhashes are small numbers, so their own top bytes would hardly differ.
    """
    marks = (words.mix(minhashes) >> np.uint64(56)).astype(np.uint8)
    return np.pad(marks, ((0, 0), (0, -marks.shape[1] % 8))).view(np.int64)
