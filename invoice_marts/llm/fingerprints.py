"""Order MinHash: document fingerprints that follow edit distance.

The text's k-mers of characters are numbered by occurrence, so a repeated k-mer counts each
time. Each of a fixed number of hash functions selects the k-mers with its smallest values,
puts them back in text order and hashes the tuple. Two texts agree at one position of their
fingerprints if they share the selected k-mers in the same order, so moved and rearranged
text lowers the likeness as edits do.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.llm import words

KMER = 8
FUNCTIONS = 64
TUPLE = 2
#: K-mers looked at together; longer texts keep running minima from block to block.
BLOCK = 1 << 12

_FACTORS = (words.mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_ROWS = np.arange(FUNCTIONS)
_HIGH = np.uint64(0xFFFFFFFF00000000)
#: An odd multiplier for each length of window.
_ODD = words.mix(np.arange(KMER + 1, dtype=np.uint64) + np.uint64(99)) | np.uint64(1)
#: Filled anew for each block, which is much faster than asking for memory each time.
_TABLE = np.empty(FUNCTIONS * BLOCK, np.uint32)


def fingerprint(text: str | None) -> np.ndarray:
    """``FUNCTIONS`` 16-bit numbers; null counts as empty, and equal texts have equal ones."""
    kmers = _kmers(np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64))
    if len(kmers) == 0:
        return np.zeros(FUNCTIONS, np.uint16)
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    values, places = [], []
    for start in range(0, len(short), BLOCK):
        block = short[start:start + BLOCK]
        table = _TABLE[:FUNCTIONS * len(block)].reshape(FUNCTIONS, len(block))
        np.multiply(block[None, :], _FACTORS[:, None], out=table)
        for _ in range(min(TUPLE, len(block))):
            best = table.argmin(axis=1)
            values.append(table[_ROWS, best])
            places.append(best + start)
            table[_ROWS, best] = 0xFFFFFFFF
    values, places = np.array(values).T, np.array(places).T
    if values.shape[1] > TUPLE:
        best = np.argsort(values, axis=1, kind="stable")[:, :TUPLE]
        places = np.take_along_axis(places, best, 1)
    chosen = kmers[np.sort(places, axis=1)]
    tuples = chosen[:, 0]
    for column in chosen.T[1:]:
        tuples = words.mix(tuples + np.uint64(1)) ^ column
    return (words.mix(tuples) >> np.uint64(48)).astype(np.uint16)


def _kmers(points: np.ndarray) -> np.ndarray:
    """Hashes of the k-mers (a shorter text is one k-mer), which differ between occurrences."""
    hashes = points + np.uint64(1)
    for half, whole in itertools.pairwise(words.shorter_lengths(min(KMER, max(len(points), 1)))):
        hashes = hashes[:half - whole] * _ODD[whole] + hashes[whole - half:]
    hashes = words.mix(hashes)
    places = np.arange(len(hashes), dtype=np.uint64)
    order = np.sort((hashes & _HIGH) | places)
    high = order >> np.uint64(32)
    again = np.flatnonzero(high[1:] == high[:-1]) + 1
    if len(again):
        # Further occurrences of a k-mer follow its first one without a gap.
        index = np.arange(len(again))
        starts = np.where(np.diff(again, prepend=-1) > 1, index, 0)
        number = index - np.maximum.accumulate(starts) + 1
        place = (order[again] & ~_HIGH).astype(np.int64)
        hashes[place] = words.mix(hashes[place] + number.astype(np.uint64))
    return hashes


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of positions at which two fingerprints agree, from 0 to 1."""
    return float((one == other).mean())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points) and ``fingerprint`` (hexadecimal) of each row."""

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_chars": [len(t or "") for t in batch["text"]],
                "fingerprint": [fingerprint(t).tobytes().hex() for t in batch["text"]],
            })

    return docs.select("doc_id", "text").mapInPandas(
        emit, "doc_id long, n_chars long, fingerprint string"
    )


def half_replaced(docs: DataFrame) -> DataFrame:
    """How each fingerprint reacts when the text's second half is replaced.

    The last half of the characters (rounded down) gives way to as many from the start of
    the next document by ``doc_id`` (after the last comes the first). Returned are
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and their likeness
    ``near_edited`` and ``near_next``, that of the text and the next document.

    Null texts count as empty. Rows that share a ``doc_id`` follow each other by text; rows
    without one come first, and the last document is followed by the first that has one.
    Other columns are not read. Documents are shuffled once, by ranges of ``doc_id``; the
    first row of each range also goes to the end of the range before.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / n_ranges for i in range(n_ranges)]
    # Percentiles are computed in doubles, so they only say roughly where to cut.
    cuts = np.unique(docs.agg(F.percentile_approx("doc_id", steps, 10_000)).first()[0] or [0]).astype(np.int64)

    @F.pandas_udf("long")
    def cut(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.int64), "right"))

    firsts = docs.where("doc_id is not null").groupBy(cut("doc_id").alias("cut")).agg(F.min("doc_id").alias("first"))
    starts = np.array(sorted(row["first"] for row in firsts.collect()) or [0], np.int64)

    @F.pandas_udf("array<struct<range:int,lent:boolean>>")
    def ranges(ids: pd.Series, given: pd.Series) -> pd.Series:
        known = ids.to_numpy(np.int64)
        own = np.maximum(np.searchsorted(starts, known, "right") - 1, 0)
        first = (starts[own] == known) & given.to_numpy(bool)
        return pd.Series([
            [(int(r), False), (int(r - 1) % len(starts), True)] if f else [(int(r), False)]
            for r, f in zip(own, first, strict=True)
        ])

    id_or_first = F.coalesce("doc_id", F.lit(int(starts[0])))
    placed = docs.select("*", F.explode(ranges(id_or_first, F.col("doc_id").isNotNull())).alias("at")).select("doc_id", "text", "at.*")
    return (
        placed.repartition("range")
        .sortWithinPartitions("range", "lent", "doc_id", "text")
        .mapInArrow(
            _compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double",
        )
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in words.slices(batches):
        rows = []
        for row in batch.to_pylist():
            if before and before["lent"] and row["lent"] and before["range"] == row["range"]:
                continue
            row["print"] = fingerprint(row["text"])
            if before and not before["lent"]:
                rows.append(_reaction(before, row))
            before = row
        yield pa.RecordBatch.from_pylist(rows, schema=_REACTION)


def _reaction(row: dict, following: dict) -> dict:
    text = row["text"]
    half = len(text) // 2
    edited = text[:len(text) - half] + following["text"][:half]
    edited_print = fingerprint(edited)
    return {
        "doc_id": row["doc_id"],
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": row["print"].tobytes().hex(),
        "edited_fingerprint": edited_print.tobytes().hex(),
        "near_edited": likeness(row["print"], edited_print),
        "near_next": likeness(row["print"], following["print"]),
    }


_REACTION = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64()),
])
