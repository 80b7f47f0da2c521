"""Remove passages that already occur in an earlier document.

A word goes when some window of ``min_words`` consecutive words that covers it also starts
in a document with a smaller ``doc_id``. Windows are found level by level. The first level
looks at windows a quarter as long (rounded up), the next at windows at most twice as long,
and so on up to ``min_words``; only text whose windows repeat at one level is looked at on
the next, and the search ends early once nothing survives. Below the last level each full
window is represented by the shorter window in it with the smallest hash. Equal full
windows choose equal representatives, so one row for every dozen or so words is shuffled
and no repeat is lost.

Exact copies of a whole text are found by digest first and take no part in the levels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.llm import words
from invoice_marts.session import work_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
KEYS = ["doc_id", "text_key"]
LEVELS = 3


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, carry: str | None = None
) -> DataFrame:
    """``doc_id``, ``text`` without its repeated words, ``n_words`` and ``n_removed``.

    One row comes back per input row. White space around kept words stays as it was. A null
    text stays null with zero words. Rows that share a ``doc_id`` count as one document and
    are not compared with each other; rows without a ``doc_id`` are not compared at all and
    come back unchanged. Other columns are not read, but for one named by ``carry``, which
    comes back as ``carried``.
    """
    work_dir(docs.sparkSession)
    texts = words.keyed_texts(docs)
    named = texts.where("doc_id is not null and text is not null")
    copies = _whole_copies(named)
    parts, passages = named, None
    lengths = words.shorter_lengths(min_words)[-LEVELS:]
    for length in lengths:
        places = parts.mapInArrow(
            _windows(length, min_words),
            "window long, doc_id long, text_key long, start int, place int",
        )
        repeated = (
            places.groupBy("window")
            .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .where("first_id < last_id")
            .drop("last_id")
            .checkpoint()
        )
        found = places.join(repeated, "window")
        if length == min_words:
            passages = (
                found.where("doc_id > first_id")
                .groupBy(*KEYS)
                .agg(F.collect_set(F.col("start") + F.col("place")).alias("places"))
            )
            break
        found = found.groupBy(*KEYS, "start").agg(F.collect_set("place").alias("places"))
        if parts is named:
            found = found.drop("start").join(copies, KEYS, "left_anti")
        parts = (
            parts.join(found, KEYS if parts is named else [*KEYS, "start"])
            .mapInArrow(
                _surviving(length, min_words),
                "doc_id long, text_key long, start int, words array<long>",
            )
            .checkpoint()
        )
        if parts.isEmpty():
            break
    removed = copies.select(*KEYS, F.lit(True).alias("copy"), F.lit(None).cast("array<int>").alias("places"))
    if passages is not None:
        removed = removed.unionByName(passages.select(*KEYS, F.lit(False).alias("copy"), "places"))
    return words.keyed_texts(docs, carry).join(removed, KEYS, "left").drop("text_key").mapInArrow(
        _without(min_words),
        "doc_id long, text string, n_words long, n_removed long" + words.carried_type(docs, carry),
    )


def _whole_copies(texts: DataFrame) -> DataFrame:
    """Keys of the rows whose whole text also stands under a smaller doc_id."""
    digests = texts.select(*KEYS, F.unhex(F.md5("text")).alias("digest"))
    first = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
        .checkpoint()
    )
    return digests.join(first, "digest").where("doc_id > first_id").select(*KEYS).distinct().checkpoint()


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a batch's rows, their offsets and each row's place in its document."""
    if "text" in batch.schema.names:
        hashes, offsets = words.word_hashes(batch.column("text"))
        return hashes, offsets, np.zeros(batch.num_rows, np.int32)
    lists = batch.column("words")
    offsets = np.asarray(lists.offsets, np.int64)
    return (
        np.asarray(lists.flatten()).view(np.uint64),
        offsets - offsets[0],
        np.asarray(batch.column("start"), np.int32),
    )


def _chosen(hashes: np.ndarray, offsets: np.ndarray, length: int, full: int):
    """Full windows inside one row and the shorter window that represents each of them.

    Returns the hashes of all windows of ``length``, the first word of each full window,
    the row it lies in and the first word of its representative.
    """
    windows = words.window_hashes(hashes, length)
    if len(hashes) < full:
        none = np.zeros(0, np.int64)
        return windows, none, none, none
    begins = np.arange(len(hashes) - full + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[begins] == row[begins + full - 1]
    if length == full:
        chosen = begins
    else:
        spans = np.lib.stride_tricks.sliding_window_view(windows, full - length + 1)
        chosen = begins + spans.argmin(axis=1)
    return windows, begins[inside], row[begins[inside]], chosen[inside]


def _windows(length: int, full: int):
    """Rows for the representatives of all full windows."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            hashes, offsets, starts = _hashes(batch)
            windows, _, row, chosen = _chosen(hashes, offsets, length, full)
            new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]]) if len(chosen) else chosen
            row, chosen = row[new], chosen[new]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(windows[chosen].view(np.int64)),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("text_key").take(pa.array(row)),
                    pa.array(starts[row]),
                    pa.array((chosen - offsets[row]).astype(np.int32)),
                ],
                names=["window", "doc_id", "text_key", "start", "place"],
            )

    return emit


def _surviving(length: int, full: int):
    """The stretches of each row whose full windows all have a repeated representative."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            hashes, offsets, starts = _hashes(batch)
            _, begins, row, chosen = _chosen(hashes, offsets, length, full)
            places = batch.column("places")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(places.offsets)))
            repeated = np.zeros(len(hashes) + 1, bool)
            repeated[offsets[owner] + np.asarray(places.flatten(), np.int64)] = True
            alive = repeated[chosen]
            begins, row = begins[alive], row[alive]
            cut = (np.diff(begins) > 1) | (np.diff(row) > 0)
            heads = np.flatnonzero(np.r_[True, cut]) if len(begins) else begins
            tails = np.r_[heads[1:], len(begins)][:len(heads)] - 1
            lows, highs, row = begins[heads], begins[tails] + full, row[heads]
            stretches = [hashes[a:b].view(np.int64) for a, b in zip(lows, highs, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("text_key").take(pa.array(row)),
                    pa.array((starts[row] + lows - offsets[row]).astype(np.int32)),
                    pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *map(len, stretches)]), pa.int32()),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *stretches])),
                    ),
                ],
                names=["doc_id", "text_key", "start", "words"],
            )

    return emit


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            yield from words.slices(iter([batch]))
        elif batch.num_rows:
            yield batch


def _without(full: int):
    """Cut the removed words out of each text."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            _, offsets = words.word_hashes(batch.column("text"))
            n_words, n_removed = np.diff(offsets), np.zeros(batch.num_rows, np.int64)
            texts = batch.column("text")
            copies, places = batch.column("copy"), batch.column("places")
            changed = {}
            for i in np.flatnonzero(np.asarray(copies.is_valid())):
                gone = np.zeros(n_words[i] + 1, np.int64)
                if copies[i].as_py():
                    begins = np.arange(max(0, n_words[i] - full + 1))
                else:
                    begins = np.asarray(places[i].values, np.int64)
                np.add.at(gone, begins, 1)
                np.add.at(gone, begins + full, -1)
                gone = np.cumsum(gone)[:-1] > 0
                n_removed[i] = gone.sum()
                if n_removed[i]:
                    changed[int(i)] = _cut(texts[i].as_py().encode(), gone)
            if changed:
                old = texts.to_pylist()
                texts = pa.array([changed.get(i, x) for i, x in enumerate(old)], pa.string())
            carried = [x for x in batch.schema.names if x == "carried"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts, pa.array(n_words), pa.array(n_removed)]
                + [batch.column(x) for x in carried],
                names=["doc_id", "text", "n_words", "n_removed", *carried],
            )

    return emit


def _cut(text: bytes, gone: np.ndarray) -> str:
    """The text without the marked words and the white space that follows each of them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.r_[True, gone, True]))
    kept = [text[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return (text[:starts[0]] + b"".join(kept)).decode()
