"""Words of whole texts as 64-bit hashes, for all documents of an Arrow batch at once.

A word is a maximal run of bytes other than the six ASCII white-space characters, so words
can be cut and hashed on the UTF-8 bytes without decoding them. Every function works on
flat arrays plus offsets; a batch needs memory in proportion to its own text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def _byte_values(lower: bool) -> np.ndarray:
    """A random-looking value for each byte; white space counts nothing."""
    bytes_ = np.arange(256, dtype=np.uint64)
    if lower:
        bytes_[ord("A"):ord("Z") + 1] += np.uint64(32)
    values = mix((bytes_ + np.uint64(1)) * _ODD)
    values[_SPACE] = 0
    return values


_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def keyed_texts(docs: DataFrame, carry: str | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``text_key``, which tells apart rows that share a doc_id.

    ``carry`` names one more column to take along as ``carried``; a struct of many will do.
    """
    carried = [F.col(carry).alias("carried")] if carry else []
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), *carried)


def carried_type(docs: DataFrame, carry: str | None) -> str:
    """The end of an output schema for a column that is taken along."""
    return f", carried {docs.schema[carry].dataType.simpleString()}" if carry else ""


def slices(batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text (a longer text stands alone)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.asarray(
            pc.fill_null(pc.binary_length(batch.column("text")), 0), np.int64
        )
        part = np.cumsum(sizes) // size
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(part)], strict=True):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets between them (null: no bytes)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the offset of its first word (plus the end).

    ``lower`` makes A-Z equal to a-z. Equal words have equal hashes everywhere; different
    words share one with a probability of about 2**-64.
    """
    data, offsets = text_bytes(texts)
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    in_word = ~_SPACE[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = in_word[edges]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data, first = data[starts[0]:], starts - starts[0]
    lengths = np.diff(np.r_[first, len(data)])
    place = np.arange(len(data), dtype=np.int64) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _ODD, np.uint64))
    hashes = mix(np.add.reduceat(_VALUES[lower][data] * powers[place], first))
    return hashes, np.searchsorted(starts, offsets)


def shorter_lengths(length: int, least: int = 1) -> list[int]:
    """Lengths that lead up to ``length``, each at most twice the one before it."""
    lengths = [length]
    while lengths[0] // 2 >= least and lengths[0] > 1:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each window of ``length`` consecutive entries (none if there are fewer).

    A window's hash comes from those of the two windows of half its length that cover it,
    so all of them take a number of passes that grows with the logarithm of the length.
    """
    if len(hashes) < length:
        return hashes[:0]
    lengths = shorter_lengths(length)
    for half, whole in zip(lengths, lengths[1:]):
        shift = whole - half
        hashes = mix(hashes[:-shift] * _ODD + (hashes[shift:] ^ (hashes[shift:] >> np.uint64(31))))
    return hashes


def distinct_shingles(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, offsets = word_hashes(texts, lower=True)
    windows = window_hashes(hashes, length)
    for a, b in zip(offsets, offsets[1:], strict=False):
        if b - a >= length:
            yield np.unique(windows[a:b - length + 1])
        else:
            yield window_hashes(hashes[a:b], max(b - a, 1))


def lists(table: np.ndarray) -> pa.ListArray:
    """The rows of a two-dimensional array as lists."""
    ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(table).ravel()))


def shingle_sets(length: int):
    """For ``mapInArrow`` over ``id`` and ``text``: the distinct shingles of each text."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [x.view(np.int64) for x in distinct_shingles(batch.column("text"), length)]
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))],
                names=["id", "shingles"],
            )

    return emit
