"""Pack tokenised documents into training sequences of fixed length.

Each partition packs its own documents online and keeps a fixed number of open sequences.
A document goes where it leaves the least room. If it fits nowhere, its first tokens fill
up the fullest open sequence, which is then emitted. At the end of the partition the open
sequences are merged until one at most is partly full, and that one is cut into sequences
whose lengths are powers of two, which need no padding. Nothing is shuffled, and a task
that is run again gives a whole new set of sequences for its partition.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from invoice_marts.llm import words
from invoice_marts.llm.pieces import Remembered

PACKED = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
#: Pieces of documents buffered before they are handed to Spark.
ROWS = 2_000
#: Bytes of text whose distinct words are looked up together.
BATCH_BYTES = 4_000_000
#: A character that hardly any text holds, to tell apart the ids of neighbouring words.
MARK = "\0"


class Packer:
    """The open sequences of one partition; finished pieces collect in ``rows``."""

    def __init__(self, partition: int, size: int, open_sequences: int, least_piece: int):
        self.size, self.limit, self.least = size, open_sequences, least_piece
        self.open: list[tuple[int, list]] = []
        self.next_id = partition << 33
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place one document; a piece is (doc_id, first token, ids, tokens of the document)."""
        start, total = 0, len(ids)
        while total - start >= self.size:
            self._emit([(doc_id, start, ids[start:start + self.size], total)])
            start += self.size
        while start < total:
            need = total - start
            room = [self.size - used for used, _ in self.open]
            fits = [(r, i) for i, r in enumerate(room) if r >= need]
            if fits:
                start = self._put(min(fits)[1], doc_id, start, ids[start:], total)
            elif len(self.open) < self.limit:
                self.open.append((0, []))
            elif min(room) >= self.least:
                at = room.index(min(room))
                start = self._put(at, doc_id, start, ids[start:start + room[at]], total)
            else:
                self._emit(self.open.pop(room.index(min(room)))[1])

    def _put(self, at: int, doc_id, start: int, ids: np.ndarray, total: int) -> int:
        used, pieces = self.open[at]
        pieces.append((doc_id, start, ids, total))
        self.open[at] = (used + len(ids), pieces)
        if used + len(ids) == self.size:
            self._emit(self.open.pop(at)[1])
        return start + len(ids)

    def _emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Merge the open sequences, fullest first, and cut what is left at powers of two."""
        left = [p for _, pieces in sorted(self.open, key=lambda x: -x[0]) for p in pieces]
        tokens = sum(len(p[2]) for p in left)
        self.open = []
        while tokens:
            room = self.size if tokens >= self.size else 1 << (tokens.bit_length() - 1)
            tokens -= room
            pieces = []
            while room:
                doc_id, start, ids, total = left.pop(0)
                pieces.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self._emit(pieces)

    def batch(self) -> pa.RecordBatch:
        """The rows so far, which are then forgotten."""
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * 7
        made = pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        self.rows = []
        return made


@lru_cache(maxsize=2)
def _word_ids(path: str) -> Remembered:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.int32) for e in found]

    mark = ids_of([MARK])[0]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # One text of many words is encoded faster than many texts. The mark's id ends each word.
        joined = f" {MARK} ".join([*pieces, ""])
        if len(mark) == 1 and joined.count(MARK) == len(pieces):
            ids = ids_of([joined])[0]
            ends = np.flatnonzero(ids == mark[0])
            if len(ends) == len(pieces):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        parts = ids_of(pieces)
        return np.concatenate(parts), np.array([*map(len, parts)], np.int64)

    return Remembered(encode)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 4096,
    end_id: int = 2,
    open_sequences: int = 32,
    least_piece: int = 16,
) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``size`` tokens.

    A document is its text's ids, from a tokenizer file that every worker can read, followed
    by ``end_id``; the tokenizer must treat words between white space independently. One row
    comes back per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens`` (ids of the whole document), ``sequence_id``, ``offset`` in the sequence
    and ``ids`` as little-endian 32-bit numbers. Every id lies in exactly one piece.
    Documents are cut where that fills a sequence, but never for fewer than ``least_piece``
    tokens of room. A null or empty text is packed as ``end_id`` alone, and each input row
    is a document of its own, whatever its ``doc_id``. Other columns are not read.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId(), size, open_sequences, least_piece)
        for batch in words.slices(batches, BATCH_BYTES):
            texts = pc.fill_null(batch.column("text"), "")
            lists = pc.ascii_split_whitespace(texts)
            ids, counts = ids_of(lists.flatten())
            per_text = np.cumsum(np.r_[0, np.asarray(pc.list_value_length(lists), np.int64)])
            ends = np.cumsum(np.r_[0, counts])[per_text]
            for doc_id, a, b in zip(
                batch.column("doc_id").to_pylist(), ends, ends[1:], strict=False
            ):
                packer.add(doc_id, np.append(ids[a:b], np.int32(end_id)).astype("<i4"))
                if len(packer.rows) >= ROWS:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()

    return docs.select("doc_id", "text").mapInArrow(emit, PACKED)
