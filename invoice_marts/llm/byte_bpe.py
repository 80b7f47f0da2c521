"""Byte-level BPE encoding and decoding with recursive queries inside each partition.

Texts are split by the tokenizer's pattern. A recursive DuckDB query then merges the
symbols of each distinct word: the positions of a word's tokens are joined with the merge
table, the leftmost of the pairs with the lowest rank is contracted, and this repeats until
no word has a pair left. Decoding joins tokens with the vocabulary and concatenates their
bytes by an ordered aggregation. Spark distributes the documents; each worker holds one
in-memory database with the merge table, whose size depends on the vocabulary alone.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from invoice_marts.llm import words
from invoice_marts.llm.pieces import Remembered

#: Unicode's White_Space, which is what ``\s`` means to the tokenizer.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Contractions, letters, numbers and other symbols with a leading blank, and white space.
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Steps of one recursive query; longer words go on in the next one, which bounds memory.
STEPS = 50
#: Words merged by one query.
WORDS = 10_000
#: Pieces remembered per worker; encoding and decoding run side by side in two workers.
PIECES = 400_000
#: Ids decoded together (a longer text stands alone).
IDS = 300_000
#: A blank before one of these bytes opens a new word whatever came before it: they are
#: neither white space nor the first byte of a white-space character.
_OPENS = ~np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])

MERGE_WORDS = """
with recursive state(word, step, tokens) as (
    select word, 0, tokens from current_words
    union all (
        with pairs as (
            select word, unnest(tokens[:-2]) as l, unnest(tokens[2:]) as r,
                   generate_subscripts(tokens[2:], 1) as place
            from state
            where step < $steps
        ),
        best as (
            select word, min({'merged': merged, 'place': place}) as pair
            from pairs join merges on pairs.l = merges.l and pairs.r = merges.r
            group by word
        )
        select word, step + 1,
               tokens[:pair.place - 1] || [pair.merged] || tokens[pair.place + 2:]
        from state join best using (word)
    )
)
select word, arg_max(tokens, step) as tokens, max(step) = $steps as unfinished
from state
group by word
order by word
"""

DECODE = """
select text, string_agg(piece, '' order by place) as bytes, count(*) as n_ids
from ids join vocabulary using (token)
group by text
order by text
"""


class Merger:
    """One worker's database: the merge table and the vocabulary of a rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.symbols = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "200MB"})
        merges = [
            (ranks[t[:i]], ranks[t[i:]], rank)
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        self._table("merges", dict(zip("lr", zip(*merges))) | {"merged": [m[2] for m in merges]})
        self._table("vocabulary", {
            "token": list(ranks.values()),
            "piece": [t.decode("latin-1") for t in ranks],
        })

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table({
            k: pa.array(list(v), pa.string() if k == "piece" else pa.int32())
            for k, v in columns.items()
        }))
        self.db.execute(f"create table {name} as select * from given")
        self.db.unregister("given")

    def merge(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the words, and the number of ids of each word."""
        flat = np.frombuffer(b"".join(new), np.uint8)
        ends = np.cumsum([0, *map(len, new)], dtype=np.int32)
        rest = pa.table({
            "word": pa.array(np.arange(len(new), dtype=np.int32)),
            "tokens": pa.ListArray.from_arrays(pa.array(ends), pa.array(self.symbols[flat])),
        })
        whole = np.array([self.ranks.get(x, -1) for x in new], np.int32)
        rest, done = rest.filter(pa.array(whole < 0)), []
        while rest.num_rows:
            now, rest = rest.slice(0, WORDS), rest.slice(WORDS)
            self.db.register("current_words", now)
            merged = self.db.sql(MERGE_WORDS, params={"steps": STEPS}).to_arrow_table()
            unfinished = merged.column("unfinished")
            done.append(merged.filter(pc.invert(unfinished)).drop_columns("unfinished"))
            rest = pa.concat_tables([rest, merged.filter(unfinished).drop_columns("unfinished")])
        known = np.flatnonzero(whole >= 0).astype(np.int32)
        done.append(pa.table({
            "word": pa.array(known),
            "tokens": pa.ListArray.from_arrays(
                pa.array(np.arange(len(known) + 1, dtype=np.int32)), pa.array(whole[known])
            ),
        }))
        tokens = pa.concat_tables(done).sort_by("word").column("tokens").combine_chunks()
        return np.asarray(tokens.flatten()), np.asarray(pc.list_value_length(tokens), np.int64)

    def decode(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the runs of int32 ids stand for, and their number for each run."""
        counts = [len(x) // 4 for x in runs]
        ids = np.frombuffer(b"".join(runs), np.int32)
        text = np.repeat(np.arange(len(runs)), counts)
        self.db.register("ids", pa.table({"text": text, "place": np.arange(len(ids)), "token": ids}))
        decoded = self.db.sql(DECODE).to_arrow_table()
        if pc.sum(decoded.column("n_ids")).as_py() != len(ids):
            raise ValueError("some ids are not in the vocabulary")
        pieces = [x.encode("latin-1") for x in decoded.column("bytes").to_pylist()]
        return np.frombuffer(b"".join(pieces), np.uint8), np.array([*map(len, pieces)], np.int64)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a ``.tiktoken`` file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _coder(path: str) -> tuple[Remembered, Remembered, np.ndarray]:
    """For one vocabulary: ids by piece of text, bytes by run of ids, and which ids open a run."""
    merger, split = Merger(read_ranks(path)), regex.compile(PATTERN)
    known = Remembered(merger.merge, limit=PIECES)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [split.findall(x) for x in pieces]
        ids, counts = known(pa.array([w.encode() for p in parts for w in p], pa.binary()))
        return ids, np.diff(np.cumsum(np.r_[0, counts])[np.cumsum([0, *map(len, parts)])])

    opens = np.zeros(max(merger.ranks.values()) + 1, bool)
    opens[[r for t, r in merger.ranks.items() if t[:1] == b" "]] = True
    return Remembered(encode, limit=PIECES), Remembered(merger.decode, np.uint8, PIECES), opens


def _blank_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before blanks that open a word, and the number of pieces of each text."""
    data, offsets = words.text_bytes(texts)
    opens = np.zeros(len(data) + 1, bool)
    opens[:-2] = (data[:-1] == 0x20) & _OPENS[data[1:]]
    opens[offsets[offsets > 0] - 1] = False
    opens[offsets] = True
    cuts = np.flatnonzero(opens)
    pieces = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )
    return pieces, np.diff(np.searchsorted(cuts, offsets))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, one row per input row.

    ``ranks_path`` names a ``.tiktoken`` file that every worker can read. Texts are ordinary
    text throughout: strings that look like special tokens get no special treatment. A null
    or empty text has no ids. Other columns are not read.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _coder(ranks_path)[0]
        for batch in words.slices(batches):
            pieces, per_text = _blank_pieces(batch.column("text"))
            ids, counts = ids_of(pieces)
            ends = np.cumsum(np.r_[0, counts])[np.cumsum(np.r_[0, per_text])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                ],
                names=["doc_id", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(emit, "doc_id long, ids array<int>")


def _few_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``IDS`` ids or so."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.list_value_length(batch.column("ids")), 0), np.int64)
        part = np.cumsum(sizes) // IDS
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, np.r_[starts[1:], len(part)], strict=False):
            yield batch.slice(start, end - start)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for.

    Null or empty ids decode to no bytes. An id that the vocabulary lacks stops the job.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, bytes_of, opens = _coder(ranks_path)
        for batch in _few_ids(batches):
            lists = batch.column("ids")
            ids = np.asarray(lists.flatten(), np.int32)
            ends = np.cumsum(np.r_[0, np.asarray(pc.fill_null(pc.list_value_length(lists), 0))])
            cut = np.zeros(len(ids) + 1, bool)
            cut[:-1] = opens[np.clip(ids, 0, len(opens) - 1)]
            cut[ends] = True
            cuts = np.flatnonzero(cut)
            runs = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(),
                len(cuts) - 1,
                [None, pa.py_buffer(cuts * ids.itemsize), pa.py_buffer(np.ascontiguousarray(ids))],
            )
            data, sizes = bytes_of(runs)
            edges = np.cumsum(np.r_[0, sizes])[np.searchsorted(cuts, ends)]
            decoded = [data[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(decoded, pa.binary())],
                names=["doc_id", "ids", "decoded"],
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        emit, "doc_id long, ids array<int>, decoded binary"
    )
