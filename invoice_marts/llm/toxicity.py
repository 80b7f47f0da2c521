"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words in lower case and their beginnings, which also catch
inflected and unseen forms. Each term has a weight and a small vector; the product of two
terms' vectors adds to the score if both occur, so the model learns that an insult next to
the mention of a group weighs more than the two apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.llm import words
from invoice_marts.llm.pieces import Remembered

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
FACTORS = 4
EPOCHS = 60


def terms(piece: str) -> set[int]:
    """Hashed terms of a piece of text."""
    found = set()
    for word in WORD.findall(piece.lower()):
        found.add(zlib.crc32(word.encode()) % BUCKETS)
        found.update(zlib.crc32(f"{word[:n]}*".encode()) % BUCKETS for n in PREFIXES if len(word) >= n)
    return found


class Model:
    """The terms that tell the classes apart, with their weights and vectors."""

    def __init__(self) -> None:
        self.index = np.full(BUCKETS, -1, np.int32)
        self.bias = -3.0
        self.weights, self.vectors = np.zeros(0), np.zeros((0, FACTORS))

    def known_terms(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The model's terms in each piece and their number."""
        found = [[i for t in terms(p) if (i := self.index[t]) >= 0] for p in pieces]
        return np.array([i for x in found for i in x], np.int32), np.array([*map(len, found)], np.int64)

    def scores(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probability that each of ``n`` texts is toxic; text and term are distinct pairs."""
        return 1 / (1 + np.exp(-np.clip(self._margin(text, term, n)[0], -30, 30)))

    def _margin(self, text, term, n):
        sums = np.zeros((n, FACTORS))
        np.add.at(sums, text, self.vectors[term])
        squares = np.bincount(text, (self.vectors[term] ** 2).sum(axis=1), minlength=n)
        linear = np.bincount(text, self.weights[term], minlength=n)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums

    def fit(self, found: list[np.ndarray], toxic: np.ndarray) -> None:
        """Keep the terms whose share of toxic texts is far from the average, then train."""
        sizes = np.array([*map(len, found)])
        text, term = np.repeat(np.arange(len(found)), sizes), np.concatenate(found)
        seen = np.bincount(term, minlength=BUCKETS)
        share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        surprise = np.bincount(term, toxic[text], minlength=BUCKETS) - seen * share
        chosen = np.flatnonzero(np.abs(surprise) > 5 * np.sqrt(seen * share * (1 - share) + 0.5))
        self.index[chosen] = np.arange(len(chosen))
        self.weights = np.zeros(len(chosen))
        self.vectors = np.random.default_rng(0).normal(0, 0.05, (len(chosen), FACTORS))
        held = self.index[term] >= 0
        text, term = text[held], self.index[term[held]]
        steep = [1e-6, np.full_like(self.weights, 1e-6), np.full_like(self.vectors, 1e-6)]
        for _ in range(EPOCHS * 5):
            margin, sums = self._margin(text, term, len(found))
            gap = toxic - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            steps = [gap.sum(), np.bincount(term, gap[text], minlength=len(chosen)), np.zeros_like(self.vectors)]
            np.add.at(steps[2], term, gap[text][:, None] * (sums[text] - self.vectors[term]))
            steps[1] -= 0.05 * self.weights
            steps[2] -= 0.05 * self.vectors
            for i, step in enumerate(steps):
                steep[i] = steep[i] + step ** 2
                steps[i] = 0.3 * step / np.sqrt(steep[i])
            self.bias, self.weights, self.vectors = (
                self.bias + steps[0], self.weights + steps[1], self.vectors + steps[2]
            )


def _distinct(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(text.astype(np.int64) << 32 | term)
    return pairs >> 32, pairs & 0xFFFFFFFF


def train(labelled: DataFrame, n_docs: int = 20_000) -> Model:
    """Learn from ``text`` and ``toxic`` (0 or 1) of at most ``n_docs`` rows.

    The rows are those with the smallest hash of their ``doc_id``, so a rerun learns the
    same. Rows with a null text or label are passed over. Terms are taken in the tasks; only
    their hashes reach the driver. Without rows of both classes every text scores low.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(sorted(terms(t)), np.int32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("toxic")], names=["terms", "toxic"])

    chosen = (
        labelled.where("text is not null and toxic is not null")
        .select("text", F.col("toxic").cast("double").alias("toxic"), F.xxhash64("doc_id").alias("at"))
    )
    rows = chosen.count()
    if rows > n_docs:
        bound = chosen.select(F.percentile_approx("at", n_docs / rows, 100_000)).first()[0]
        chosen = chosen.where(F.col("at") <= bound)
    sample = chosen.select("text", "toxic").mapInArrow(emit, "terms binary, toxic double").toArrow()
    model, toxic = Model(), np.asarray(sample.column("toxic"))
    if len(toxic) and 0 < toxic.mean() < 1:
        model.fit([np.frombuffer(x, np.int32) for x in sample.column("terms").to_pylist()], toxic)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that the whole text is toxic.

    Null and empty texts get the score of a text without known terms. Only ``doc_id`` and
    ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(shared.value.known_terms)
        for batch in words.slices(batches):
            lists = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            found, counts = known(lists.flatten())
            owner = np.repeat(np.arange(batch.num_rows), np.asarray(pc.list_value_length(lists), np.int64))
            text, term = _distinct(np.repeat(owner, counts), found)
            scores = shared.value.scores(text, term, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(emit, "doc_id long, score double")
