"""Language identification with a linear-chain conditional random field over words.

Each word is scored for every language by its affixes, character n-grams and its lexicon
entry; learned transitions say how readily the language changes from one word to the next.
Forward-backward then gives each word's language in context, so code-switched texts are
labelled word by word, and a document gets the language that most of its words have.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.llm import words
from invoice_marts.llm.pieces import Remembered

UNKNOWN = "und"
BUCKETS = 1 << 17
#: Words in a training sequence, sequences in a training step, and steps.
LENGTH, BATCH, STEPS = 48, 64, 250
#: Characters of a word at most. Longer runs, as in scripts without blanks, are several words.
LONGEST = 60


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, which together hold all its characters but white space."""
    lists = pc.utf8_split_whitespace(texts)
    if (pc.max(pc.utf8_length(lists.flatten())).as_py() or 0) > LONGEST:
        lists = pc.utf8_split_whitespace(pc.replace_substring_regex(texts, rf"(\S{{{LONGEST}}})", r"\1 "))
    return lists


def features(some: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of words in lower case.

    Returns a table with a row per character, the first row of each word, and whether the
    word has a letter. The rows hold the n-grams of 2 to 4 characters that start there, with
    marks at both ends of the word, so affixes differ from the same letters inside it. The
    first row also holds the whole word. Cells without a feature hold ``BUCKETS``.
    """
    bare = [w.lower().strip(".,;:!?\"'()[]") for w in some]
    lettered = np.array([any(map(str.isalpha, w)) for w in bare], bool)
    marked = "".join([f"<{w}>" for w in bare])
    points = np.frombuffer(marked.encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, bare), np.int64, len(bare)) + 2
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(points))
    left[np.repeat(~lettered, sizes)] = 0
    table = np.full((len(points), 4), BUCKETS, np.int64)
    grams = points
    for n in (2, 3, 4):
        grams = words.mix(np.r_[grams[:1 - n or None], np.zeros(n - 1, np.uint64)] * np.uint64(31)
                          + np.r_[points[n - 1:], np.zeros(n - 1, np.uint64)])[:len(points)]
        table[:, n - 2] = np.where(left >= n, grams % np.uint64(BUCKETS), BUCKETS)
        if n == 2 and len(points):
            whole = words.mix(np.add.reduceat(np.where(left >= 2, grams, 0), starts))
    if len(points):
        table[starts, 3] = np.where(lettered, whole % np.uint64(BUCKETS), BUCKETS)
    return table, starts, lettered


class Model:
    """Weights by feature and language, and transition weights."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((BUCKETS + 1, len(languages)), np.float32)
        self.moves = np.eye(len(languages), dtype=np.float32)

    def word_scores(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A score per language for each word, and 0 or 1 for whether it has a letter."""
        table, starts, lettered = features(new)
        sums = sum(self.weights[column] for column in table.T)
        out = np.c_[np.add.reduceat(sums, starts, axis=0), lettered].astype(np.float32)
        return out.ravel(), np.full(len(new), out.shape[1])

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """P(language) of every word; ``scores`` holds the texts' words one after the other.

        All texts take each step together, longest first, so a step is one array operation.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        local = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
        moves = np.exp(self.moves - self.moves.max())
        forward, backward = np.ones_like(local), np.ones_like(local)
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        for t, n in enumerate(active):
            at = starts[:n] + t
            state = local[at] if t == 0 else (state[:n] @ moves) * local[at]
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        state = np.ones((0, local.shape[1]), np.float32)
        for t in range(len(active) - 1, 0, -1):
            n = active[t]
            state = np.concatenate([state, np.ones((n - len(state), local.shape[1]), np.float32)])
            state = (state * local[starts[:n] + t]) @ moves.T
            state /= state.sum(axis=1, keepdims=True)
            backward[starts[:n] + t - 1] = state
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def fit(self, texts: list[list[str]], labels: list[int]) -> None:
        """Maximise the likelihood of word labels with adaptive gradient steps.

        Training sequences are runs of words from one text or, half of the time, from two
        texts in turn, which teaches the transitions where languages change.
        """
        rng = np.random.default_rng(0)
        texts, labels = zip(*[(t, y) for t, y in zip(texts, labels, strict=True) if t], strict=True)
        by_language = [np.flatnonzero(np.array(labels) == y) for y in range(len(self.languages))]
        by_language = [x for x in by_language if len(x)]
        steep, steep_moves = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)

        def run(n: int) -> tuple[list[str], list[int]]:
            i = rng.choice(by_language[rng.integers(len(by_language))])
            start = rng.integers(max(1, len(texts[i]) - n + 1))
            part = texts[i][start:start + n]
            return part, [labels[i]] * len(part)

        for _ in range(STEPS):
            sequences, gold = [], []
            for _ in range(BATCH):
                one, y = run(LENGTH)
                if rng.random() < 0.5:
                    cut = int(rng.integers(5, LENGTH - 5))
                    two, z = run(LENGTH - cut)
                    one, y = one[:cut] + two, y[:cut] + z
                sequences.append(one)
                gold += y
            lengths = np.array([*map(len, sequences)])
            flat = [w for s in sequences for w in s]
            table, starts, _ = features(flat)
            word = np.searchsorted(starts, np.arange(len(table)), "right") - 1
            held = table < BUCKETS
            index, word = table[held], np.repeat(word, held.sum(axis=1))
            scores = np.zeros((len(flat), len(self.languages)), np.float32)
            np.add.at(scores, word, self.weights[index])
            gap = -self.marginals(scores, lengths)
            expected = np.zeros_like(self.moves)
            inside = np.ones(len(flat), bool)
            inside[np.cumsum(lengths) - 1] = False
            here = np.flatnonzero(inside)
            expected += gap[here].T @ -gap[here + 1]
            gold = np.array(gold)
            np.add.at(expected, (gold[here], gold[here + 1]), 1)
            gap[np.arange(len(flat)), gold] += 1
            change = np.zeros_like(self.weights)
            np.add.at(change, index, gap[word])
            touched = np.unique(index)
            steep[touched] += change[touched] ** 2
            self.weights[touched] += 0.1 * change[touched] / np.sqrt(steep[touched])
            steep_moves += expected ** 2
            self.moves += 0.1 * expected / np.sqrt(steep_moves)


def _words(text: str) -> Column:
    """The words of a text column, cut as by :func:`split_words`."""
    blank = r"[\s\p{Z}\x{85}]"
    return F.split(F.regexp_replace(text, rf"([^\s\p{{Z}}\x{{85}}]{{{LONGEST}}})", "$1 "), f"{blank}+")


def train(docs: DataFrame, n_docs: int = 3000, n_words: int = 400) -> Model:
    """Learn from the ``lang`` of at most ``n_docs`` documents, about ``n_words`` words of each.

    All languages have equally many documents, as far as they have any. Rows are chosen by the
    smallest hash, so a rerun learns the same, and equal rows count once. Of longer texts,
    stretches of words from the beginning to the end are taken. Rows with a null text or
    ``lang`` are passed over.
    """
    rows = docs.where("text is not null and lang is not null").select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("at")
    )
    in_turn = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    chosen = (
        rows.select("lang", "at").distinct()
        .withColumn("turn", in_turn).where(F.col("turn") <= n_docs)
        .orderBy("turn", "at", "lang").limit(n_docs)
    )
    sample = (
        rows.join(F.broadcast(chosen), ["lang", "at"])
        .groupBy("lang", "at", "turn").agg(F.min("text").alias("text"))
        .select("lang", "at", "turn", _words("text").alias("words"))
        .select("lang", "at", "turn", _from_all_over("words", n_words).alias("words"))
        .collect()
    )
    sample.sort(key=lambda r: (r.turn, r.at, r.lang))
    languages = sorted({r.lang for r in sample})
    model = Model(languages)
    if len(languages) > 1 and any(any(r.words) for r in sample):
        model.fit([[w for w in r.words if w] for r in sample], [languages.index(r.lang) for r in sample])
    return model


def _from_all_over(words: str, n: int) -> Column:
    """The whole array if it has at most ``n`` elements, else evenly spread stretches of it."""
    stretches = max(n // LENGTH, 2)
    long = n // stretches
    step = (F.size(words) - long) / (stretches - 1)
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(stretches - 1)), lambda i: F.slice(words, F.floor(step * i).cast("int") + 1, long)
    )
    return F.when(F.size(words) <= n, F.col(words)).otherwise(F.flatten(spread))


def identify(docs: DataFrame, model: Model, carry: str | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of words in that language.

    Whole texts are labelled. ``lang_pred`` is ``und`` with score 0 where the text is null or
    has no letter, or where the model knows no language. Only ``doc_id`` and ``text`` are read,
    and the column named by ``carry``, which comes back as ``carried`` after the ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    taken = ["text", "carried"] if carry else []

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = Remembered(model.word_scores, np.float32)
        for batch in words.slices(batches):
            lists = split_words(pc.fill_null(batch.column("text"), ""))
            lengths = np.asarray(pc.list_value_length(lists), np.int64)
            table = known(lists.flatten())[0].reshape(-1, len(model.languages) + 1)
            lettered = table[:, -1:]
            text = np.repeat(np.arange(len(lengths)), lengths)
            shares = np.zeros((len(lengths), max(len(model.languages), 1)))
            if len(table) and model.languages:
                np.add.at(shares, text, model.marginals(table[:, :-1], lengths) * lettered)
            total = np.bincount(text, lettered[:, 0], minlength=len(lengths))
            best = shares.argmax(axis=1)
            sure = np.where(total > 0, shares.max(axis=1) / np.maximum(total, 1), 0.0)
            names = [model.languages[b] if s > 0 else UNKNOWN for b, s in zip(best, sure, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(sure, 0, 1))]
                + [batch.column(x) for x in taken],
                names=["doc_id", "lang_pred", "score", *taken],
            )

    return words.keyed_texts(docs, carry).drop("text_key").mapInArrow(
        emit,
        "doc_id long, lang_pred string, score double"
        + (", text string" if carry else "")
        + words.carried_type(docs, carry),
    )
