"""How the wording of each source differs from the other sources of its language.

Every comparison of two word shares depends only on the two counts behind them, and natural
texts have far fewer pairs of counts than words. So terms are grouped into cells of equal
counts; the measure is evaluated once per cell and weighted by the number of terms in it.
The highest cells of a source are found by adding up these numbers from the top; only the
terms of those cells are listed, in the order of their UTF-8 bytes.

All arithmetic is on integers: a term with ``n`` of ``N`` occurrences among ``V`` terms has
the share ``p = 1 + floor(10**9 * (n + 2) / (N + 2 V))``, and two shares differ by
``floor((p - q)**2 / (p + q))``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.session import saved

#: Distinct terms that a task counts in memory before it passes the counts on.
COUNTED_AT_ONCE = 300_000

#: Letters A-Z as a-z; a-z and every byte of characters beyond ASCII as they are; else a space.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def audit(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of a language.

    Part ``pair`` ranks the other sources of the language by the summed difference over all
    kept terms. Part ``term`` lists the ``top`` terms that the source uses most above the
    language's share. Ranks go from the highest value; ties are in UTF-8 order of the item.

    Terms are runs of letters a-z (A-Z counts as these) and of characters beyond ASCII. A
    language keeps those that stand in ``min_docs`` of its documents or more; all others are
    left out of every count. A source without kept terms is compared like any other; if the
    language keeps none at all, its sources differ by 0 and have no terms. Null text, ``lang``
    and ``source`` count as empty, repeated rows count each time, and an empty table gives no
    rows. Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    # Tasks have added up their counts already, so rows go straight to the task of their term.
    uses = saved(
        docs.mapInArrow(_count_terms(COUNTED_AT_ONCE), "lang string, source string, term string, n long, docs long")
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("docs", F.sum("docs").over(of_term))
        .where(F.col("docs") >= min_docs)
        .select("lang", "term", "source", "n", F.sum("n").over(of_term).alias("lang_n"),
                (F.row_number().over(of_term.orderBy("source")) == 1).alias("first"))
    )
    languages = uses.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = saved(
        docs.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("none", _share(F.lit(0), "total", "terms"))
    )
    return _between_sources(uses, sources).unionByName(_own_terms(uses, sources, top))


def _share(count: Column, total: str, terms: str) -> Column:
    """A term's share in billionths; null if there are no terms."""
    scaled = (count.cast("decimal(20,0)") + 2) * F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, F.nullif(F.col(total) + 2 * F.col(terms), F.lit(0)).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _between_sources(uses: DataFrame, sources: DataFrame) -> DataFrame:
    """Every pair of sources of a language with its summed difference.

    The sum over all terms starts from "neither source has any" for each of them, is
    corrected for the terms that one source has, and then for those that both have. ``none``
    is a source's share of a term that it doesn't have.
    """
    shares = uses.join(sources, ["lang", "source"]).select(
        "lang", "term", "source", _share(F.col("n"), "total", "terms").alias("share"), "none"
    )
    share, none, item_share, item_none = (F.col(c) for c in ("share", "none", "item_share", "item_none"))
    pairs = sources.join(
        sources.select("lang", F.col("source").alias("item"), none.alias("item_none")), "lang"
    ).where("source != item")
    neither = pairs.select("lang", "source", "item", (F.col("terms") * _difference(none, item_none)).alias("value"))
    cells = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("size"))
    one_has = (
        pairs.join(cells, ["lang", "source"])
        .withColumn("value", F.col("size") * (_difference(share, item_none) - _difference(none, item_none)))
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    others = shares.toDF("lang", "term", "item", "item_share", "item_none")
    both_have = (
        shares.join(others, ["lang", "term"])
        .where("source < item")
        .withColumn("value", _difference(share, item_share) - _difference(share, item_none)
                    - _difference(none, item_share) + _difference(none, item_none))
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    both_ways = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    summed = (
        neither.union(one_has.union(both_have).select("lang", both_ways, "value"))
        .groupBy("lang", "source", "item")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    )
    return _ranked(summed.withColumn("part", F.lit("pair")))


def _own_terms(uses: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses most above its language's share."""
    p, q = _share(F.col("n"), "total", "terms"), _share(F.col("lang_n"), "lang_total", "terms")
    cells = (
        uses.groupBy("lang", "source", "n", "lang_n")
        .agg(F.count("*").alias("size"))
        .join(sources, ["lang", "source"])
        .where(p > q)
        .select("lang", "source", "n", "lang_n", "size", _difference(p, q).alias("value"))
    )
    highest = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (
        cells.groupBy("lang", "source", "value")
        .agg(F.sum("size").alias("size"))
        .withColumn("place", F.row_number().over(highest))
        .where(F.col("place") <= top)
        .withColumn("above", F.sum("size").over(highest) - F.col("size"))
        .where(F.col("above") < top)
        .select("lang", "source", "value")
    )
    listed = uses.join(cells.join(values, ["lang", "source", "value"]), ["lang", "source", "n", "lang_n"])
    ranked = _ranked(listed.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    return ranked.where(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))


def _count_terms(at_once: int):
    """Occurrences and documents of each term per source, added up over many documents."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict[tuple[str, str], Counter[bytes]] = {}
        documents: dict[tuple[str, str], Counter[bytes]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "source", "text")], strict=True):
                terms = text.encode().translate(_TERM_BYTES).split()
                n = occurrences.setdefault((lang, source), Counter())
                before = len(n)
                n.update(terms)
                documents.setdefault((lang, source), Counter()).update(set(terms))
                held += len(n) - before
                if held >= at_once:
                    yield from _counts(occurrences, documents)
                    occurrences, documents, held = {}, {}, 0
        yield from _counts(occurrences, documents)

    return emit


def _counts(occurrences: dict, documents: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), n in occurrences.items():
        docs = documents[lang, source]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(n), pa.string()),
                pa.array([source] * len(n), pa.string()),
                pa.array(list(n), pa.binary()).cast(pa.string()),
                pa.array(list(n.values()), pa.int64()),
                pa.array([docs[term] for term in n], pa.int64()),
            ],
            names=["lang", "source", "term", "n", "docs"],
        )
