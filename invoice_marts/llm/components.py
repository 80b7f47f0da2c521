"""Connected components of a graph whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.session import saved


def smallest_member(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for ids that reach a smaller one.

    ``links`` has columns ``a`` and ``b``. Alternating star contraction: every node passes
    its larger neighbours, then its smaller ones, on to the smallest node it knows, until
    nothing changes. The number of passes grows with the logarithm of the graph's size.
    """
    stars = (
        links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
        .where("id > component")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _state(stars)) != before and now[0]:
        before = now
        ends = stars.union(stars.select("component", "id")).toDF("id", "other")
        least = ends.groupBy("id").agg(F.min("other").alias("least"))
        larger = (
            ends.join(least, "id")
            .where("other > id")
            .select(F.col("other").alias("id"), F.least("id", "least").alias("component"))
            .distinct()
        )
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "id").where("component > least").select("component", "least")
        stars = least.union(smaller).toDF("id", "component").distinct().checkpoint()
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first())


def numbered_classes(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per set of shingles, with an ``id`` of its own and the smallest ``doc_id``.

    ``rows`` has ``doc_id``, ``text_key``, ``n_shingles`` and ``set_key``; ``columns`` are
    taken from the row with the smallest ``doc_id``. Empty sets and rows without a ``doc_id``
    belong to no class.
    """
    return saved(
        rows.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key", "n_shingles")
        .agg(F.min(F.struct("doc_id", "text_key", *columns)).alias("first"))
        .select(F.monotonically_increasing_id().alias("id"), "set_key", "n_shingles", "first.*")
    )


def labelled(rows: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with ``component_id``, the smallest ``doc_id`` that links between classes reach.

    Rows without shingles are components of their own. The component of a row without a
    ``doc_id`` is null.
    """
    groups = smallest_member(links)
    members = groups.union(groups.select("component", "component").distinct())
    linked = members.join(classes.select("id", "doc_id"), "id")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    of_class = linked.join(smallest, "component").select("id", "smallest")
    by_set = classes.join(of_class, "id", "left").select(
        "set_key", "n_shingles", F.coalesce("smallest", "doc_id").alias("smallest")
    )
    return rows.join(by_set, ["set_key", "n_shingles"], "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    )
