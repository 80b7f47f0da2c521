"""Documents whose shingle sets are similar, found exactly through an index that skips.

Texts with equal sets form a class and are compared once. Classes are then narrowed down
and linked in four steps, none of which lists all pairs of a group:

1. A set that is similar to another shares many of its smallest hashes with it. Classes
   whose smallest hashes hardly occur elsewhere are left out.
2. The others are indexed by their rarest shingles. The first shingle that two sets share,
   in order of rarity, says how much they can share at most; so an entry reaches only sets
   up to a certain size, and further entries of its list are skipped.
3. Every set is compared with the hub of each of its lists, the set that reaches furthest.
   This joins most groups of copies.
4. Only sets outside a list's largest component still look for partners in other ones. List
   entries are kept in blocks of similar size and reach, and whole blocks are skipped. If
   both sets were compared with the same hub, their overlap follows from the few shingles in
   which each differs from the hub, without reading either set again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoice_marts.llm import words
from invoice_marts.llm.components import labelled, numbered_classes, smallest_member
from invoice_marts.session import saved, work_dir

#: Entries whose sizes (and reaches) differ by less than about 3 % share a block.
BLOCKS_PER_E_FOLD = 32


def similar_documents(docs: DataFrame, percent: int = 90, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Words are compared with A-Z in lower case. Documents are linked if ``100 * shared >=
    percent * all`` for their sets of distinct ``shingle``-word sequences; a text with fewer
    words is one sequence. ``component_id`` is the smallest ``doc_id`` reachable over links.
    No link is missed.

    Null texts and texts without words have no shingles and are linked with nothing. Rows
    that share a ``doc_id`` are each judged by their own text. A row without a ``doc_id`` is
    linked with nothing and has a null component. Other columns are not read.
    """
    work_dir(docs.sparkSession)
    texts = words.keyed_texts(docs)
    rows = saved(
        texts.mapInArrow(
            _probes(shingle, percent),
            "doc_id long, text_key long, n_shingles long, set_key long, probes array<long>",
        )
    )
    classes = numbered_classes(rows, "probes")
    candidates = classes.join(_promising(classes, percent), "id").select("id", "doc_id", "text_key")
    sets = saved(
        texts.join(candidates, ["doc_id", "text_key"])
        .select("id", "text")
        .mapInArrow(words.shingle_sets(shingle), "id long, shingles array<long>")
        .dropDuplicates(["id"])
    )
    return labelled(rows, classes, links(sets, percent)).select("doc_id", "n_shingles", "component_id")


def links(sets: DataFrame, percent: int) -> DataFrame:
    """Enough links ``a``, ``b`` between similar ``sets`` to connect all that are connected.

    ``sets`` has a unique ``id`` and an array of distinct ``shingles`` per row.
    """
    index = saved(_index(sets, percent))
    answers = saved(_hub_answers(index, sets))
    found = answers.where(_similar(F.col("n_hub"), F.size("added"), F.size("missing"), percent)).select(
        F.col("hub").alias("a"), F.col("id").alias("b")
    )
    pairs = saved(_open_pairs(index, smallest_member(found)))
    derived = saved(_derived(pairs, answers, percent))
    rest = pairs.join(derived, ["a", "b"], "left_anti")
    read = _differences(rest, sets).where(_similar(F.col("n_a"), F.size("added"), F.size("missing"), percent))
    return found.union(derived.where("similar").select("a", "b")).union(read.select("a", "b"))


def _similar(n: Column, added: Column, missing: Column, percent: int) -> Column:
    """Whether a set is similar to one of size ``n`` that it differs from by so many shingles."""
    return 100 * (n - missing) >= percent * (n + added)


def _spare(n, percent: int):
    """How many shingles of a set of size ``n`` a similar set can lack at most."""
    return n * (100 - percent) // 100


def _probes(length: int, percent: int):
    """Size, key and smallest hashes of each text's set.

    Of two similar sets' smallest ``_spare(n) + k`` hashes, at least ``k`` are the same: those
    that come first in both. Here ``k`` is ``_spare(n)`` too, or 1 for small sets.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            sizes, keys, probes = [], [], []
            for shingles in words.distinct_shingles(batch.column("text"), length):
                spare = _spare(len(shingles), percent)
                sizes.append(len(shingles))
                keys.append(words.mix(shingles).sum(dtype=np.uint64))
                probes.append(shingles[:spare + max(spare, 1)].view(np.int64))
            ends = pa.array(np.cumsum([0, *map(len, probes)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(probes))),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_key", "probes"],
            )

    return emit


def _promising(classes: DataFrame, percent: int) -> DataFrame:
    """The ``id`` of every class that shares enough of its smallest hashes with other classes."""
    probes = classes.select("id", "n_shingles", F.explode("probes").alias("probe"))
    shared = probes.groupBy("probe").count().where("count > 1").select("probe")
    # The smallest similar set has `percent` of the size, and may share fewer hashes.
    least = F.expr(f"greatest(1, ceil(n_shingles * {percent} / 100) * {100 - percent} div 100)")
    return probes.join(shared, "probe").groupBy("id", "n_shingles").count().where(F.col("count") >= least).select("id")


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, with the size of the set and the sizes it can reach.

    Shingles of one set only come first in the order of rarity but need no entry. With
    ``left`` shingles from the entry on, at most as many can be shared with a set that has
    none of the earlier ones; so the other set's size has the upper limit ``reach``.
    """
    shingles = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    return (
        shingles.join(shared, "shingle")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("rarest"))
        .withColumn("alone", F.col("n") - F.size("rarest"))
        .withColumn("spare", F.expr(f"n * {100 - percent} div 100"))
        .where("alone <= spare")
        .select("id", "n", "alone", F.posexplode(F.expr("slice(rarest, 1, spare - alone + 1)")))
        .withColumn("left", F.expr("n - alone - pos"))
        .select("id", "n", "col.shingle", F.expr(f"left * {100 + percent} div {percent} - n").alias("reach"))
    )


def _hub_answers(index: DataFrame, sets: DataFrame) -> DataFrame:
    """How each set differs from the hubs of its lists that it can reach."""
    hubs = index.groupBy("shingle").agg(F.max(F.struct(F.col("reach") / F.col("n"), "id", "n", "reach")).alias("hub"))
    pairs = (
        index.join(hubs, "shingle")
        .where("id != hub.id and hub.n <= reach and n <= hub.reach")
        .select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )
    return _differences(pairs, sets).toDF("hub", "id", "n_hub", "added", "missing")


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a``, ``b``, the size of ``a``, what ``b`` has besides and what it lacks."""
    one, other = F.col("one"), F.col("other")
    return (
        pairs.join(sets.toDF("b", "other"), "b")
        .join(sets.toDF("a", "one"), "a")
        .select("a", "b", F.size(one).alias("n_a"), F.array_except(other, one).alias("added"),
                F.array_except(one, other).alias("missing"))
    )


def _open_pairs(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different components that can be similar by an index list they share."""
    def block(column: str) -> Column:
        return F.floor(F.log(F.col(column)) * BLOCKS_PER_E_FOLD)

    entries = index.join(groups, "id", "left").select(
        "shingle", "id", "n", "reach", F.coalesce("component", "id").alias("component"),
        block("n").alias("size_block"), block("reach").alias("reach_block"),
    )
    main = (
        entries.groupBy("shingle", "component").count()
        .groupBy("shingle")
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
        .where("components > 1")
        .select("shingle", "main")
    )
    entries = saved(entries.join(main, "shingle"))
    blocks = entries.groupBy("shingle", "size_block", "reach_block").agg(
        F.min("n").alias("least_n"), F.max("reach").alias("most_reach")
    )
    outside = entries.where("component != main").select("shingle", "id", "n", "reach", "component")
    seekers = (
        outside.join(blocks, "shingle")
        .where("least_n <= reach and n <= most_reach")
        .select("shingle", "size_block", "reach_block", F.struct("id", "n", "reach", "component").alias("seeker"))
    )
    return (
        entries.join(seekers, ["shingle", "size_block", "reach_block"])
        .where("component != seeker.component and n <= seeker.reach and seeker.n <= reach")
        .select(F.least("id", "seeker.id").alias("a"), F.greatest("id", "seeker.id").alias("b"))
        .distinct()
    )


def _derived(pairs: DataFrame, answers: DataFrame, percent: int) -> DataFrame:
    """Whether two sets are ``similar``, from how both differ from a hub they were compared with."""
    def of(name: str, prefix: str) -> DataFrame:
        return answers.select("hub", F.col("id").alias(name), "n_hub", F.col("added").alias(f"{prefix}_added"),
                              F.col("missing").alias(f"{prefix}_missing"))

    n_one = F.col("n_hub") - F.size("one_missing") + F.size("one_added")
    n_other = F.col("n_hub") - F.size("other_missing") + F.size("other_added")
    shared = (
        F.col("n_hub") - F.size("one_missing") - F.size("other_missing")
        + F.size(F.array_intersect("one_missing", "other_missing"))
        + F.size(F.array_intersect("one_added", "other_added"))
    )
    return (
        pairs.join(of("a", "one"), "a")
        .join(of("b", "other").drop("n_hub"), ["b", "hub"])
        .groupBy("a", "b")
        .agg(F.first(100 * shared >= percent * (n_one + n_other - shared)).alias("similar"))
    )
