"""Remove lines that repeat an earlier line, exactly or with a few edits.

Near-equal lines are found by a segment-partition join. Lines fall into length classes, each
with its number of allowed edits ``t``. If ``t + 1`` segments are cut from a line, then in every
line within ``t`` edits some segment ``i`` (from 0) stands unchanged, with at most ``i`` edits
before it and ``t - i`` after it. The first half of the segments is therefore placed from the
line's start, the other half from its end, and none moves by more than ``t / 2`` characters. So
every line is listed, in the index of its length class, under its substrings at all these places.
The candidates are verified by their edit distance, of which only a band of the table is computed.

Neighbouring substrings overlap. Each is reduced to a part that starts at a word, so most of
them give one and the same index entry.

A line is first compared with the first line of each of its index entries, which settles
most members of large groups; only the others are compared with all earlier lines there.

Everything is built from DataFrame functions. Lines travel as hashes; texts are fetched for
candidates only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.llm.words import keyed_texts
from invoice_marts.session import saved, work_dir

KEYS = ["doc_id", "text_key"]
#: Lines may differ by one edit for so many characters of the shorter one ...
CHARS_PER_EDIT = 40
#: ... up to so many edits.
MOST_EDITS = 5
#: Least number of characters of a segment that an index entry stands for, if it has as many.
PART = 20
#: Characters at both ends of two lines that are compared before the whole lines.
ENDS = 48


class LengthClass(NamedTuple):
    """Lines of at least ``chars`` characters, up to the next class."""

    chars: int
    edits: int

    @property
    def segment(self) -> int:
        """Characters in each of the ``edits + 1`` segments."""
        return self.chars // (self.edits + 1)

    @property
    def part(self) -> int:
        """Characters of a segment that its index entry stands for."""
        return max(min(self.segment, PART), self.segment // 2)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20, carry: str | None = None
) -> DataFrame:
    """``doc_id``, ``text`` without its repeated lines, ``n_lines`` and ``n_removed``.

    Lines end at ``\\n`` and are compared without white space at their ends. A line of at
    least ``min_chars`` characters goes if an earlier one, by ``doc_id`` and then by place,
    is equal or can be turned into it by a few insertions, deletions and substitutions: one
    for every 40 characters of the shorter line up to five, and ``max_edits`` where that is
    more. Lines are judged on the input, not on what is left. Shorter lines recur by chance
    and stay.

    One row comes back per input row. A null text stays null with no lines. Rows that share
    a ``doc_id`` and a text count as one; rows without a ``doc_id`` are not compared and come
    back unchanged. Other columns are not read, but for one named by ``carry``, which comes
    back as ``carried``.
    """
    work_dir(docs.sparkSession)
    texts = keyed_texts(docs, carry)
    carried = ["carried"] if carry else []
    lines = _lines(texts, min_chars)
    listed = F.struct("at", "chars", _entries(max_edits, min_chars).alias("entries"))
    first = saved(lines.groupBy("line_key").agg(F.min(listed).alias("of")).select("line_key", "of.*"))
    later = _later_lines(lines, first, max_edits).withColumn("near", F.lit(True))
    kept = first.join(later, "line_key", "left")
    kept_places = kept.where("near is null").select("at.*").groupBy(*KEYS).agg(F.collect_set("place").alias("kept"))
    parts = F.split("text", "\n", -1)
    stays = F.filter(
        parts,
        lambda line, i: (F.length(_trimmed(line)) < min_chars)
        | F.coalesce(F.array_contains("kept", i), F.lit(False))
        | F.col("doc_id").isNull(),
    )
    return (
        texts.join(kept_places, KEYS, "left")
        .select(
            "doc_id", "text",
            F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
            stays.alias("stays"),
            *carried,
        )
        .select(
            "doc_id",
            F.array_join("stays", "\n").alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
            F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("stays")).alias("n_removed"),
            *carried,
        )
    )


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\x0b"))


def _lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Every line long enough to compare, its length, its hash and where it stands."""
    places = texts.where("doc_id is not null and text is not null").select(
        *KEYS, F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    )
    line = _trimmed(F.col("line"))
    return (
        places.select(F.struct("doc_id", "place", "text_key").alias("at"), line.alias("line"))
        .withColumn("chars", F.length("line"))
        .where(F.col("chars") >= min_chars)
        .withColumn("line_key", F.xxhash64("line"))
    )


def _later_lines(lines: DataFrame, first: DataFrame, max_edits: int) -> DataFrame:
    """The ``line_key`` of every line that is near a different, earlier one."""
    most = max(max_edits, MOST_EDITS)
    one = F.struct("at.doc_id", "line_key", F.col("chars").alias("size"))
    entry = Window.partitionBy("entry")
    shared = saved(
        first.select(F.explode("entries").alias("entry"), one.alias("one"))
        .withColumn("two", F.min("one").over(entry))
        .withColumn("n", F.count("*").over(entry))
        .where("n > 1")
        .drop("n")
    )
    candidates = shared.select("one.line_key").distinct()
    texts = saved(lines.join(candidates, "line_key", "left_semi").groupBy("line_key").agg(F.min("line").alias("line")))
    text = texts.join(first, "line_key").select("line_key", "line", "at")

    def later(pairs: DataFrame) -> DataFrame:
        allowed = _allowed(F.least("one.size", "two.size"), max_edits)
        different = F.col("one.line_key") != F.col("two.line_key")
        return (
            pairs.where(different & (F.abs(F.col("one.size") - F.col("two.size")) <= allowed))
            .select(
                F.greatest("one.line_key", "two.line_key").alias("a"),
                F.least("one.line_key", "two.line_key").alias("b"),
                allowed.alias("allowed"),
            )
            .distinct()
            .join(text.toDF("a", "one", "a_first"), "a")
            .join(text.toDF("b", "two", "b_first"), "b")
            .where(_ends_are_near("one", "two", most) & (edit_distance("one", "two", most) <= F.col("allowed")))
            .select(F.when(F.col("a_first") > F.col("b_first"), F.col("a")).otherwise(F.col("b")).alias("line_key"))
            .distinct()
        )

    settled = saved(later(shared.select("one", "two")))
    open_ = shared.join(settled, F.col("one.line_key") == settled.line_key, "left_anti").select("entry", "one")
    earlier = shared.select("entry", F.col("one").alias("two"))
    rest = open_.join(earlier, "entry").where("two.doc_id <= one.doc_id")
    return saved(settled.union(later(rest)).distinct())


def _allowed(chars: Column, max_edits: int) -> Column:
    """Edits allowed between two lines of which the shorter has so many characters."""
    return F.greatest(F.least(F.floor(chars / CHARS_PER_EDIT).cast("int"), F.lit(MOST_EDITS)), F.lit(max_edits))


def length_classes(max_edits: int, min_chars: int) -> list[LengthClass]:
    """Classes from ``min_chars`` on, narrow enough for long segments; the last has no end."""
    if min_chars <= max_edits:
        raise ValueError("min_chars must be greater than max_edits")
    most = max(max_edits, MOST_EDITS)
    classes, chars = [], min_chars
    while not classes or classes[-1].chars < CHARS_PER_EDIT * (MOST_EDITS + 3):
        classes.append(LengthClass(chars, max(max_edits, min(MOST_EDITS, chars // CHARS_PER_EDIT))))
        # A class ends where more edits are allowed, and near lines lie in neighbouring ones.
        step = chars + max(chars // 3, most)
        border = (chars // CHARS_PER_EDIT + 1) * CHARS_PER_EDIT
        chars = border if chars < border < step + most else step
    return classes


def _entries(max_edits: int, min_chars: int) -> Column:
    """The index entries of ``line``, of ``chars`` characters; near lines share one of them.

    A line is listed in each length class that a near, shorter line (or its equal) can be in.
    """
    classes = length_classes(max_edits, min_chars)
    kind = "array<struct<number:int,edits:int,segment:int,part:int>>"
    known = F.array(*[F.struct(*map(F.lit, (i, c.edits, c.segment, c.part))) for i, c in enumerate(classes)]).cast(kind)

    def number(chars: Column) -> Column:
        found = F.lit(0)
        for i, c in enumerate(classes[1:], 1):
            found = F.when(chars >= c.chars, i).otherwise(found)
        return found

    chars = F.col("chars")
    numbers = F.array_distinct(F.array(number(chars), number(chars - _allowed(chars, max_edits))))
    return F.flatten(F.transform(F.transform(numbers, lambda n: F.get(known, n)), _entries_of_class))


def _entries_of_class(of: Column) -> Column:
    size, part, edits = of.segment, of.part, of.edits

    def around(i: Column) -> Column:
        """Segment ``i`` with the characters that it can have moved by on both sides."""
        moved = F.least(i, edits - i)
        start = F.when(i <= edits - i, i * size).otherwise(F.col("chars") - (edits + 1 - i) * size)
        return F.struct(
            i.alias("i"), moved.alias("moved"), F.substring("line", start - moved + 1, size + moved * 2).alias("text")
        )

    def entries(w: Column) -> Column:
        def part_start(place: Column) -> Column:
            # The first space's place in the segment depends on the segment only, not on where it stands.
            space = F.call_function("locate", F.lit(" "), F.substring(w.text, place, size))
            return place - 1 + F.greatest(space % (size - part + 1), F.lit(1))

        starts = F.array_distinct(F.transform(F.sequence(F.lit(1), w.moved * 2 + 1), part_start))
        return F.transform(starts, lambda start: F.xxhash64(of.number, w.i, F.substring(w.text, start, part)))

    return F.flatten(F.transform(F.transform(F.sequence(F.lit(0), edits), around), entries))


def _ends_are_near(one: str, two: str, t: int) -> Column:
    """False only if two texts differ by more than ``t`` edits; reads just their ends.

    Starts of equal length have at most ``t`` edits, and ``t`` more that make up for moved letters.
    """
    near = F.lit(True)
    for end in ("left", "right"):
        a, b = (F.call_function(end, F.col(c), F.lit(ENDS)) for c in (one, two))
        near = near & (F.call_function("levenshtein", a, b, F.lit(2 * t)) >= 0)
    return near


def edit_distance(one: str, two: str, t: int) -> Column:
    """The edit distance of two text columns if it is at most ``t``, else ``t + 1``."""
    found = F.call_function("levenshtein", F.col(one), F.col(two), F.lit(t))
    return F.coalesce(F.nullif(found, F.lit(-1)), F.lit(t + 1))
