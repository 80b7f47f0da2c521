"""Numbering rows within a group, split so that a hot group never lands in one task.

A plain ``row_number() OVER (PARTITION BY customer_id ...)`` sends every order of a customer
to one task. When one customer holds a large share of all orders, that task does most of
the work alone. Here such a hot group is cut into time buckets that follow the ordering:

1. rows are numbered inside each ``(group, bucket)`` window, which spreads a hot group over
   as many tasks as it has buckets;
2. a table counts rows per ``(group, bucket)`` and turns the counts into running offsets
   per group; a group has at most one row per bucket, so this window is bounded by the
   time span of the data, not by its volume;
3. the offset of each row's bucket is added to its local number.

The result equals the single-window number exactly, because buckets are a monotone function
of the leading ordering column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.session import work_dir

_BUCKET = "_sequence_bucket"
_LOCAL = "_sequence_local"
_COUNT = "_sequence_count"
_OFFSET = "_sequence_offset"
_HOT = "_sequence_hot"


def hour_bucket(ts: str) -> Column:
    """Whole hours since 1970-01-01 of a zoneless timestamp, read as wall-clock time."""
    col = F.col(ts)
    days = F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(24) + F.hour(col).cast("long")


def minute_bucket(ts: str) -> Column:
    """Whole minutes since 1970-01-01 of a zoneless timestamp, read as wall-clock time.

    A group has at most one offset row per minute of the data's time span (about a
    million for two years), whatever its volume.
    """
    return hour_bucket(ts) * F.lit(60) + F.minute(F.col(ts)).cast("long")


# A group with at most this many rows is numbered in one window partition.
HOT_GROUP_ROWS = 1_000_000
# At most this many hot groups are broadcast to the tasks; above it, every group is split.
MAX_BROADCAST_GROUPS = 100_000


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out_col: str,
    bucket: Column,
    materialize: bool = True,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in its group by ``order_cols``.

    ``bucket`` must be non-decreasing in ``order_cols`` (for example the hour of the first
    ordering timestamp). ``order_cols`` must make rows unique within a group for the number
    to be deterministic.

    Groups with at most ``hot_rows`` rows are numbered by one ordinary window. Larger
    groups are split by bucket as described above. The list of large groups is broadcast
    only when its size is checked to be at most ``MAX_BROADCAST_GROUPS`` (it cannot exceed
    the row count divided by ``hot_rows``); otherwise every group takes the split path.

    The input feeds several branches. With ``materialize`` it is computed once and written
    to the session's checkpoint folder, which also cuts the lineage, so a lost executor
    re-reads it instead of recomputing the input.
    """
    groups = list(group_cols)
    keyed = df.withColumn(_BUCKET, bucket)
    if materialize:
        work_dir(keyed.sparkSession)
        keyed = keyed.checkpoint(eager=True)

    hot = (
        keyed.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .where(F.col(_COUNT) > hot_rows)
        .select(*groups)
    )
    hot_count = hot.limit(MAX_BROADCAST_GROUPS + 1).count()
    if hot_count == 0:
        return _single_window(keyed, groups, order_cols, out_col).drop(_BUCKET)
    if hot_count > MAX_BROADCAST_GROUPS:
        return _split_by_bucket(keyed, groups, order_cols, out_col)

    tagged = keyed.join(F.broadcast(hot.withColumn(_HOT, F.lit(True))), on=groups, how="left")
    cold = tagged.where(F.col(_HOT).isNull()).drop(_HOT)
    heavy = tagged.where(F.col(_HOT)).drop(_HOT)
    return _single_window(cold, groups, order_cols, out_col).drop(_BUCKET).unionByName(
        _split_by_bucket(heavy, groups, order_cols, out_col)
    )


def _single_window(df: DataFrame, groups, order_cols, out_col: str) -> DataFrame:
    window = Window.partitionBy(*groups).orderBy(*order_cols)
    return df.withColumn(out_col, F.row_number().over(window).cast("long"))


def _split_by_bucket(keyed: DataFrame, groups, order_cols, out_col: str) -> DataFrame:
    """Number rows inside ``(group, bucket)`` windows and add the counts of earlier buckets."""
    local = keyed.withColumn(
        _LOCAL,
        F.row_number().over(Window.partitionBy(*groups, _BUCKET).orderBy(*order_cols)),
    )
    running = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        keyed.groupBy(*groups, _BUCKET)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(running), F.lit(0)))
        .drop(_COUNT)
    )
    return (
        local.join(offsets, on=[*groups, _BUCKET], how="inner")
        .withColumn(out_col, (F.col(_LOCAL) + F.col(_OFFSET)).cast("long"))
        .drop(_BUCKET, _LOCAL, _OFFSET)
    )
