"""Ranks over sorted results.

Two shapes occur: a top-``n`` list, where the sort-and-limit runs as a distributed
``TakeOrderedAndProject`` and the rank is assigned over at most ``n`` rows; and a full
ranking of every row, which must not gather all rows into one task. The full ranking cuts
the rows into ordered value ranges and numbers them range by range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.operators.sequence import number_within_groups


def top_n(df: DataFrame, n: int, rank_col: str, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (all if fewer) with a 1-based ``rank_col`` first."""
    head = df.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns
    )


def rank_all(
    df: DataFrame,
    rank_col: str,
    leading: str,
    descending: bool,
    tie_breakers: Sequence[Column],
    buckets: int = 64,
) -> DataFrame:
    """Every row with its 1-based position, ordered by ``leading`` then ``tie_breakers``.

    The order must be total. Rows are cut into value ranges of the numeric ``leading``
    column at approximate quantiles (at most ``buckets`` cut points reach the driver);
    ranges follow the order, so rows are numbered inside each range and shifted by the
    number of rows in earlier ranges (see :func:`number_within_groups`). No step gathers all
    rows into one task, and everything runs as built-in expressions.
    """
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(leading, probabilities, 0.001))) if buckets > 1 else []
    value = F.col(leading).cast("double")
    below = F.lit(0)
    for cut in cuts:
        below = below + F.when(value > F.lit(cut), F.lit(1)).otherwise(F.lit(0))
    bucket = (-below if descending else below).cast("long")
    first = F.desc(leading) if descending else F.asc(leading)
    numbered = number_within_groups(
        df.withColumn("_rank_group", F.lit(0)),
        group_cols=["_rank_group"],
        order_cols=[first, *tie_breakers],
        out_col="_rank",
        bucket=bucket,
    )
    return numbered.select(F.col("_rank").cast("int").alias(rank_col), *df.columns)
