"""Sales for drilling down, overlaps between months, and customers' unbroken activity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.functions import (
    abs_amount,
    exact_amount,
    is_cancellation,
    is_sale,
    money_total,
    month_start,
)
from invoice_marts.session import saved

LEVEL_COLUMNS = ("transaction_month", "country", "stock_code")


def sales_at_every_level(lines: DataFrame) -> DataFrame:
    """Sales measures for every combination of month, market and product, and all totals.

    There is one row per level and combination with a line; columns outside its level are
    NULL. Sums are taken per month, market and product and then added up. Distinct counts are
    exact at every level and can't be added up in general. But a document nearly always has a
    single month and market, and a customer a single market, so its counts do add up over
    those columns (see :func:`_counts`).
    """
    sale, cancel = is_sale(), is_cancellation()
    dated = lines.withColumn("transaction_month", month_start())
    sums = dated.groupBy(*LEVEL_COLUMNS).agg(
        F.sum(F.when(sale, exact_amount(F.col("line_amount")))).alias("gross_sales"),
        F.sum(F.when(cancel, exact_amount(abs_amount()))).alias("cancellation_value"),
        F.sum(exact_amount(F.col("line_amount"))).alias("net_recorded_value"),
    )
    parts = [
        _with_totals(sums, LEVEL_COLUMNS),
        *_counts(dated.where(sale), "invoice", ["transaction_month", "country"], "completed_orders"),
        *_counts(dated.where(cancel), "invoice", ["transaction_month", "country"], "cancellation_documents"),
        *_counts(dated.where(sale), "customer_id", ["country"], "known_customers"),
    ]
    values = ("gross_sales", "cancellation_value", "net_recorded_value")
    counts = ("completed_orders", "cancellation_documents", "known_customers")
    return (
        reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), parts)
        .groupBy("level", *LEVEL_COLUMNS)
        .agg(
            *[money_total(F.col(c)).alias(c) for c in values],
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        )
        .drop("level")
    )


def _with_totals(rows: DataFrame, over: Sequence[str]) -> DataFrame:
    """Every row as it is and once for each level without some of the columns ``over``.

    ``level`` has a bit for each column that is part of a row's level; at first, all are.
    """
    bits = {c: 1 << i for i, c in enumerate(LEVEL_COLUMNS)}
    level = F.col("level") if "level" in rows.columns else F.lit(sum(bits.values()))
    levels = [
        F.struct(
            (level - sum(bits[c] for c in left_out)).alias("level"),
            *[F.when(F.lit(c not in left_out), F.col(c)).alias(c) for c in LEVEL_COLUMNS],
        )
        for n in range(len(over) + 1)
        for left_out in combinations(over, n)
    ]
    others = [c for c in rows.columns if c not in ("level", *LEVEL_COLUMNS)]
    return rows.select(F.explode(F.array(*levels)).alias("to"), *others).select("to.*", *others)


def _counts(lines: DataFrame, counted: str, fixed: list[str], name: str) -> list[DataFrame]:
    """Exact distinct numbers of ``counted`` for every level, to be added up per level.

    Something that has only one value in each of the ``fixed`` columns is counted once per
    level with all of these; such counts add up over them. What has several values there is
    counted at every level by itself.
    """
    seen = lines.where(F.col(counted).isNotNull()).select(*LEVEL_COLUMNS, counted)
    several = saved(
        seen.select(counted, *fixed).distinct().groupBy(counted).agg(F.count("*").alias("n")).where("n > 1").select(counted)
    )

    def numbers(rows: DataFrame, fixed: list[str]) -> DataFrame:
        free = [c for c in LEVEL_COLUMNS if c not in fixed]
        once = _with_totals(rows, free).distinct()
        return _with_totals(once.groupBy("level", *LEVEL_COLUMNS).agg(F.count("*").alias(name)), fixed)

    return [numbers(seen.join(several, counted, "left_anti"), fixed), numbers(seen.join(several, counted, "left_semi"), [])]


def monthly_customer_sketches(lines: DataFrame) -> DataFrame:
    """One small summary of the known buyers per market and month: ``country``, ``month``, ``buyers``.

    The summaries are theta sketches. They can be stored, united and intersected, so later
    questions about any months need no invoice lines. Months with anonymous buyers only have
    an empty summary.
    """
    return lines.where(is_sale()).groupBy("country", month_start().alias("month")).agg(
        # 2**15 entries keep the error well below one per cent.
        F.theta_sketch_agg("customer_id", F.lit(15)).alias("buyers")
    )


def shared_customers(sketches: DataFrame) -> DataFrame:
    """Estimated customers that buy in both of two months, and in either, per market.

    Reads nothing but summaries made by :func:`monthly_customer_sketches`.
    """
    earlier = sketches.select("country", F.col("month").alias("earlier_month"), F.col("buyers").alias("before"))
    later = sketches.select("country", F.col("month").alias("later_month"), F.col("buyers").alias("after"))
    return earlier.join(later, "country").where("earlier_month < later_month").select(
        "country",
        "earlier_month",
        "later_month",
        F.theta_sketch_estimate(F.theta_intersection("before", "after")).cast("double").alias("shared_customers"),
        F.theta_sketch_estimate(F.theta_union("before", "after", F.lit(15))).cast("double").alias("all_customers"),
    )


def customer_active_runs(orders: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a known customer ordered.

    Months of one run have the same difference between their number and their place among
    the customer's active months. Orders are added up per customer and month first, so the
    busiest customer brings no more rows than there are months.
    """
    months = orders.groupBy("customer_id", "order_month").agg(
        F.count("*").alias("orders"), F.sum(exact_amount(F.col("order_value"))).alias("order_value")
    )
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_month"))
    number = 12 * F.year("order_month") + F.month("order_month")
    return (
        months.withColumn("run", number - place)
        .groupBy("customer_id", "run")
        .agg(
            F.min("order_month").alias("first_month"),
            F.max("order_month").alias("last_month"),
            F.count("*").alias("active_months"),
            F.sum("orders").alias("orders"),
            money_total(F.col("order_value")).alias("order_value"),
        )
        .drop("run")
    )
