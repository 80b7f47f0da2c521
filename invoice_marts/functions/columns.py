"""Column expressions shared by every report.

Each business rule is written once here as a Spark ``Column`` so that all reports classify,
sum and round the same way, and so every expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from invoice_marts.contract import MONEY

SALE = "sale"
CANCELLATION = "cancellation"
ADJUSTMENT = "other_adjustment"


def is_cancellation() -> Column:
    """The upstream flag decides: a flagged line is a cancellation whatever else it says."""
    return F.col("is_cancelled")


def is_sale() -> Column:
    """An unflagged line with positive quantity and positive price.

    Written on base columns, not on the derived class label, so the predicate can reach the
    Parquet scan as a pushed filter.
    """
    return ~F.col("is_cancelled") & (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def is_adjustment() -> Column:
    """Everything that is neither a cancellation nor a sale."""
    return ~F.col("is_cancelled") & ~((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def row_class() -> Column:
    return (
        F.when(is_cancellation(), F.lit(CANCELLATION))
        .when(is_sale(), F.lit(SALE))
        .otherwise(F.lit(ADJUSTMENT))
    )


def wall_clock_date(ts: str | Column = "invoice_timestamp") -> Column:
    """Calendar date of a zoneless timestamp; independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def month_start(ts: str | Column = "invoice_timestamp") -> Column:
    """First day of the wall-clock month of a zoneless timestamp.

    Casting to date before truncating keeps the value zoneless; truncating the timestamp
    itself would go through the session time zone.
    """
    return F.trunc(wall_clock_date(ts), "month")


def money(col: Column) -> Column:
    """Exact decimal total as decimal(38,3); 0.000 when there is nothing to add."""
    return money_total(exact_amount(col))


def exact_amount(col: Column) -> Column:
    """A money amount wide enough for any total: sums of it stay decimal(38,3)."""
    return col.cast(MONEY)


def money_total(col: Column) -> Column:
    """Total of exact amounts as decimal(38,3); 0.000 when empty."""
    return F.coalesce(F.sum(col), F.lit(Decimal("0.000"))).cast(MONEY)


def money_when(cond: Column, value: str | Column = "line_amount") -> Column:
    val = F.col(value) if isinstance(value, str) else value
    return money(F.when(cond, val))


def abs_amount() -> Column:
    return F.abs(F.col("line_amount"))


def abs_quantity() -> Column:
    """Absolute units, widened first so the smallest int cannot overflow."""
    return F.abs(F.col("quantity").cast("long"))


def long_sum_when(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("long")


def count_when(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def distinct_when(cond: Column, value: str) -> Column:
    """Exact distinct count of ``value`` over the rows meeting ``cond`` (NULLs ignored)."""
    return F.count_distinct(F.when(cond, F.col(value))).cast("long")


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero on its scaled value.

    ``round(x * 10^d) / 10^d`` rounds the binary double as it is, so 1.001 / 2 (stored just
    below 0.5005) gives 0.5, as a plain floating-point engine does.
    """
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` as a rounded double; NULL when the denominator is 0."""
    return round_half_away(
        F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double")),
        places,
    )


def average_order_value(gross: str = "gross_sales", orders: str = "completed_orders") -> Column:
    return ratio(F.col(gross), F.col(orders), 3)


def cancellation_rate_pct(
    orders: str = "completed_orders", documents: str = "cancellation_documents"
) -> Column:
    return ratio(
        F.lit(100.0) * F.col(documents), F.col(orders) + F.col(documents), 2
    )
