"""Shared column expressions: classes, months, exact money totals and rounded ratios."""

from invoice_marts.functions.columns import (
    ADJUSTMENT,
    CANCELLATION,
    SALE,
    abs_amount,
    abs_quantity,
    average_order_value,
    cancellation_rate_pct,
    count_when,
    distinct_when,
    is_adjustment,
    is_cancellation,
    is_sale,
    long_sum_when,
    money,
    money_total,
    money_when,
    month_start,
    ratio,
    round_half_away,
    row_class,
    exact_amount,
    wall_clock_date,
)

__all__ = [
    "ADJUSTMENT",
    "CANCELLATION",
    "SALE",
    "abs_amount",
    "abs_quantity",
    "average_order_value",
    "cancellation_rate_pct",
    "count_when",
    "distinct_when",
    "is_adjustment",
    "is_cancellation",
    "is_sale",
    "long_sum_when",
    "money",
    "money_total",
    "money_when",
    "month_start",
    "ratio",
    "round_half_away",
    "row_class",
    "exact_amount",
    "wall_clock_date",
]
