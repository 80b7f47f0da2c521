"""Order model: known customers' sale lines rolled up to orders and numbered in time order.

The order grain is ``(customer_id, invoice)``: an invoice naming two customers gives two
orders. "New" and "repeat" are relative to all lines loaded, so the numbering always runs
over the whole input, never a date-filtered part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.contract import MONEY
from invoice_marts.functions import (
    is_sale,
    money,
    money_total,
    month_start,
    ratio,
    exact_amount,
    wall_clock_date,
)
from invoice_marts.operators.sequence import minute_bucket, number_within_groups

ORDER_COLUMNS = (
    "customer_id",
    "invoice",
    "order_timestamp",
    "order_month",
    "order_value",
    "customer_order_number",
    "customer_order_type",
)


def order_rollup(lines: DataFrame) -> DataFrame:
    """One row per ``(customer_id, invoice)`` over known-customer sale lines, unnumbered.

    The filter is written on base columns so it reaches the Parquet scan.
    """
    return (
        lines.where(is_sale() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice")
        .agg(
            F.min("invoice_timestamp").alias("order_timestamp"),
            money(F.col("line_amount")).alias("order_value"),
        )
        .withColumn("order_month", month_start("order_timestamp"))
    )


def order_rollup_from_grain(grain: DataFrame) -> DataFrame:
    """The same order rollup from a document grain (see ``reports.document_grain``).

    A document straddling a month end has one grain row per month; they merge here.
    """
    return (
        grain.where((F.col("g_sale_rows") > 0) & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice")
        .agg(
            F.min("g_first_sale_ts").alias("order_timestamp"),
            money_total(F.col("g_sale_value")).alias("order_value"),
        )
        .withColumn("order_month", month_start("order_timestamp"))
    )


def number_orders(orders: DataFrame) -> DataFrame:
    """Number each customer's orders by ``(order_timestamp, invoice)`` and label them.

    Invoices compare as text by code point, so ``'10'`` sorts before ``'9'``.
    """
    numbered = number_within_groups(
        orders,
        group_cols=["customer_id"],
        order_cols=["order_timestamp", "invoice"],
        out_col="customer_order_number",
        bucket=minute_bucket("order_timestamp"),
    )
    return numbered.select(
        "customer_id",
        "invoice",
        "order_timestamp",
        "order_month",
        F.col("order_value").cast(MONEY).alias("order_value"),
        "customer_order_number",
        F.when(F.col("customer_order_number") == 1, F.lit("new"))
        .otherwise(F.lit("repeat"))
        .alias("customer_order_type"),
    )


def customer_orders(lines: DataFrame) -> DataFrame:
    """Known-customer orders with their per-customer sequence number and new/repeat type."""
    return number_orders(order_rollup(lines))


def customer_summary(orders: DataFrame) -> DataFrame:
    """Lifetime profile per known customer: orders, first and last order, value, months."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.min("order_timestamp").alias("first_order_timestamp"),
        F.max("order_timestamp").alias("last_order_timestamp"),
        money(F.col("order_value")).alias("total_order_value"),
        F.count_distinct("order_month").cast("long").alias("active_months"),
    )


def customer_order_intervals(orders: DataFrame) -> DataFrame:
    """Seconds between each order and the same customer's previous one (orders 2 and up).

    The previous order is found by an equi-join on ``number - 1``, which spreads a hot
    customer's orders by ``(customer_id, number)`` instead of sorting them in one window.
    """
    current = orders.where(F.col("customer_order_number") >= 2).select(
        "customer_id",
        "invoice",
        "customer_order_number",
        "order_timestamp",
        (F.col("customer_order_number") - 1).alias("previous_number"),
    )
    previous = orders.select(
        "customer_id",
        F.col("customer_order_number").alias("previous_number"),
        F.col("order_timestamp").alias("previous_timestamp"),
    )
    return current.join(previous, on=["customer_id", "previous_number"], how="inner").select(
        "customer_id",
        "invoice",
        "customer_order_number",
        # Zoneless timestamps subtract on the wall clock, unaffected by daylight saving.
        F.timestamp_diff("SECOND", F.col("previous_timestamp"), F.col("order_timestamp"))
        .cast("long")
        .alias("seconds_since_previous"),
    )


def tied_customer_orders(orders: DataFrame) -> DataFrame:
    """Customers with several orders at one timestamp, where the invoice tie-break decides."""
    return (
        orders.groupBy("customer_id", "order_timestamp")
        .agg(
            F.count(F.lit(1)).cast("long").alias("order_count"),
            F.min("invoice").alias("first_invoice"),
            F.max(F.col("customer_order_number") == 1).alias("includes_first_order"),
        )
        .where(F.col("order_count") >= 2)
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed through later months.

    Orders are first reduced to one row per ``(customer, order_month)``, so even the
    busiest customer brings at most one row per month to the join with its cohort, and
    active customers are counted as rows.
    """
    per_month = orders.groupBy("customer_id", "order_month").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(exact_amount(F.col("order_value"))).alias("_value"),
    )
    cohorts = orders.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    return (
        per_month.join(cohorts, on="customer_id", how="inner")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("active_customers"),
            F.sum("_orders").cast("long").alias("orders"),
            money_total(F.col("_value")).alias("order_value"),
        )
        .select(
            "cohort_month",
            "order_month",
            F.months_between("order_month", "cohort_month").cast("int").alias(
                "months_since_cohort"
            ),
            "active_customers",
            "orders",
            "order_value",
        )
    )


def top_customers(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` known customers with the largest total order value."""
    totals = orders.groupBy("customer_id").agg(
        money(F.col("order_value")).alias("total_order_value"),
        F.count(F.lit(1)).cast("long").alias("order_count"),
    )
    ranked = totals.orderBy(F.desc("total_order_value"), F.asc("customer_id")).limit(n)
    return ranked.select(
        F.row_number()
        .over(Window.orderBy(F.desc("total_order_value"), F.asc("customer_id")))
        .cast("int")
        .alias("customer_rank"),
        "customer_id",
        "total_order_value",
        "order_count",
    )


def order_value_by_customer_type(orders: DataFrame) -> DataFrame:
    """Orders, total and average order value of new and of repeat orders per order month."""
    return (
        orders.groupBy("order_month", "customer_order_type")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            money(F.col("order_value")).alias("order_value"),
        )
        .select(
            "order_month",
            "customer_order_type",
            "orders",
            "order_value",
            ratio(F.col("order_value"), F.col("orders"), 3).alias("average_order_value"),
        )
    )


def daily_customer_orders(orders: DataFrame) -> DataFrame:
    """Known-customer orders, new orders and active customers per calendar day."""
    return (
        orders.withColumn("order_date", wall_clock_date("order_timestamp"))
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("known_customer_orders"),
            F.count_if(F.col("customer_order_type") == "new").cast("long").alias(
                "new_customer_orders"
            ),
            F.count_distinct("customer_id").cast("long").alias("active_known_customers"),
        )
    )
