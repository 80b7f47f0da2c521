"""Finer-grained sales breakdowns built from the same measures as the published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.functions import (
    abs_amount,
    abs_quantity,
    cancellation_rate_pct,
    distinct_when,
    is_cancellation,
    is_sale,
    long_sum_when,
    money,
    money_total,
    money_when,
    month_start,
    ratio,
    wall_clock_date,
)
from invoice_marts.operators.reports import (
    distinct_per_key,
    grain_measures,
    invoice_grain,
    monthly_measures,
    with_distinct_counts,
)
from invoice_marts.operators.ranking import top_n


def daily_sales(lines: DataFrame) -> DataFrame:
    """Gross and net value, orders, cancellation documents and known customers per day.

    Computed over the invoice grain, so the distinct counts see one row per document and
    day; a document spanning midnight counts on both days.
    """
    day = lines.withColumn("transaction_date", wall_clock_date())
    return grain_measures(invoice_grain(day, "transaction_date"), "transaction_date").select(
        "transaction_date",
        "gross_sales",
        "net_recorded_value",
        "completed_orders",
        "cancellation_documents",
        "known_customers",
    )


def country_monthly_sales(lines: DataFrame) -> DataFrame:
    """The monthly sales measures split by exact country text."""
    return monthly_measures(
        lines.withColumn("transaction_month", month_start()), "country", "transaction_month"
    ).select(
        "country",
        "transaction_month",
        "gross_sales",
        "cancellation_value",
        "net_recorded_value",
        "completed_orders",
        "cancellation_documents",
        "known_customers",
    )


def product_monthly_sales(lines: DataFrame) -> DataFrame:
    """Units and value per stock code and month; adjustment-only codes included.

    Sums come from one aggregation; completed orders from de-duplicated
    ``(stock_code, month, invoice)`` triples of the sale lines.
    """
    month = lines.withColumn("transaction_month", month_start())
    keys = ["stock_code", "transaction_month"]
    sums = month.groupBy(*keys).agg(
        long_sum_when(is_sale(), F.col("quantity").cast("long")).alias("quantity_sold"),
        money_when(is_sale()).alias("gross_sales"),
        long_sum_when(is_cancellation(), abs_quantity()).alias("cancelled_quantity"),
        money_when(is_cancellation(), abs_amount()).alias("cancellation_value"),
        money(F.col("line_amount")).alias("net_recorded_value"),
    )
    orders = distinct_per_key(month.where(is_sale()), keys, "invoice", "completed_orders")
    return sums.join(orders, on=keys, how="left").select(
        *keys,
        "quantity_sold",
        "gross_sales",
        "cancelled_quantity",
        "cancellation_value",
        "net_recorded_value",
        F.coalesce(F.col("completed_orders"), F.lit(0)).cast("long").alias("completed_orders"),
    )


def invoice_summary(lines: DataFrame) -> DataFrame:
    """One row per document: class counts, values, customers, markets and time range.

    Lines are first reduced to one row per ``(invoice, customer, country)`` (normally one per
    document); the distinct customer and market counts then run on that small grain.
    """
    grain = invoice_grain(lines, "country")
    return grain.groupBy("invoice").agg(
        F.sum("g_rows").cast("long").alias("line_count"),
        F.sum("g_sale_rows").cast("long").alias("sale_lines"),
        F.sum("g_cancel_rows").cast("long").alias("cancellation_lines"),
        F.sum("g_adjust_rows").cast("long").alias("adjustment_lines"),
        money_total(F.col("g_sale_value")).alias("gross_sales"),
        money_total(F.col("g_net_value")).alias("net_recorded_value"),
        F.count_distinct("customer_id").cast("long").alias("customer_count"),
        F.max(F.col("customer_id").isNull()).alias("has_anonymous_lines"),
        F.count_distinct("country").cast("long").alias("country_count"),
        F.min("g_first_ts").alias("first_timestamp"),
        F.max("g_last_ts").alias("last_timestamp"),
    )


def monthly_cancellation_rate(lines: DataFrame) -> DataFrame:
    """Cancellation document rate per month, defined as the headline rate."""
    month = lines.withColumn("transaction_month", month_start())
    return (
        grain_measures(invoice_grain(month, "transaction_month"), "transaction_month")
        .select("transaction_month", "completed_orders", "cancellation_documents")
        .withColumn("cancellation_document_rate_pct", cancellation_rate_pct())
    )


def top_cancelled_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stock codes with the largest absolute cancellation value."""
    per_code = (
        lines.where(is_cancellation())
        .groupBy("stock_code")
        .agg(
            money(abs_amount()).alias("cancellation_value"),
            F.coalesce(F.sum(abs_quantity()), F.lit(0)).cast("long").alias("cancelled_quantity"),
            F.count(F.lit(1)).cast("long").alias("cancellation_lines"),
            F.count_distinct("invoice").cast("long").alias("cancellation_documents"),
        )
    )
    return top_n(
        per_code, n, "cancel_rank", [F.desc("cancellation_value"), F.asc("stock_code")]
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Completed orders (invoices with a sale line) counted by their number of sale lines."""
    baskets = (
        lines.where(is_sale())
        .groupBy("invoice")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sale_lines"),
            F.sum("line_amount").alias("gross_sales"),
        )
    )
    return baskets.groupBy("sale_lines").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        money(F.col("gross_sales")).alias("gross_sales"),
    )


def anonymous_sales_share(lines: DataFrame) -> DataFrame:
    """Per month, the gross sales and completed orders that come from anonymous buyers.

    Sale lines are reduced to the invoice grain first, so the distinct count of anonymous
    documents runs over about one row per document.
    """
    month = lines.where(is_sale()).withColumn("transaction_month", month_start())
    grain = invoice_grain(month, "transaction_month")
    anonymous = F.col("customer_id").isNull()
    return (
        grain.groupBy("transaction_month")
        .agg(
            money_total(F.col("g_sale_value")).alias("gross_sales"),
            money_total(F.when(anonymous, F.col("g_sale_value"))).alias(
                "anonymous_gross_sales"
            ),
            money_total(F.when(~anonymous, F.col("g_sale_value"))).alias(
                "known_gross_sales"
            ),
            distinct_when(anonymous, "invoice").alias("anonymous_completed_orders"),
        )
        .withColumn(
            "anonymous_share_pct",
            ratio(F.lit(100.0) * F.col("anonymous_gross_sales").cast("double"),
                  F.col("gross_sales"), 2),
        )
    )


def product_country_sales(lines: DataFrame) -> DataFrame:
    """Units, value, orders and reach of each stock code in each exact market.

    One row per ``(stock_code, country)`` with at least one sale line, for assortment
    decisions per market.
    """
    sold, keys = lines.where(is_sale()), ["stock_code", "country"]
    totals = sold.groupBy(*keys).agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity_sold"),
        money(F.col("line_amount")).alias("gross_sales"),
    )
    return with_distinct_counts(totals, sold, keys)
