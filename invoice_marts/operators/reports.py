"""The six published reports, each a lazy ``DataFrame -> DataFrame`` function.

Reports take curated lines (the ten contract columns) or, for ``customer_monthly``, the
order model. Grains are kept apart on purpose: no report joins another. Every measure is a
shared column expression, so the reports agree with one another by construction and the
reconciliation rules check the arithmetic, not a second copy of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoice_marts.contract import MISSING_DESCRIPTION, MONEY
from invoice_marts.functions import (
    abs_amount,
    abs_quantity,
    average_order_value,
    cancellation_rate_pct,
    count_when,
    distinct_when,
    is_adjustment,
    is_cancellation,
    is_sale,
    money,
    money_total,
    money_when,
    month_start,
    exact_amount,
    wall_clock_date,
)


def invoice_grain(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Lines reduced to one row per ``(keys, invoice, customer_id)`` with class totals.

    Every report measure is a sum, a minimum or maximum, or an exact distinct count of
    invoices or customers over sale or cancellation lines. All of these can be taken from
    this grain: sums add up, and an invoice or customer is counted when its grain row has a
    line of the class. Values are exact decimals.
    The grain is a plain hash aggregation, partially combined on every task, so the
    distinct counts that follow run over roughly one row per document instead of one per
    line (and without expanding every line once per distinct count).
    """
    sale, cancel, adjust = is_sale(), is_cancellation(), is_adjustment()
    return lines.groupBy(*keys, "invoice", "customer_id").agg(
        F.count(F.lit(1)).alias("g_rows"),
        F.count_if(sale).alias("g_sale_rows"),
        F.count_if(cancel).alias("g_cancel_rows"),
        F.count_if(adjust).alias("g_adjust_rows"),
        F.sum(F.when(sale, exact_amount(F.col("line_amount")))).alias("g_sale_value"),
        F.sum(F.when(cancel, exact_amount(abs_amount()))).alias("g_cancel_abs_value"),
        F.sum(exact_amount(F.col("line_amount"))).alias("g_net_value"),
        F.sum(F.when(sale, F.col("quantity").cast("long"))).alias("g_sale_quantity"),
        F.sum(F.when(cancel, abs_quantity())).alias("g_cancel_abs_quantity"),
        F.sum(F.when(cancel, exact_amount(F.col("line_amount")))).alias("g_cancel_value"),
        F.sum(F.when(adjust, exact_amount(F.col("line_amount")))).alias("g_adjust_value"),
        F.count_if(F.col("description").isNull()).alias("g_missing_description"),
        F.count_if(F.col("quantity") <= 0).alias("g_non_positive_quantity"),
        F.count_if(F.col("unit_price") <= 0).alias("g_non_positive_price"),
        F.min("invoice_timestamp").alias("g_first_ts"),
        F.max("invoice_timestamp").alias("g_last_ts"),
        F.min(F.when(sale, F.col("invoice_timestamp"))).alias("g_first_sale_ts"),
    )


def document_grain(lines: DataFrame) -> DataFrame:
    """The grain shared by the headline, monthly, country and quality reports and the orders.

    One row per ``(transaction_month, country, invoice, customer_id)``: normally one row per
    document, since a document's lines share month, market and customer. Built once and
    materialised, it lets those reports and the order model come from one scan of the lines.
    """
    return invoice_grain(
        lines.withColumn("transaction_month", month_start()), "transaction_month", "country"
    )


def _has(count_col: str) -> Column:
    return F.col(count_col) > 0


def _gross() -> Column:
    return money_total(F.col("g_sale_value")).alias("gross_sales")


def _cancellation_abs() -> Column:
    return money_total(F.col("g_cancel_abs_value")).alias("cancellation_value")


def _net() -> Column:
    return money_total(F.col("g_net_value")).alias("net_recorded_value")


def _orders_count() -> Column:
    return distinct_when(_has("g_sale_rows"), "invoice").alias("completed_orders")


def _documents_count() -> Column:
    return distinct_when(_has("g_cancel_rows"), "invoice").alias("cancellation_documents")


def _customers_count() -> Column:
    return distinct_when(_has("g_sale_rows"), "customer_id").alias("known_customers")


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Headline totals in exactly one row, also for empty input."""
    return kpi_from_grain(document_grain(lines))


def kpi_from_grain(grain: DataFrame) -> DataFrame:
    """Headline totals from an invoice grain (see :func:`invoice_grain`)."""
    return grain.agg(
        F.coalesce(F.sum("g_rows"), F.lit(0)).cast("long").alias("curated_rows"),
        F.coalesce(F.sum("g_sale_rows"), F.lit(0)).cast("long").alias("sale_rows"),
        F.coalesce(F.sum("g_cancel_rows"), F.lit(0)).cast("long").alias("cancellation_rows"),
        F.coalesce(F.sum("g_adjust_rows"), F.lit(0)).cast("long").alias("adjustment_rows"),
        _gross(),
        _net(),
        _orders_count(),
        _documents_count(),
        _customers_count(),
        F.min(wall_clock_date("g_first_ts")).alias("first_transaction_date"),
        F.max(wall_clock_date("g_last_ts")).alias("last_transaction_date"),
    ).select(
        "curated_rows",
        "sale_rows",
        "cancellation_rows",
        "adjustment_rows",
        "gross_sales",
        "net_recorded_value",
        "completed_orders",
        average_order_value().alias("average_order_value"),
        "cancellation_documents",
        cancellation_rate_pct().alias("cancellation_document_rate_pct"),
        "known_customers",
        "first_transaction_date",
        "last_transaction_date",
    )


def monthly_measures(lines: DataFrame, *keys: str) -> DataFrame:
    """Sales measures per ``keys`` (already present on ``lines``), shared by the trend reports."""
    return invoice_grain(lines, *keys).groupBy(*keys).agg(
        _gross(),
        _cancellation_abs(),
        _net(),
        _orders_count(),
        _documents_count(),
        _customers_count(),
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales, absolute cancellation value, net value and distinct counts per calendar month.

    An invoice with lines in two months counts as an order in both.
    """
    return monthly_from_grain(document_grain(lines))


def grain_measures(grain: DataFrame, *keys: str) -> DataFrame:
    """The trend measures per ``keys`` from an invoice grain that carries those keys."""
    return grain.groupBy(*keys).agg(
        _gross(),
        _cancellation_abs(),
        _net(),
        _orders_count(),
        _documents_count(),
        _customers_count(),
    )


def monthly_from_grain(grain: DataFrame) -> DataFrame:
    return grain_measures(grain, "transaction_month").orderBy("transaction_month")


def distinct_per_key(rows: DataFrame, key: str | list[str], value: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``value`` per ``key``, by de-duplicating pairs.

    The pairs are de-duplicated with a hash aggregation (combined on every task before
    the shuffle) and then counted per key; unlike a distinct aggregate mixed with other
    aggregates, no line is expanded once per distinct count.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (
        rows.where(F.col(value).isNotNull())
        .select(*keys, value)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias(name))
    )


def with_distinct_counts(totals: DataFrame, sold: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``completed_orders`` and ``known_customers`` of the ``sold`` rows to totals per ``keys``.

    Each count de-duplicates its own narrow pairs, so no task holds the other measures of
    every order. NULL keys match one another.
    """
    for value, name in (("invoice", "completed_orders"), ("customer_id", "known_customers")):
        counts = distinct_per_key(sold, keys, value, name).withColumnsRenamed({k: f"_{k}" for k in keys})
        same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        totals = totals.join(counts, same_key, "left").drop(*[f"_{k}" for k in keys])
    return totals.fillna(0, ["completed_orders", "known_customers"])


def product_grain(lines: DataFrame) -> DataFrame:
    """The measures of every line behind the product report, still one row per line.

    A document rarely names a product twice, so grouping here would move and hold nearly all
    lines without making them fewer. Rows of several deliveries add up like the lines.
    """
    sale, cancel = is_sale(), is_cancellation()
    return lines.select(
        "stock_code",
        "invoice",
        "customer_id",
        "description",
        F.when(sale, 1).otherwise(0).cast("long").alias("p_sale_rows"),
        F.when(sale | cancel, 1).otherwise(0).cast("long").alias("p_kept_rows"),
        F.when(sale, F.col("quantity").cast("long")).alias("p_sale_quantity"),
        F.when(sale, exact_amount(F.col("line_amount"))).alias("p_sale_value"),
        F.when(cancel, abs_quantity()).alias("p_cancel_abs_quantity"),
        F.when(cancel, exact_amount(abs_amount())).alias("p_cancel_abs_value"),
        exact_amount(F.col("line_amount")).alias("p_net_value"),
        F.col("invoice_timestamp").alias("p_last_seen"),
    )


def product_performance(lines: DataFrame) -> DataFrame:
    """Units, value, reach and cancellations per stock code with any sale or cancellation.

    Codes with only adjustment rows are left out, but codes that stay keep their
    adjustments in the net value. The description is the text at the code's latest
    timestamp (ties to the greatest text), or ``(missing description)``.
    """
    return products_from_grain(product_grain(lines))


def products_from_grain(grain: DataFrame) -> DataFrame:
    """The product report from a product grain (see :func:`product_grain`)."""

    def total(col: str) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("long")

    # A code has few descriptions. Each is a key first, as a greatest text would have all lines sorted.
    sums = [c for c in grain.columns if c.startswith("p_") and c != "p_last_seen"]
    described = grain.groupBy("stock_code", "description").agg(
        F.max("p_last_seen").alias("p_last_seen"), *[F.sum(c).alias(c) for c in sums]
    )
    latest = F.max(F.when(F.col("description").isNotNull(), F.struct("p_last_seen", "description")))
    totals = (
        described.groupBy("stock_code")
        .agg(
            F.coalesce(latest["description"], F.lit(MISSING_DESCRIPTION)).alias("description"),
            total("p_sale_quantity").alias("quantity_sold"),
            money_total(F.col("p_sale_value")).alias("gross_sales"),
            total("p_cancel_abs_quantity").alias("cancelled_quantity"),
            money_total(F.col("p_cancel_abs_value")).alias("cancellation_value"),
            money_total(F.col("p_net_value")).alias("net_recorded_value"),
            F.sum("p_kept_rows").alias("p_kept_rows"),
        )
        .where(_has("p_kept_rows"))
    )
    return (
        with_distinct_counts(totals, grain.where(_has("p_sale_rows")), ["stock_code"])
        .select(
            "stock_code",
            "description",
            "quantity_sold",
            "gross_sales",
            "completed_orders",
            "known_customers",
            "cancelled_quantity",
            "cancellation_value",
            "net_recorded_value",
        )
        .orderBy(F.desc("gross_sales"), F.asc("stock_code"))
    )


def country_performance(lines: DataFrame) -> DataFrame:
    """Sales, orders, average order value, cancellations and customers per exact country."""
    return country_from_grain(document_grain(lines))


def country_from_grain(grain: DataFrame) -> DataFrame:
    return (
        grain.groupBy("country")
        .agg(_gross(), _orders_count(), _documents_count(), _cancellation_abs(),
             _customers_count(), _net())
        .select(
            "country",
            "gross_sales",
            "completed_orders",
            average_order_value().alias("average_order_value"),
            "cancellation_documents",
            "cancellation_value",
            "known_customers",
            "net_recorded_value",
        )
        .orderBy(F.desc("gross_sales"), F.asc("country"))
    )


def customer_monthly(orders: DataFrame) -> DataFrame:
    """Known-customer orders per order month, split into new and repeat.

    An order spanning a month end counts only in the month of its first line; a customer can
    be new and repeat in the same month. Orders need no number: a customer's new order is the
    one with the least time and then invoice, and all others are repeats. Each customer is
    thus reduced to one row on every task, however many orders it has.
    """
    first = (
        orders.groupBy("customer_id")
        .agg(F.min(F.struct("order_timestamp", "invoice", "order_month", "order_value")).alias("first"))
        .groupBy("first.order_month")
        .agg(F.count("*").alias("new_orders"), money(F.col("first.order_value")).alias("new_sales"))
    )
    all_orders = orders.groupBy("order_month").agg(
        F.count_distinct("customer_id").alias("active_known_customers"),
        F.count("*").alias("known_customer_orders"),
        money(F.col("order_value")).alias("sales"),
    )
    new_orders = F.coalesce("new_orders", F.lit(0))
    new_sales = F.coalesce("new_sales", F.lit(0)).cast(MONEY)
    return (
        all_orders.join(first, "order_month", "left")
        .select(
            "order_month",
            "active_known_customers",
            "known_customer_orders",
            new_orders.alias("new_customer_orders"),
            (F.col("known_customer_orders") - new_orders).alias("repeat_customer_orders"),
            new_sales.alias("new_customer_sales"),
            (F.col("sales") - new_sales).cast(MONEY).alias("repeat_customer_sales"),
        )
        .orderBy("order_month")
    )


def data_quality_summary(lines: DataFrame) -> DataFrame:
    """One-row quality profile; ``cancellation_value`` here is the signed sum."""
    return lines.agg(
        F.count(F.lit(1)).cast("long").alias("curated_rows"),
        count_when(is_sale()).alias("sale_rows"),
        count_when(is_cancellation()).alias("cancellation_rows"),
        count_when(is_adjustment()).alias("adjustment_rows"),
        count_when(F.col("description").isNull()).alias("missing_description_rows"),
        count_when(F.col("customer_id").isNull()).alias("missing_customer_id_rows"),
        count_when(F.col("quantity") <= 0).alias("non_positive_quantity_rows"),
        count_when(F.col("unit_price") <= 0).alias("non_positive_price_rows"),
        money_when(is_sale()).alias("sale_value"),
        money_when(is_cancellation()).alias("cancellation_value"),
        money_when(is_adjustment()).alias("adjustment_value"),
        money(F.col("line_amount")).alias("net_recorded_value"),
        F.min("invoice_timestamp").alias("earliest_timestamp"),
        F.max("invoice_timestamp").alias("latest_timestamp"),
    )


def quality_from_grain(grain: DataFrame) -> DataFrame:
    """The one-row quality profile from the document grain (same values as from lines)."""

    def total(col: str) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("long")

    return grain.agg(
        total("g_rows").alias("curated_rows"),
        total("g_sale_rows").alias("sale_rows"),
        total("g_cancel_rows").alias("cancellation_rows"),
        total("g_adjust_rows").alias("adjustment_rows"),
        total("g_missing_description").alias("missing_description_rows"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("g_rows"))), F.lit(0))
        .cast("long")
        .alias("missing_customer_id_rows"),
        total("g_non_positive_quantity").alias("non_positive_quantity_rows"),
        total("g_non_positive_price").alias("non_positive_price_rows"),
        money_total(F.col("g_sale_value")).alias("sale_value"),
        money_total(F.col("g_cancel_value")).alias("cancellation_value"),
        money_total(F.col("g_adjust_value")).alias("adjustment_value"),
        money_total(F.col("g_net_value")).alias("net_recorded_value"),
        F.min("g_first_ts").alias("earliest_timestamp"),
        F.max("g_last_ts").alias("latest_timestamp"),
    )
