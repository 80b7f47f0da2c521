"""Datasets behind the dashboard visuals, taken unchanged from the reports.

They add no business rule: each selects, orders, ranks or reshapes a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.operators.ranking import rank_all, top_n

OVERVIEW_CARDS = (
    "gross_sales",
    "completed_orders",
    "average_order_value",
    "known_customers",
    "cancellation_document_rate_pct",
)

# The six count cards of the data-quality page, in display order.
QUALITY_CARDS = (
    "curated_rows",
    "sale_rows",
    "cancellation_rows",
    "adjustment_rows",
    "missing_customer_id_rows",
    "missing_description_rows",
)


def overview_cards(kpi: DataFrame) -> DataFrame:
    """The five headline cards from the KPI summary row."""
    return kpi.select(*OVERVIEW_CARDS)


def monthly_gross_sales(monthly: DataFrame) -> DataFrame:
    """The gross sales trend, one point per month present in the monthly report."""
    return monthly.select("transaction_month", "gross_sales").orderBy("transaction_month")


def sales_by_country(countries: DataFrame) -> DataFrame:
    """Every market ranked by gross sales, ties broken by country text."""
    return rank_all(
        countries.select("country", "gross_sales"),
        "sales_rank",
        leading="gross_sales",
        descending=True,
        tie_breakers=[F.asc("country")],
    )


def top_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stock codes with the highest gross sales."""
    return top_n(
        products.select("stock_code", "description", "gross_sales"),
        n,
        "product_rank",
        [F.desc("gross_sales"), F.asc("stock_code")],
    )


def new_vs_repeat_sales(customer_monthly: DataFrame) -> DataFrame:
    """Two series per order month: sales of new and of repeat customers' orders."""
    return customer_monthly.select(
        "order_month",
        F.explode(
            F.array(
                F.struct(F.lit("new").alias("customer_type"),
                         F.col("new_customer_sales").alias("sales")),
                F.struct(F.lit("repeat").alias("customer_type"),
                         F.col("repeat_customer_sales").alias("sales")),
            )
        ).alias("s"),
    ).select("order_month", "s.customer_type", "s.sales")


def quality_cards(quality: DataFrame) -> DataFrame:
    """The six count cards of the data-quality summary as ``(metric, value)`` rows."""
    return quality.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value"))
                    for m in QUALITY_CARDS
                ]
            )
        ).alias("c")
    ).select("c.metric", "c.value")
