"""Exposing the models to SQL users as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from invoice_marts.contract import CURATED_TABLE_NAME
from invoice_marts.operators.classify import classified_transactions
from invoice_marts.operators.orders import customer_orders

CLASSIFIED_VIEW = "analytics_transactions"
ORDERS_VIEW = "customer_orders"


def register_views(lines: DataFrame) -> dict[str, DataFrame]:
    """Register the curated lines, the classified lines and the order model as temp views.

    Callers can then query them with ``spark.sql``; the views are lazy, so each query is
    planned by Catalyst together with the model it reads.
    """
    views = {
        CURATED_TABLE_NAME: lines,
        CLASSIFIED_VIEW: classified_transactions(lines),
        ORDERS_VIEW: customer_orders(lines),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
