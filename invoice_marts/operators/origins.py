"""Tracing cancelled lines back to the sale they most likely undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.functions import is_cancellation, is_sale, month_start


def cancellation_origins(lines: DataFrame) -> DataFrame:
    """Every cancelled line with the customer's latest earlier sale of the same product.

    The origin is the sale with the same ``customer_id`` and ``stock_code`` and the latest
    timestamp up to the cancellation's; ties go to the greatest invoice. Cancellations
    without such a sale, and those of unknown customers, keep NULLs.

    Sales and cancellations are merged into one ordered pass per customer, product and
    month, in which each cancellation takes the last sale before it. The latest sale of the
    months before is put in front of each month, so a busy customer's lines are spread over
    as many tasks as there are months, and no task needs more than one month of them.
    """
    key = ["customer_id", "stock_code"]
    sale = F.struct(F.col("invoice_timestamp").alias("sale_timestamp"), F.col("invoice").alias("sale_invoice"))
    nothing = F.lit(None)
    cancelled = lines.where(is_cancellation()).select(
        *key, month_start().alias("month"), F.col("invoice_timestamp").alias("at"),
        nothing.cast("struct<sale_timestamp:timestamp_ntz,sale_invoice:string>").alias("sale"),
        F.struct("invoice", "line_amount").alias("cancellation"),
    )
    # Sales at one time share an origin: the greatest invoice. Repeated lines merge here too.
    sold = (
        lines.where(is_sale() & F.col("customer_id").isNotNull())
        .groupBy(*key, month_start().alias("month"), F.col("invoice_timestamp").alias("at"))
        .agg(F.max(sale).alias("sale"))
        .withColumn("cancellation", nothing.cast(cancelled.schema["cancellation"].dataType))
    )
    rows = sold.unionByName(cancelled)
    months = rows.groupBy(*key, "month").agg(
        F.max("sale").alias("latest"), F.count("cancellation").alias("cancellations")
    )
    before = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        months.withColumn("sale", F.max("latest").over(before))
        .where((F.col("cancellations") > 0) & F.col("sale").isNotNull())
        .select(*key, "month", F.col("sale.sale_timestamp").alias("at"), "sale",
                nothing.cast(cancelled.schema["cancellation"].dataType).alias("cancellation"))
    )
    # A sale at the time of a cancellation counts, so cancellations come last among equals.
    in_order = (
        Window.partitionBy(*key, "month")
        .orderBy("at", F.col("cancellation").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(carried)
        .withColumn("origin", F.last("sale", ignorenulls=True).over(in_order))
        .where(F.col("cancellation").isNotNull())
        .select("cancellation.invoice", *reversed(key), F.col("at").alias("invoice_timestamp"),
                "cancellation.line_amount", "origin.sale_invoice", "origin.sale_timestamp")
    )
