"""What a later delivery changes: repeated lines, monthly deltas and relabelled orders.

Both deliveries are tagged and processed in one pass where the question allows it, so the
loaded lines are scanned once instead of once for "before" and once for "after".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.contract import CONTRACT_COLUMNS, MONEY
from invoice_marts.functions import distinct_when, money_total, month_start, wall_clock_date
from invoice_marts.operators.orders import number_orders, order_rollup
from invoice_marts.operators.reports import invoice_grain

_SOURCE = "_delivery"
LOADED, LATE = 0, 1
# At most this many invoices of a later delivery are broadcast to the tasks.
MAX_BROADCAST_INVOICES = 100_000


def tagged_union(loaded: DataFrame, late: DataFrame) -> DataFrame:
    """Both deliveries as one frame with a ``_delivery`` tag (0 loaded, 1 late)."""
    return loaded.select(*CONTRACT_COLUMNS, F.lit(LOADED).alias(_SOURCE)).unionByName(
        late.select(*CONTRACT_COLUMNS, F.lit(LATE).alias(_SOURCE))
    )


def late_batch_overlap(loaded: DataFrame, late: DataFrame) -> DataFrame:
    """Distinct lines present in both deliveries, with their occurrence counts in each.

    A line can only repeat a late line if it carries the same invoice, so the loaded lines
    are first narrowed to the invoices of the later delivery with a semi join. The late
    invoices are broadcast when they are few and otherwise hashed in parts, so the loaded
    lines are never sorted. One aggregation over the tagged candidates then groups
    identical lines (NULL equal to NULL) and counts them per delivery, so no join on ten
    nullable columns is needed.
    """
    late_invoices = late.select("invoice").distinct()
    few = late_invoices.limit(MAX_BROADCAST_INVOICES + 1).count() <= MAX_BROADCAST_INVOICES
    late_invoices = late_invoices.hint("broadcast" if few else "shuffle_hash")
    candidates = loaded.join(late_invoices, on="invoice", how="left_semi")
    from_late = F.col(_SOURCE) == LATE
    return (
        tagged_union(candidates, late)
        .groupBy(*CONTRACT_COLUMNS)
        .agg(
            F.count_if(from_late).cast("long").alias("late_occurrences"),
            F.count_if(~from_late).cast("long").alias("loaded_occurrences"),
        )
        .where((F.col("late_occurrences") > 0) & (F.col("loaded_occurrences") > 0))
    )


def monthly_sales_late_delta(loaded: DataFrame, late: DataFrame) -> DataFrame:
    """Per month, how gross, net and completed orders change once the late delivery lands.

    "Before" and "after" come from the same pass over an invoice grain tagged by delivery:
    the before-measures are filtered to the loaded delivery. Distinct orders after the
    merge count an invoice once even when both deliveries carry it.
    """
    grain = invoice_grain(
        tagged_union(loaded, late).withColumn("transaction_month", month_start()),
        "transaction_month",
        _SOURCE,
    )
    before = F.col(_SOURCE) == LOADED
    sold = F.col("g_sale_rows") > 0
    per_month = grain.groupBy("transaction_month").agg(
        money_total(F.col("g_sale_value")).alias("gross_after"),
        money_total(F.when(before, F.col("g_sale_value"))).alias("gross_before"),
        money_total(F.col("g_net_value")).alias("net_after"),
        money_total(F.when(before, F.col("g_net_value"))).alias("net_before"),
        distinct_when(sold, "invoice").alias("orders_after"),
        distinct_when(sold & before, "invoice").alias("orders_before"),
        F.sum(F.when(before, F.col("g_rows")).otherwise(F.lit(0))).alias("_loaded_rows"),
    )
    return per_month.select(
        "transaction_month",
        (F.col("gross_after") - F.col("gross_before")).cast(MONEY).alias("gross_sales_delta"),
        (F.col("net_after") - F.col("net_before")).cast(MONEY).alias("net_recorded_value_delta"),
        (F.col("orders_after") - F.col("orders_before")).cast("long").alias(
            "completed_orders_delta"
        ),
        (F.col("_loaded_rows") == 0).alias("is_new_month"),
    )


def merge_order_rollups(*rollups: DataFrame) -> DataFrame:
    """Combine unnumbered order rollups of several deliveries into one per order."""
    union = rollups[0]
    for other in rollups[1:]:
        union = union.unionByName(other)
    return (
        union.groupBy("customer_id", "invoice")
        .agg(
            F.min("order_timestamp").alias("order_timestamp"),
            F.sum("order_value").cast(MONEY).alias("order_value"),
        )
        .withColumn("order_month", month_start("order_timestamp"))
    )


def relabelled_orders_after_late_batch(loaded: DataFrame, late: DataFrame) -> DataFrame:
    """Orders present before and after the late delivery whose sequence number changes.

    Only customers with an order in the late delivery can be renumbered, so both numberings
    are restricted to those customers; the rest of the order history is not renumbered.
    """
    before_orders = order_rollup(loaded)
    late_orders = order_rollup(late)
    touched = late_orders.select("customer_id").distinct()
    before_touched = before_orders.join(touched, on="customer_id", how="left_semi")
    after_touched = merge_order_rollups(before_touched, late_orders)

    before = number_orders(before_touched).select(
        "customer_id",
        "invoice",
        F.col("customer_order_number").alias("number_before"),
        F.col("customer_order_type").alias("type_before"),
    )
    after = number_orders(after_touched).select(
        "customer_id",
        "invoice",
        F.col("customer_order_number").alias("number_after"),
        F.col("customer_order_type").alias("type_after"),
    )
    return (
        before.join(after, on=["customer_id", "invoice"], how="inner")
        .where(F.col("number_before") != F.col("number_after"))
        .select(
            "customer_id", "invoice", "number_before", "number_after", "type_before", "type_after"
        )
    )


def late_delivery_lateness(late: DataFrame, receipts: DataFrame) -> DataFrame:
    """How many documents of a delivery arrived, and how many days after their first line.

    One row per month of line timestamps. A document counts once in every month it has
    lines in, and its earliest receipt counts. Receipts of unknown documents are ignored.
    """
    documents = late.groupBy(month_start().alias("transaction_month"), "invoice").agg(
        F.min("invoice_timestamp").alias("first_line")
    )
    received = receipts.groupBy("invoice").agg(F.min("received_at").alias("received_at"))
    days = F.datediff(wall_clock_date("received_at"), wall_clock_date("first_line")).cast("long")
    return (
        documents.join(received, "invoice", "left")
        .withColumn("days", days)
        .groupBy("transaction_month")
        .agg(
            F.count("*").alias("documents"),
            F.count("received_at").alias("received_documents"),
            F.min("days").alias("least_days_late"),
            F.avg("days").alias("average_days_late"),
            F.max("days").alias("greatest_days_late"),
        )
    )
