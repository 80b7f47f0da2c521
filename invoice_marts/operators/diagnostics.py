"""Data-quality diagnostics: what the reports trust, split, drop or count twice.

Each diagnostic only reports; none changes what the published reports count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoice_marts.contract import CONTRACT_COLUMNS, MONEY
from invoice_marts.functions import (
    count_when,
    is_adjustment,
    is_cancellation,
    is_sale,
    money,
    money_total,
    money_when,
    month_start,
    row_class,
    exact_amount,
)
from invoice_marts.session import saved


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines identical in all ten columns (NULL equal to NULL) that occur more than once.

    Few lines repeat, so they are found by their hashes first, of which a task holds many more
    than lines. Lines whose hash occurs again are then grouped by all columns, which treats
    NULLs as equal and compares text exactly.
    """
    hashed = lines.withColumn("_hash", F.xxhash64(*CONTRACT_COLUMNS))
    again = saved(hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash"))
    return (
        hashed.join(again, "_hash", "left_semi")
        .groupBy(*CONTRACT_COLUMNS)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def line_amount_mismatches(lines: DataFrame) -> DataFrame:
    """Rows whose delivered ``line_amount`` differs from ``quantity * unit_price``."""
    expected = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    return (
        lines.withColumn("expected_amount", expected)
        .where(F.col("line_amount") != F.col("expected_amount"))
        .select(
            "invoice",
            "stock_code",
            "quantity",
            "unit_price",
            "line_amount",
            "expected_amount",
            (F.col("line_amount") - F.col("expected_amount")).cast(MONEY).alias("difference"),
        )
    )


def cancellation_flag_mismatches(lines: DataFrame) -> DataFrame:
    """Rows whose cancellation flag disagrees with a ``C`` invoice prefix, per document."""
    prefixed = F.col("invoice").startswith("C")
    return (
        lines.where(F.col("is_cancelled") != prefixed)
        .withColumn("_class", row_class())
        .groupBy("invoice", "is_cancelled")
        .agg(
            F.count(F.lit(1)).cast("long").alias("line_count"),
            money(F.col("line_amount")).alias("net_value"),
            F.min("_class").alias("_low"),
            F.max("_class").alias("_high"),
        )
        .select(
            "invoice",
            "is_cancelled",
            "line_count",
            "net_value",
            F.when(F.col("_low") == F.col("_high"), F.col("_low"))
            .otherwise(F.lit("mixed"))
            .alias("row_class"),
        )
    )


def multi_customer_invoices(lines: DataFrame) -> DataFrame:
    """Documents naming more than one customer or more than one market.

    Counted over a ``(invoice, customer, country)`` grain, normally one row per document.
    """
    return (
        lines.groupBy("invoice", "customer_id", "country")
        .agg(F.count(F.lit(1)).alias("g_rows"))
        .groupBy("invoice")
        .agg(
            F.count_distinct("customer_id").cast("long").alias("customer_count"),
            F.count_distinct("country").cast("long").alias("country_count"),
            F.max(F.col("customer_id").isNull()).alias("has_anonymous_lines"),
            F.sum("g_rows").cast("long").alias("line_count"),
        )
        .where((F.col("customer_count") > 1) | (F.col("country_count") > 1))
    )


def month_spanning_invoices(lines: DataFrame) -> DataFrame:
    """Completed orders whose sale lines fall in more than one calendar month.

    Sale lines are first reduced to one row per ``(invoice, month)``, so the months of an
    invoice are counted as rows, without a distinct aggregate.
    """
    per_month = (
        lines.where(is_sale())
        .withColumn("_month", month_start())
        .groupBy("invoice", "_month")
        .agg(F.sum(exact_amount(F.col("line_amount"))).alias("_value"))
    )
    return (
        per_month.groupBy("invoice")
        .agg(
            F.min("_month").alias("first_month"),
            F.max("_month").alias("last_month"),
            F.count(F.lit(1)).cast("long").alias("month_count"),
            money_total(F.col("_value")).alias("gross_sales"),
        )
        .where(F.col("month_count") >= 2)
    )


def normalized_country(col: str = "country"):
    """Country text without surrounding white space (Unicode-aware) and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def country_label_variants(lines: DataFrame) -> DataFrame:
    """Exact country texts that share a normalised form with another exact text.

    Lines are first reduced to one row per exact text; the grouping by normalised form then
    runs over that small table.
    """
    per_text = lines.groupBy("country").agg(F.count(F.lit(1)).cast("long").alias("line_count"))
    variants = Window.partitionBy("normalized_country")
    return (
        per_text.withColumn("normalized_country", normalized_country())
        .withColumn("variant_count", F.count(F.lit(1)).over(variants).cast("long"))
        .where(F.col("variant_count") > 1)
        .select("normalized_country", "country", "line_count", "variant_count")
    )


def adjustment_reason():
    return (
        F.when(F.col("unit_price") < 0, F.lit("negative_price"))
        .when(F.col("unit_price") == 0, F.lit("zero_price"))
        .otherwise(F.lit("non_positive_quantity"))
    )


def adjustment_breakdown(lines: DataFrame) -> DataFrame:
    """Other-adjustment rows per month and reason."""
    return (
        lines.where(is_adjustment())
        .withColumn("transaction_month", month_start())
        .withColumn("reason", adjustment_reason())
        .groupBy("transaction_month", "reason")
        .agg(
            F.count(F.lit(1)).cast("long").alias("line_count"),
            F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0))
            .cast("long")
            .alias("quantity_total"),
            money(F.col("line_amount")).alias("value"),
            count_when(F.col("description").isNull()).alias("missing_description_rows"),
        )
    )


def dropped_adjustment_codes(lines: DataFrame) -> DataFrame:
    """Stock codes all of whose rows are adjustments, which the product report leaves out."""
    return (
        lines.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).cast("long").alias("line_count"),
            money(F.col("line_amount")).alias("net_recorded_value"),
            count_when(~is_adjustment()).alias("_kept"),
        )
        .where(F.col("_kept") == 0)
        .drop("_kept")
    )


def missing_description_products(lines: DataFrame) -> DataFrame:
    """Reported stock codes whose description is NULL on every row."""
    return (
        lines.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).cast("long").alias("line_count"),
            money_when(is_sale()).alias("gross_sales"),
            count_when(is_sale() | is_cancellation()).alias("_reported"),
            F.count("description").alias("_described"),
        )
        .where((F.col("_reported") > 0) & (F.col("_described") == 0))
        .select("stock_code", "line_count", "gross_sales")
    )


def product_description_history(lines: DataFrame) -> DataFrame:
    """Every exact description per stock code with first and last use.

    ``is_latest`` marks the text the product report shows: the latest timestamp wins and the
    greatest text breaks a tie. It is decided over the small per-text table.
    """
    texts = (
        lines.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.min("invoice_timestamp").alias("first_seen"),
            F.max("invoice_timestamp").alias("last_seen"),
            F.count(F.lit(1)).cast("long").alias("line_count"),
        )
    )
    per_code = Window.partitionBy("stock_code")
    latest = F.max(F.struct("last_seen", "description")).over(per_code)
    return texts.withColumn(
        "is_latest", F.col("description") == latest["description"]
    ).select("stock_code", "description", "first_seen", "last_seen", "line_count", "is_latest")
