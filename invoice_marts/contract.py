"""The curated invoice-line contract and the errors raised when a source breaks it.

Every curated Parquet file must carry exactly these ten columns, in this order, with these
Arrow types and nullability. Nothing is coerced: a file that differs is rejected.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten contract columns: (name, Arrow type as a footer spells it, nullable).
CONTRACT_FIELDS: tuple[tuple[str, str, bool], ...] = (
    ("invoice", "string", False),
    ("stock_code", "string", False),
    ("description", "string", True),
    ("quantity", "int32", False),
    ("invoice_timestamp", "timestamp[us]", False),
    ("unit_price", "decimal128(18, 3)", False),
    ("customer_id", "string", True),
    ("country", "string", False),
    ("is_cancelled", "bool", False),
    ("line_amount", "decimal128(18, 3)", False),
)

CONTRACT_COLUMNS: tuple[str, ...] = tuple(name for name, _, _ in CONTRACT_FIELDS)

MONEY = T.DecimalType(38, 3)
PRICE = T.DecimalType(18, 3)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType(), False),
        T.StructField("stock_code", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("invoice_timestamp", T.TimestampNTZType(), False),
        T.StructField("unit_price", PRICE, False),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("country", T.StringType(), False),
        T.StructField("is_cancelled", T.BooleanType(), False),
        T.StructField("line_amount", PRICE, False),
    ]
)

# Name of the table a curated source is exposed as.
CURATED_TABLE_NAME = "curated_transactions"

# The six published reports, in their fixed publication order.
REPORT_NAMES: tuple[str, ...] = (
    "kpi_summary",
    "monthly_sales",
    "product_performance",
    "country_performance",
    "customer_monthly",
    "data_quality_summary",
)

# The columns that readers of each published report can rely on.
REPORT_SCHEMAS: dict[str, str] = {
    "kpi_summary": """
        curated_rows bigint, sale_rows bigint, cancellation_rows bigint, adjustment_rows bigint,
        gross_sales decimal(38,3), net_recorded_value decimal(38,3), completed_orders bigint,
        average_order_value double, cancellation_documents bigint,
        cancellation_document_rate_pct double, known_customers bigint,
        first_transaction_date date, last_transaction_date date""",
    "monthly_sales": """
        transaction_month date, gross_sales decimal(38,3), cancellation_value decimal(38,3),
        net_recorded_value decimal(38,3), completed_orders bigint, cancellation_documents bigint,
        known_customers bigint""",
    "product_performance": """
        stock_code string, description string, quantity_sold bigint, gross_sales decimal(38,3),
        completed_orders bigint, known_customers bigint, cancelled_quantity bigint,
        cancellation_value decimal(38,3), net_recorded_value decimal(38,3)""",
    "country_performance": """
        country string, gross_sales decimal(38,3), completed_orders bigint,
        average_order_value double, cancellation_documents bigint,
        cancellation_value decimal(38,3), known_customers bigint,
        net_recorded_value decimal(38,3)""",
    "customer_monthly": """
        order_month date, active_known_customers bigint, known_customer_orders bigint,
        new_customer_orders bigint, repeat_customer_orders bigint,
        new_customer_sales decimal(38,3), repeat_customer_sales decimal(38,3)""",
    "data_quality_summary": """
        curated_rows bigint, sale_rows bigint, cancellation_rows bigint, adjustment_rows bigint,
        missing_description_rows bigint, missing_customer_id_rows bigint,
        non_positive_quantity_rows bigint, non_positive_price_rows bigint,
        sale_value decimal(38,3), cancellation_value decimal(38,3),
        adjustment_value decimal(38,3), net_recorded_value decimal(38,3),
        earliest_timestamp timestamp_ntz, latest_timestamp timestamp_ntz""",
}

# Description shown for a product none of whose lines carries a description.
MISSING_DESCRIPTION = "(missing description)"

# Schema of a footer as read from a Parquet file or listed in a landing inventory.
FOOTER_FIELD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("arrow_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)
FOOTER_FIELDS = T.ArrayType(FOOTER_FIELD)


class DataSourceError(ValueError):
    """The source does not exist, is not Parquet, or holds no Parquet file."""


class SchemaMismatchError(ValueError):
    """A Parquet file's schema differs from the curated contract."""


class ReconciliationError(ValueError):
    """One or more cross-report reconciliation rules failed; nothing may be published."""


def contract_schema_text() -> str:
    """The contract as one line per field, for error messages."""
    return "\n".join(
        f"{name}: {arrow_type}{'' if nullable else ' not null'}"
        for name, arrow_type, nullable in CONTRACT_FIELDS
    )
