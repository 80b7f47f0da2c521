"""Reports over a landing inventory: the listed objects and their recorded footers.

A landing inventory has one row per object found under the curated landing prefixes,
with the footer row count and field list recorded at listing time (NULL when no footer
could be read). These reports check a landing area from metadata alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.contract import CURATED_TABLE_NAME
from invoice_marts.sources.footers import (
    contract_fields_from_table,
    footer_differences,
    matches_contract,
)
from invoice_marts.sources.listing import is_curated_input


def schema_contract_report(landing_files: DataFrame, contract: DataFrame) -> DataFrame:
    """Every difference between a listed Parquet file's footer and the contract."""
    fields = contract_fields_from_table(contract)
    inputs = landing_files.where(is_curated_input("file_path")).select(
        "file_path", "footer_fields"
    )
    return footer_differences(inputs, fields)


def dataset_summary(landing_files: DataFrame, contract: DataFrame) -> DataFrame:
    """One row: input files, valid files, invalid files and footer rows of valid files."""
    fields = contract_fields_from_table(contract)
    valid = matches_contract(fields)
    names = F.array(*[F.lit(name) for _, name, _, _ in fields]).cast("array<string>")
    return (
        landing_files.where(is_curated_input("file_path"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("file_count"),
            F.count_if(valid).cast("long").alias("valid_file_count"),
            F.coalesce(F.sum(F.when(valid, F.col("footer_rows"))), F.lit(0))
            .cast("long")
            .alias("row_count"),
        )
        .select(
            F.lit(CURATED_TABLE_NAME).alias("table_name"),
            "file_count",
            "valid_file_count",
            (F.col("file_count") - F.col("valid_file_count")).alias("invalid_file_count"),
            "row_count",
            names.alias("column_names"),
        )
    )
