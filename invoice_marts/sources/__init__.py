"""Curated sources: listing, footer validation against the contract, and strict reads."""

from invoice_marts.sources.curated import (
    contract_null_violations,
    curated_scan,
    inspect_curated_source,
    validate_footers,
)
from invoice_marts.sources.footers import footer_differences, read_footers
from invoice_marts.sources.listing import file_listing, parquet_file_listing, parquet_files

__all__ = [
    "file_listing",
    "footer_differences",
    "parquet_files",
    "read_footers",
    "validate_footers",
]
