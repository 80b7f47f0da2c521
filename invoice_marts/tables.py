"""Reading the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
directory of files): the curated deliveries ``invoice_lines`` and ``late_invoice_lines``,
the landing inventory ``landing_files``, the publication log ``publish_runs`` and the
``curated_contract`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invoice_marts.sources.curated import curated_scan

LINES = "invoice_lines"
LATE_LINES = "late_invoice_lines"
LANDING_FILES = "landing_files"
PUBLISH_RUNS = "publish_runs"
RECEIPTS = "late_document_receipts"
CONTRACT = "curated_contract"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A metadata table of the data folder, read as stored."""
    return spark.read.parquet(table_path(data_dir, table))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded curated delivery, validated strictly against the contract."""
    return curated_scan(spark, table_path(data_dir, LINES))


def all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries read as one validated source: every row of each, repeats kept."""
    return curated_scan(spark, [table_path(data_dir, LINES), table_path(data_dir, LATE_LINES)])


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later delivery alone, validated strictly."""
    return curated_scan(spark, table_path(data_dir, LATE_LINES))
