"""Line model: every curated line with its calendar date, month and class."""

from __future__ import annotations

from pyspark.sql import DataFrame

from invoice_marts.contract import CONTRACT_COLUMNS
from invoice_marts.functions import month_start, row_class, wall_clock_date


def classified_transactions(lines: DataFrame) -> DataFrame:
    """Add ``transaction_date``, ``transaction_month`` and ``row_class``; drop nothing.

    The upstream ``is_cancelled`` flag is trusted as delivered: neither the ``C`` invoice
    prefix nor ``line_amount`` is rechecked here (see the diagnostics for both).
    """
    return lines.select(
        *CONTRACT_COLUMNS,
        wall_clock_date().alias("transaction_date"),
        month_start().alias("transaction_month"),
        row_class().alias("row_class"),
    )
