"""Audited retail reports from curated invoice-line Parquet data, built on Spark.

The package reads curated invoice lines under a strict ten-column contract, classifies each
line as a sale, cancellation or adjustment, numbers each known customer's orders, computes
six report tables, reconciles them against one another, and publishes them together only
when every rule holds.
"""

__version__ = "0.1.0"
