"""Partial results of every delivery received so far, from which all reports follow.

Each delivery is brought once to the grains behind the reports asked for (documents, and products
for the product report) and written as ordinary Parquet to a folder of its own::

    <root>/delivery=<id>/attempt=<id>/documents
    <root>/delivery=<id>/attempt=<id>/products

Nothing is ever rewritten or merged. Grain rows of several deliveries add up like the lines
themselves, also for documents and customers that more than one of them holds, so reports
simply read the folders of all deliveries. Only the months and customers that a delivery
touches get new rows.

A delivery counts from the moment its last folder is complete. One that stopped midway is
ignored and can be added again; one that is added twice, even at the same time, counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from invoice_marts.contract import CURATED_SCHEMA
from invoice_marts.operators import reports
from invoice_marts.operators.orders import number_orders, order_rollup_from_grain
from invoice_marts.plans.catalog import ReportModels

_GRAINS = {"documents": reports.document_grain, "products": reports.product_grain}
#: All grains, as the whole report set needs them.
GRAINS = tuple(_GRAINS)
#: The columns of ``documents`` that a single report needs.
MONTHLY_COLUMNS = (
    "transaction_month", "invoice", "customer_id",
    "g_sale_rows", "g_cancel_rows", "g_sale_value", "g_cancel_abs_value", "g_net_value",
)
ORDER_COLUMNS = ("customer_id", "invoice", "g_sale_rows", "g_first_sale_ts", "g_sale_value")


class ReceivedDeliveries:
    """The deliveries kept under one folder; an empty or missing folder holds none.

    Only the ``grains`` named are kept, in this order: a delivery is complete when its last one
    is. Monthly sales, the quality profile and the orders need nothing but ``documents``, and of
    these only some ``columns``. Measures that are left out are not computed either.
    """

    def __init__(
        self, spark: SparkSession, root: str, grains: Sequence[str] = GRAINS, columns: Sequence[str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.grains = tuple(grains)
        self.columns = columns

    def add(self, lines: DataFrame, delivery: str) -> bool:
        """Add the curated ``lines`` of one delivery; False if it is already there."""
        name = f"delivery={quote(delivery, safe='')}"
        if name in self._complete():
            return False
        attempt = f"{self.root}/{name}/attempt={uuid.uuid4().hex}"
        for grain in self.grains:
            self._of(grain, lines).write.parquet(f"{attempt}/{grain}")
        return True

    def grain(self, name: str) -> DataFrame:
        """The rows of one grain over all complete deliveries."""
        schema = self._of(name, self.spark.createDataFrame([], CURATED_SCHEMA)).schema
        folders = [f"{attempt}/{name}" for attempt in self._complete().values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def models(self) -> ReportModels:
        """The models of the six reports over everything received so far."""
        return ReportModels(documents=self.grain("documents"), products=self.grain("products"))

    def monthly_sales(self) -> DataFrame:
        return reports.monthly_from_grain(self.grain("documents"))

    def data_quality_summary(self) -> DataFrame:
        return reports.quality_from_grain(self.grain("documents"))

    def customer_orders(self) -> DataFrame:
        return number_orders(order_rollup_from_grain(self.grain("documents")))

    def _of(self, name: str, lines: DataFrame) -> DataFrame:
        rows = _GRAINS[name](lines)
        return rows.select(*self.columns) if self.columns and name == "documents" else rows

    def _complete(self) -> dict[str, str]:
        """The first complete attempt of each delivery, listed through Spark's file system."""
        context = self.spark.sparkContext
        pattern = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/delivery=*/attempt=*/{self.grains[-1]}/_SUCCESS")
        found = pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern)
        attempts = [status.getPath().getParent().getParent() for status in found or []]
        first: dict[str, str] = {}
        for attempt in sorted(attempts, key=lambda path: path.toString()):
            first.setdefault(attempt.getParent().getName(), attempt.toString())
        return first
