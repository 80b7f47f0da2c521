"""The six reports as one named set, built from one line model and one order model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.contract import REPORT_NAMES
from invoice_marts.operators import reports
from invoice_marts.operators.orders import order_rollup, order_rollup_from_grain
from invoice_marts.session import saved


class ReportModels:
    """The models every report reads: a document grain, a product grain and the order model.

    Given ``lines``, both grains are computed from them; the document grain, which feeds five
    reports, is written once as Parquet. Given ``documents`` and ``products``, as kept for
    earlier deliveries, no line is read at all.
    """

    def __init__(
        self, lines: DataFrame | None = None, *, documents: DataFrame | None = None, products: DataFrame | None = None
    ):
        self._lines = lines
        self._documents = documents
        self.products = reports.product_grain(lines) if products is None else products

    @property
    def grain(self) -> DataFrame:
        if self._documents is None:
            self._documents = saved(reports.document_grain(self._lines))
        return self._documents

    @property
    def orders(self) -> DataFrame:
        """Known customers' orders, not numbered."""
        return order_rollup_from_grain(self.grain)


_BUILDERS: dict[str, Callable[[ReportModels], DataFrame]] = {
    "kpi_summary": lambda m: reports.kpi_from_grain(m.grain),
    "monthly_sales": lambda m: reports.monthly_from_grain(m.grain),
    "product_performance": lambda m: reports.products_from_grain(m.products),
    "country_performance": lambda m: reports.country_from_grain(m.grain),
    "customer_monthly": lambda m: reports.customer_monthly(m.orders),
    "data_quality_summary": lambda m: reports.quality_from_grain(m.grain),
}


# A single report built straight from the lines, without materialising shared models.
_STANDALONE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpi_summary": reports.kpi_summary,
    "monthly_sales": reports.monthly_sales,
    "product_performance": reports.product_performance,
    "country_performance": reports.country_performance,
    "customer_monthly": lambda lines: reports.customer_monthly(order_rollup(lines)),
    "data_quality_summary": reports.data_quality_summary,
}


def report_by_name(lines: DataFrame | ReportModels, name: str) -> DataFrame:
    """Build one report by name; an unknown name raises ``KeyError`` listing valid names."""
    if name not in _BUILDERS:
        raise KeyError(f"unknown report {name!r}; valid reports: {', '.join(REPORT_NAMES)}")
    if isinstance(lines, ReportModels):
        return _BUILDERS[name](lines)
    return _STANDALONE[name](lines)


def build_reports(lines: DataFrame | ReportModels) -> dict[str, DataFrame]:
    """All six reports, in publication order, over one set of models."""
    models = lines if isinstance(lines, ReportModels) else ReportModels(lines)
    return {name: _BUILDERS[name](models) for name in REPORT_NAMES}


def report_row_counts(lines: DataFrame | ReportModels) -> DataFrame:
    """Six rows ``(report_position, report_name, row_count)`` in publication order.

    The counts of the six reports are evaluated as one query: a union of six global
    counts, each over its own pruned plan.
    """
    built = build_reports(lines)
    counts = None
    for position, name in enumerate(REPORT_NAMES, start=1):
        one = built[name].groupBy().agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(position).cast("int").alias("report_position"),
            F.lit(name).alias("report_name"),
            "row_count",
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
