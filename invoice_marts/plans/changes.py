"""Release review: what one publication changes in the reports of another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoice_marts.contract import REPORT_NAMES

#: The column that names a report's rows; the other reports have a single row.
ROW_KEYS = {
    "monthly_sales": "transaction_month",
    "product_performance": "stock_code",
    "country_performance": "country",
    "customer_monthly": "order_month",
}


def report_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every report row that was added, removed or changed between two sets of reports.

    Rows match by report and key and are compared column by column: NULL equals NULL and
    texts compare exactly. Equal rows are left out. ``changed_columns`` lists the columns
    that differ, in the report's order, and is empty for added and removed rows.
    """
    return reduce(DataFrame.unionAll, [_changes(name, before[name], after[name]) for name in REPORT_NAMES])


def _changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key = F.col(ROW_KEYS[name]).cast("string") if name in ROW_KEYS else F.lit("")

    def rows(report: DataFrame, side: str) -> DataFrame:
        return report.select(key.alias("row_key"), F.struct("*").alias(side))

    old, new = F.col("old"), F.col("new")
    differing = [F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in before.columns]
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    return (
        rows(before, "old").join(rows(after, "new"), "row_key", "full")
        .select(
            F.lit(name).alias("report_name"),
            "row_key",
            change.alias("change"),
            F.when(old.isNull() | new.isNull(), F.array().cast("array<string>"))
            .otherwise(F.array_compact(F.array(*differing)))
            .alias("changed_columns"),
        )
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
    )
