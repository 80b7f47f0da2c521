"""Cross-report reconciliation: eleven rules that must hold before anything is published.

The totals every rule needs are computed in one query: each report contributes a one-row
aggregate, the aggregates are stacked into ``(metric, value)`` rows and folded into one
row, so no report is joined to another. That single row is the only thing brought to the
driver; the rules are then evaluated into an eleven-row frame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoice_marts.contract import MONEY, REPORT_NAMES, ReconciliationError

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.IntegerType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("actual", MONEY, True),
        T.StructField("expected", MONEY, True),
        T.StructField("passed", T.BooleanType(), False),
    ]
)

# The eleven rules: (id, label, actual metric(s) summed, expected metric).
RULES: tuple[tuple[int, str, tuple[str, ...], str], ...] = (
    (1, "quality class rows cover curated rows",
     ("dq.sale_rows", "dq.cancellation_rows", "dq.adjustment_rows"), "dq.curated_rows"),
    (2, "quality class values cover net value",
     ("dq.sale_value", "dq.cancellation_value", "dq.adjustment_value"), "dq.net_recorded_value"),
    (3, "kpi curated rows match quality", ("kpi.curated_rows",), "dq.curated_rows"),
    (4, "kpi gross sales match quality sale value", ("kpi.gross_sales",), "dq.sale_value"),
    (5, "kpi net value matches quality", ("kpi.net_recorded_value",), "dq.net_recorded_value"),
    (6, "monthly gross sales sum to kpi", ("monthly.gross_sales",), "kpi.gross_sales"),
    (7, "monthly net value sums to kpi", ("monthly.net_recorded_value",), "kpi.net_recorded_value"),
    (8, "country gross sales sum to kpi", ("country.gross_sales",), "kpi.gross_sales"),
    (9, "country net value sums to kpi", ("country.net_recorded_value",), "kpi.net_recorded_value"),
    (10, "product gross sales sum to kpi", ("product.gross_sales",), "kpi.gross_sales"),
    (11, "new and repeat orders cover known-customer orders",
     ("customer.new_customer_orders", "customer.repeat_customer_orders"),
     "customer.known_customer_orders"),
)

_SOURCES = {
    "kpi": ("kpi_summary", ("curated_rows", "gross_sales", "net_recorded_value")),
    "dq": (
        "data_quality_summary",
        (
            "curated_rows", "sale_rows", "cancellation_rows", "adjustment_rows",
            "sale_value", "cancellation_value", "adjustment_value", "net_recorded_value",
        ),
    ),
    "monthly": ("monthly_sales", ("gross_sales", "net_recorded_value")),
    "country": ("country_performance", ("gross_sales", "net_recorded_value")),
    "product": ("product_performance", ("gross_sales",)),
    "customer": (
        "customer_monthly",
        ("known_customer_orders", "new_customer_orders", "repeat_customer_orders"),
    ),
}

_ONE_ROW = ("kpi", "dq")


def _metric_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """``(metric, value)`` rows: per report, column sums (0 when empty) and its row count."""
    stacked = None
    for prefix, (report, columns) in _SOURCES.items():
        df = reports[report]
        sums = df.agg(
            F.count(F.lit(1)).cast(MONEY).alias("__rows"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in columns],
        )
        pairs = [F.struct(F.lit(f"{prefix}.__rows").alias("metric"),
                          F.col("__rows").alias("value"))]
        pairs += [
            F.struct(F.lit(f"{prefix}.{c}").alias("metric"), F.col(c).alias("value"))
            for c in columns
        ]
        rows = sums.select(F.explode(F.array(*pairs)).alias("m")).select("m.metric", "m.value")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def _collect_metrics(reports: dict[str, DataFrame]) -> dict[str, Decimal | None]:
    missing = [name for name in REPORT_NAMES if name not in reports]
    if missing:
        raise ValueError(f"missing reports for reconciliation: {', '.join(missing)}")
    names = [f"{prefix}.__rows" for prefix in _SOURCES] + [
        f"{prefix}.{c}" for prefix, (_, columns) in _SOURCES.items() for c in columns
    ]
    metric = F.col("metric")
    folded = _metric_rows(reports).groupBy().agg(
        *[F.max(F.when(metric == n, F.col("value"))).alias(n) for n in names]
    )
    row = folded.collect()[0].asDict()
    for prefix in _ONE_ROW:
        n = row.get(f"{prefix}.__rows")
        if n is None or n != 1:
            raise ValueError(
                f"{_SOURCES[prefix][0]} must have exactly one row, found {n}"
            )
    return row


def evaluate_rules(metrics: dict[str, Decimal | None]) -> list[tuple]:
    """The eleven ``(check_id, check_name, actual, expected, passed)`` tuples."""
    out = []
    for check_id, name, parts, expected_key in RULES:
        values = [metrics.get(p) for p in parts]
        actual = None if any(v is None for v in values) else sum(values, Decimal(0))
        expected = metrics.get(expected_key)
        passed = actual is not None and expected is not None and actual == expected
        out.append((check_id, name, actual, expected, passed))
    return out


def reconciliation_checks(reports: dict[str, DataFrame]) -> DataFrame:
    """Eleven rows ``(check_id, check_name, actual, expected, passed)``.

    Raises ``ValueError`` when a report is missing or a one-row report does not have
    exactly one row.
    """
    spark = SparkSession.getActiveSession() or next(iter(reports.values())).sparkSession
    rows = evaluate_rules(_collect_metrics(reports))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def reconciliation_failures(reports: dict[str, DataFrame]) -> DataFrame:
    """The failed rules only (NULL on either side counts as failed)."""
    return reconciliation_checks(reports).where(~F.col("passed")).drop("passed")


def assert_reconciled(reports: dict[str, DataFrame]) -> list[tuple]:
    """Evaluate every rule; raise one error listing each failed rule with both values."""
    rows = evaluate_rules(_collect_metrics(reports))
    failed = [r for r in rows if not r[4]]
    if failed:
        detail = "; ".join(
            f"check {cid} ({name}): actual {actual} != expected {expected}"
            for cid, name, actual, expected, _ in failed
        )
        raise ReconciliationError(f"{len(failed)} reconciliation rule(s) failed: {detail}")
    return rows
