"""Approximate reach and distribution measures for exploratory dashboards.

Distinct customers are estimated with HyperLogLog++ sketches and quantiles with the
Greenwald-Khanna summary. Both aggregate partially on every task and merge small
fixed-size buffers, so a hot customer or month never concentrates work in one task. They
never replace the exact counts of the published reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoice_marts.contract import MONEY
from invoice_marts.functions import is_sale, month_start

# Bits of the distinct-count sketch: 2**14 registers give a relative standard deviation of
# 0.8%, so a 5% error is a six-sigma event, also for groups with few customers.
SKETCH_BITS = 14
# Rank accuracy of the quantile summary: relative rank error at most 1 / 10,000.
QUANTILE_ACCURACY = 10_000


def _approx_customers() -> Column:
    """Estimated distinct known customers; 0 where there are none.

    Identifiers are hashed first because sketches of strings skip the empty one.
    """
    known = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    sketch = F.hll_sketch_agg(known, SKETCH_BITS)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_monthly_known_customers(lines: DataFrame) -> DataFrame:
    """Estimated distinct known buying customers per month."""
    return (
        lines.where(is_sale())
        .withColumn("transaction_month", month_start())
        .groupBy("transaction_month")
        .agg(
            _approx_customers().alias("approx_known_customers")
        )
    )


def approx_product_reach(lines: DataFrame) -> DataFrame:
    """Estimated distinct known customers per stock code with a sale (exactly 0 if none)."""
    return (
        lines.where(is_sale())
        .groupBy("stock_code")
        .agg(
            _approx_customers().alias("approx_known_customers")
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Order count and approximate 50th, 90th and 99th percentile order value per month.

    Each percentile is an actual order value whose rank is within 0.01% of the target.
    """
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.groupBy("order_month")
        .agg(F.count(F.lit(1)).cast("long").alias("order_count"), q.alias("_q"))
        .select(
            "order_month",
            "order_count",
            F.col("_q")[0].cast(MONEY).alias("p50"),
            F.col("_q")[1].cast(MONEY).alias("p90"),
            F.col("_q")[2].cast(MONEY).alias("p99"),
        )
    )
