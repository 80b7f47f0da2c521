"""Market basket analysis: products that are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoice_marts.functions import is_sale


def products_bought_together(lines: DataFrame, percent: int = 1) -> DataFrame:
    """Ordered pairs of products that at least ``percent`` % of all baskets hold together.

    A basket is an invoice with a sale line, of known customers or not, and holds each of its
    products once. ``support`` is the share of baskets with both products, ``confidence`` the
    share among baskets with the antecedent, and ``lift`` how much larger that is than the
    share of baskets with the consequent.

    A pair can't be more frequent than either of its products. So products below the
    threshold are dropped first, and only the rest are paired. There are at most ``100 /
    percent`` times as many of these as an average basket has products, which also bounds the
    pairs of the largest basket. Pairs are counted on every task before they are shuffled.
    """
    contents = lines.where(is_sale()).select("invoice", "stock_code").distinct()
    baskets = contents.agg(F.count_distinct("invoice")).scalar()

    def frequent(count: str) -> Column:
        return 100 * F.col(count) >= percent * baskets

    products = contents.groupBy("stock_code").agg(F.count("*").alias("baskets")).where(frequent("baskets"))
    kept = contents.join(products, "stock_code")
    one = kept.select("invoice", F.struct("stock_code", "baskets").alias("one"))
    other = kept.select("invoice", F.struct("stock_code", "baskets").alias("other"))
    pairs = (
        one.join(other, "invoice")
        .where("one.stock_code < other.stock_code")
        .groupBy("one", "other")
        .agg(F.count("*").alias("baskets_together"))
        .where(frequent("baskets_together"))
        .withColumn("baskets", baskets)
    )
    both_ways = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
    confidence = F.col("baskets_together") / F.col("pair.one.baskets")
    return pairs.select(both_ways.alias("pair"), "baskets_together", "baskets").select(
        F.col("pair.one.stock_code").alias("antecedent"),
        F.col("pair.other.stock_code").alias("consequent"),
        "baskets_together",
        (F.col("baskets_together") / F.col("baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("pair.other.baskets") / F.col("baskets"))).alias("lift"),
    )
