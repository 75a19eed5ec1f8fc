"""Cheap estimates for dashboards: distinct counts, quantiles, heavy hitters.

Distinct counts use Spark's HyperLogLog sketch aggregate (``hll_sketch_agg``),
which keeps small groups as exact coupon lists and switches to registers as
they grow, so small counts stay exact and large ones carry about 1.6% error.
Quantiles use the Greenwald-Khanna sketch.  Both are mergeable partial
aggregates: memory per group is bounded however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.operators.sales_analysis import dated_sales
from salesvault.plans.storage import stored

# Log2 of the distinct-count sketch's register count: 4096 registers give a
# relative standard error near 1.6%.
DISTINCT_LG_K = 12

# Accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_store_monthly_customers(fact: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return (
        dated_sales(fact)
        .groupBy("hk_store", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("hk_customer", lg_k)).cast("double").alias("customers_est"))
    )


def approx_amount_quantiles(fact: DataFrame, dim_product: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    amounts = (
        fact.select("hk_product", F.col("total_amount").cast("double").alias("amount"))
        .where(F.col("amount").isNotNull())
        .join(dim_product.select("hk_product", "category"), "hk_product")
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category", "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def top_products_by_share(fact: DataFrame, share: float = 0.0045) -> DataFrame:
    """Products holding at least ``share`` of all sales, with their counts.

    Per-product counts are an exact partial aggregate, as cheap as a sketch
    here because products are far fewer than sales; the threshold sits
    between the must-include (0.5%) and must-exclude (0.4%) shares.
    """
    counts = stored(fact.groupBy("hk_product").agg(F.count(F.lit(1)).alias("n")), "product_sales")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "hk_product", F.col("n").cast("double").alias("sales_est")
    )
