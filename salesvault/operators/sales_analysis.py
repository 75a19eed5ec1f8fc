"""Sales analyses over the served fact: spend, revenue, ranks, cohorts, gaps.

All of them start from the sales fact (active transaction versions with their
keys).  Sales whose date text names no calendar day are left out wherever a
day or month is needed.  Aggregations are partial-then-final, window
partitions are bounded by a store's days or a month's stores, and the
per-group top-k is computed in two rounds over hash buckets so that no group,
however large, is ranked by one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesvault.functions.text import month_start, normalise, parse_sale_date, whole_units
from salesvault.plans.storage import stored

TOP_K_BUCKETS = 64

# A revenue forecast looks at so many months, each counting this much of the month after it.
FORECAST_MONTHS = 12
FADING = 0.6


def dated_sales(fact: DataFrame) -> DataFrame:
    """Sales with a parseable date, plus ``sale_date`` and ``month``."""
    d = parse_sale_date("transaction_date")
    return fact.select("*", d.alias("sale_date")).where(F.col("sale_date").isNotNull()).withColumn(
        "month", month_start(F.col("sale_date"))
    )


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, bucket_col: str) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, in ``rank_no``.

    A row in a group's top k is also in the top k of its hash bucket of the
    group, so ranking first within (group, bucket) and then among the few
    survivors per group is exact and spreads a huge group over many tasks.
    """
    bucket = F.abs(F.xxhash64(bucket_col)) % TOP_K_BUCKETS
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return first.withColumn("rank_no", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))).where(
        F.col("rank_no") <= k
    )


def customer_monthly_spend(fact: DataFrame) -> DataFrame:
    return (
        dated_sales(fact)
        .groupBy("hk_customer", "month")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast("decimal(28,2)").alias("spend"))
    )


def store_daily_revenue(fact: DataFrame) -> DataFrame:
    return (
        dated_sales(fact)
        .groupBy("hk_store", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
            F.sum("cost").cast("decimal(28,2)").alias("cost"),
            F.sum("profit").cast("decimal(28,2)").alias("profit"),
        )
    )


def category_month_profit(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    sums = (
        dated_sales(fact)
        .select("hk_product", "month", "total_amount", "cost", "profit")
        .join(dim_product.select("hk_product", "category"), "hk_product")
        .groupBy("category", "month")
        .agg(
            F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
            F.sum("cost").cast("decimal(28,2)").alias("cost"),
            F.sum("profit").cast("decimal(28,2)").alias("profit"),
        )
    )
    margin = F.when(F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double"))
    return sums.withColumn("margin", margin)


def top_customers_by_spend(fact_customer: DataFrame, k: int = 100) -> DataFrame:
    """The k customers who spent most; a global top-k, merged from per-task top-k."""
    order = [F.desc("total_spent"), F.asc("hk_customer"), F.asc_nulls_first("customer_name")]
    top = fact_customer.where(F.col("total_spent").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "hk_customer", "customer_id", "customer_name", "total_spent",
    )


def top_products_by_profit(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    profits = (
        fact.select("hk_product", "profit")
        .join(dim_product.select("hk_product", "product_name", "category"), "hk_product")
        .groupBy("category", "hk_product", "product_name")
        .agg(F.sum("profit").cast("decimal(28,2)").alias("profit"))
        .where(F.col("profit").isNotNull())
    )
    order = [F.desc("profit"), F.asc("hk_product"), F.asc_nulls_first("product_name")]
    ranked = top_k_per_group(profits, ["category"], order, k, "hk_product")
    return ranked.select("category", F.col("rank_no").cast("int"), "hk_product", "product_name", "profit")


def store_month_revenue_rank(fact: DataFrame) -> DataFrame:
    revenue = (
        dated_sales(fact)
        .groupBy("month", "hk_store")
        .agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("revenue"))
    return revenue.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def store_daily_running_total(fact: DataFrame) -> DataFrame:
    daily = (
        dated_sales(fact)
        .groupBy("hk_store", "sale_date")
        .agg(F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(28,2)").alias("revenue"))
    )
    w = Window.partitionBy("hk_store").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(28,2)"))


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month."""
    pairs = dated_sales(fact).select("hk_customer", "month").distinct()
    return pairs.withColumn("first_month", F.min("month").over(Window.partitionBy("hk_customer")))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    return (
        _customer_months(fact)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    months = _customer_months(fact).withColumn(
        "months_since",
        ((F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")).cast("int"),
    )
    retained = months.groupBy(F.col("first_month").alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("retained")
    )
    sizes = retained.where(F.col("months_since") == 0).select("cohort_month", F.col("retained").alias("cohort_size"))
    return retained.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "retained",
        (F.col("retained") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def repeat_purchase_gap(fact: DataFrame) -> DataFrame:
    days = dated_sales(fact).select("hk_customer", "sale_date").distinct()
    per_customer = days.groupBy("hk_customer").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    return per_customer.where(F.col("purchase_days") >= 2).withColumn(
        "mean_gap_days",
        F.datediff("last_day", "first_day").cast("double") / (F.col("purchase_days") - 1).cast("double"),
    )


def loss_making_sales(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("profit") < 0)
        .groupBy("hk_store")
        .agg(
            F.count(F.lit(1)).alias("loss_sales"),
            F.sum("profit").cast("decimal(28,2)").alias("total_loss"),
            F.min("profit").cast("decimal(18,2)").alias("worst_loss"),
        )
    )


def customer_store_switching(fact: DataFrame) -> DataFrame:
    per_store = fact.groupBy("hk_customer", "hk_store").agg(F.count(F.lit(1)).alias("n"))
    return per_store.groupBy("hk_customer").agg(
        F.count("hk_store").alias("stores"),
        F.sum("n").cast("bigint").alias("sales"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hk_store").alias("s"))).alias("main"),
    ).select(
        "hk_customer", "stores", "sales",
        F.col("main.s").alias("main_store"),
        ((-F.col("main.neg_n")).cast("double") / F.col("sales").cast("double")).alias("main_share"),
    )


def basket_size_distribution(link: DataFrame, sat_transaction: DataFrame) -> DataFrame:
    sales = (
        sat_transaction.where(F.col("is_actived"))
        .select("hk_transaction", "quantity")
        .join(link.select("hk_transaction", "hk_store"), "hk_transaction")
    )
    return sales.groupBy("hk_store", whole_units("quantity").alias("units")).agg(F.count(F.lit(1)).alias("sales"))


def customer_lifetime_value(fact: DataFrame, hub_customer: DataFrame) -> DataFrame:
    """Spend, sales and first and last purchase per customer business key.

    A renamed customer has a hash key per name; their sales count together.
    Customers without sales are kept, those without business key left out.
    """
    known = hub_customer.where(F.col("bk_customer").isNotNull())
    customers = known.groupBy("bk_customer").agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("hash_keys")
    )
    sales = (
        fact.join(known.select("hk_customer", "bk_customer"), "hk_customer")
        .select("bk_customer", "transaction_id", "total_amount", "transaction_date")
        .distinct()
    )
    day = parse_sale_date("transaction_date")
    spend = sales.groupBy("bk_customer").agg(
        F.count("transaction_id").alias("transaction_count"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_spent"),
        F.min(day).alias("first_purchase"),
        F.max(day).alias("last_purchase"),
    )
    return customers.join(spend, "bk_customer", "left").select(
        "bk_customer", "customer_id", "hash_keys", F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        "total_spent", "first_purchase", "last_purchase",
    )


def products_bought_together(fact: DataFrame, hub_customer: DataFrame, hub_product: DataFrame) -> DataFrame:
    """Pairs of products in one customer's basket of a day, with the lift over chance.

    A basket is everything a customer bought on a date, in any store; ids are
    compared without case and surrounding spaces.
    """
    customer, product = normalise("customer_id"), normalise("product_id")
    bought = stored(
        dated_sales(fact).select("hk_customer", "hk_product", "sale_date").distinct()
        .join(hub_customer.select("hk_customer", customer.alias("customer")), "hk_customer")
        .join(hub_product.select("hk_product", product.alias("product")), "hk_product")
        .where(F.col("customer").isNotNull() & F.col("product").isNotNull())
        .select("customer", "sale_date", "product").distinct(),
        "baskets",
    )
    n_baskets = bought.select("customer", "sale_date").distinct().count()
    with_product = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        bought.withColumnRenamed("product", "product_a")
        .join(bought.withColumnRenamed("product", "product_b"), ["customer", "sale_date"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    )
    lift = F.col("baskets").cast("double") * F.lit(n_baskets) / (F.col("n_a").cast("double") * F.col("n_b"))
    return (
        pairs.join(with_product.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(with_product.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .select("product_a", "product_b", "baskets", lift.alias("lift"))
    )


def store_revenue_forecast(fact: DataFrame, last_month: date, months: int = 3) -> DataFrame:
    """Expected monthly revenue per store for the ``months`` after ``last_month``, the last complete one.

    The expectation is the mean of the store's last ``FORECAST_MONTHS`` months,
    each month back counting ``FADING`` times as much as the next; months
    before a store's first sale don't count, months without sales count as 0.
    ``usual_error`` is how far the same forecast, made ``months`` earlier, was
    off on average; null for stores that had no sales then.
    """
    age = F.lit(last_month.year * 12 + last_month.month) - F.year("month") * 12 - F.month("month")
    sales = dated_sales(fact).withColumn("age", age).where("age >= 0")
    back = range(FORECAST_MONTHS + months)
    in_month = [F.coalesce(F.sum(F.when(F.col("age") == k, F.col("total_amount"))), F.lit(0)).cast("double").alias(f"m{k}") for k in back]
    stores = sales.groupBy("hk_store").agg(F.max("age").alias("oldest"), *in_month)

    def expected(skip: int) -> Column:
        """The forecast as made ``skip`` months before ``last_month``'s end."""
        weights = [F.when(F.col("oldest") >= k + skip, FADING**k).otherwise(0.0) for k in range(FORECAST_MONTHS)]
        total = sum((w * F.col(f"m{k + skip}") for k, w in enumerate(weights)), F.lit(0.0))
        return total / F.nullif(sum(weights, F.lit(0.0)), F.lit(0.0))

    error = sum((F.abs(F.col(f"m{k}") - F.col("then")) for k in range(months)), F.lit(0.0)) / months
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months)))
    return stores.select("*", expected(0).alias("now"), expected(months).alias("then"), ahead.alias("ahead")).select(
        "hk_store", F.add_months(F.lit(last_month), F.col("ahead")).alias("month"),
        F.col("now").cast("decimal(28,2)").alias("expected_revenue"), error.cast("decimal(28,2)").alias("usual_error"),
    )
