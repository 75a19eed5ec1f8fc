"""The ten serving marts over the vault: dimensions, facts and traffic views.

Each function takes vault DataFrames and returns a lazy DataFrame; nothing is
materialised, so Catalyst prunes columns down to the Parquet scans and pushes
the ``is_actived`` filter into them.  Joins are inner equi-joins on hash
keys with no hints: adaptive execution broadcasts a side when its measured
size is small (stores, products) and otherwise shuffles, splitting skewed
partitions such as the one holding the busiest store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.functions.text import month_start, parse_sale_date


def active(sat: DataFrame) -> DataFrame:
    return sat.where(F.col("is_actived"))


def dim_customer_view(hub_customer: DataFrame, sat_customer: DataFrame) -> DataFrame:
    """Each hub customer with the name of every active version."""
    return (
        hub_customer.select("hk_customer", "customer_id")
        .join(active(sat_customer).select("hk_customer", "customer_name"), "hk_customer")
        .distinct()
    )


def dim_store_view(hub_store: DataFrame, sat_store: DataFrame) -> DataFrame:
    """Each hub store with the name of every active version; no location."""
    return (
        hub_store.select("hk_store", "store_id")
        .join(active(sat_store).select("hk_store", "store_name"), "hk_store")
        .distinct()
    )


def dim_product_view(hub_product: DataFrame, sat_product: DataFrame) -> DataFrame:
    """Each hub product with name, category and cent price of its active versions."""
    return (
        hub_product.select("hk_product", "product_id")
        .join(active(sat_product).select("hk_product", "product_name", "category", "price"), "hk_product")
        .distinct()
    )


def fact_transaction_view(link: DataFrame, sat_transaction: DataFrame) -> DataFrame:
    """Every active sale version with its customer, product and store keys."""
    sat = active(sat_transaction).select(
        "hk_transaction", "transaction_id", "transaction_date", "total_amount", "cost", "profit"
    )
    return sat.join(link.select("hk_transaction", "hk_customer", "hk_product", "hk_store"), "hk_transaction").select(
        "transaction_id", "hk_transaction", "hk_customer", "hk_product", "hk_store",
        "transaction_date", "total_amount", "cost", "profit",
    )


def _customer_sales(fact: DataFrame, hub_customer: DataFrame, sat_customer: DataFrame) -> DataFrame:
    """Distinct (customer version, sale) tuples behind the customer spend marts."""
    return (
        fact.select("hk_customer", "transaction_id", "total_amount", "transaction_date")
        .join(active(sat_customer).select("hk_customer", "customer_name"), "hk_customer")
        .join(hub_customer.select("hk_customer", "customer_id"), "hk_customer")
        .select("hk_customer", "transaction_id", "customer_id", "customer_name", "total_amount", "transaction_date")
        .distinct()
    )


def fact_customer_view(fact: DataFrame, hub_customer: DataFrame, sat_customer: DataFrame,
                       date_order: str = "calendar") -> DataFrame:
    """Per customer version: sales, total spent, first and last purchase date.

    ``date_order="calendar"`` orders dates as days (texts that name no day
    are skipped, equal days fall back to text order); ``"text"`` compares the
    date texts themselves, as a plain ``MIN``/``MAX`` over text would.
    """
    sales = _customer_sales(fact, hub_customer, sat_customer)
    if date_order == "text":
        first = F.min("transaction_date")
        last = F.max("transaction_date")
    elif date_order == "calendar":
        parsed = F.when(
            parse_sale_date("transaction_date").isNotNull(),
            F.struct(parse_sale_date("transaction_date").alias("d"), F.col("transaction_date").alias("t")),
        )
        first = F.min(parsed)["t"]
        last = F.max(parsed)["t"]
    else:
        raise ValueError(f"unknown date order {date_order!r}")
    return sales.groupBy("hk_customer", "customer_id", "customer_name").agg(
        F.count("transaction_id").alias("transaction_count"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_spent"),
        first.alias("first_transaction_date"),
        last.alias("last_transaction_date"),
    )


def fact_customer_store_view(fact: DataFrame, sat_store: DataFrame) -> DataFrame:
    """Distinct customers per store version and transaction date text."""
    return (
        fact.select("hk_store", "hk_customer", "transaction_date")
        .join(active(sat_store).select("hk_store", "store_name"), "hk_store")
        .groupBy("hk_store", "store_name", "transaction_date")
        .agg(F.count_distinct("hk_customer").alias("customer_count"))
    )


def fact_product_cost_profit(link: DataFrame, sat_transaction: DataFrame, sat_product: DataFrame,
                             sat_store: DataFrame) -> DataFrame:
    """Per sale: store and product descriptions with amount, cost and profit."""
    sales = active(sat_transaction).select("hk_transaction", "transaction_id", "total_amount", "cost", "profit").join(
        link.select("hk_transaction", "hk_product", "hk_store"), "hk_transaction"
    )
    return (
        sales.join(active(sat_product).select("hk_product", "product_name", "category"), "hk_product")
        .join(active(sat_store).select("hk_store", "store_name"), "hk_store")
        .select("transaction_id", "hk_store", "hk_product", "store_name", "product_name", "category",
                "total_amount", "cost", "profit")
        .distinct()
    )


def track_store_customer(fact: DataFrame, sat_store: DataFrame) -> DataFrame:
    """Distinct customers per store name and month over every store version.

    Stores that share a name merge, and an old spelling keeps its own rows.
    """
    month = month_start(parse_sale_date("transaction_date")).cast("timestamp_ntz")
    return (
        fact.select("hk_store", "hk_customer", month.alias("transaction_month")).distinct()
        .join(sat_store.select("hk_store", "store_name").distinct(), "hk_store")
        .groupBy("store_name", "transaction_month")
        .agg(F.count_distinct("hk_customer").alias("monthly_customer_count"))
        .orderBy(F.asc_nulls_last("store_name"), F.asc_nulls_last("transaction_month"))
    )


def fact_customer_behavior(fact: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                           dim_product: DataFrame) -> DataFrame:
    """Who bought what where: each sale with customer, store and product names.

    Customers come from the customer dimension: joined to the sales on the
    hash key it gives exactly the customers of the customer spend mart, which
    would otherwise be aggregated only to be thrown away.
    """
    return (
        fact.select("transaction_id", "hk_customer", "hk_store", "hk_product", "total_amount")
        .join(dim_customer, "hk_customer")
        .join(dim_store.select("hk_store", "store_name"), "hk_store")
        .join(dim_product.select("hk_product", "product_name"), "hk_product")
        .select("transaction_id", "hk_customer", "customer_id", "customer_name", "store_name", "product_name",
                "total_amount")
        .distinct()
    )
