"""Reports over the stored vault: history, point-in-time views and checks.

These read full satellite history (closed rows included) and the hubs.  All
are aggregates or equi-joins on hash keys; per-key windows only ever hold the
versions of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesvault.functions.text import normalise


def valid_at(sat: DataFrame, at: Column) -> DataFrame:
    """Satellite rows in force at instant ``at``."""
    return sat.where((F.col("load_date") <= at) & (F.col("end_date").isNull() | (F.col("end_date") > at)))


def product_price_history(hub_product: DataFrame, sat_product: DataFrame) -> DataFrame:
    return sat_product.join(hub_product.select("hk_product", "product_id"), "hk_product").select(
        "product_id", "hk_product", "product_name", "category", "price",
        F.col("load_date").alias("valid_from"), F.col("end_date").alias("valid_to"),
        F.col("is_actived").alias("is_current"),
    )


def customer_change_history(hub_customer: DataFrame, sat_customer: DataFrame) -> DataFrame:
    hubs = hub_customer.groupBy("bk_customer").agg(
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("hub_keys"),
        F.min("load_date").alias("first_load"),
    )
    versions = (
        sat_customer.select("hk_customer", "email", "load_date")
        .join(hub_customer.select("hk_customer", "bk_customer"), "hk_customer")
        .groupBy("bk_customer")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(normalise("email")).alias("emails"),
            F.max("load_date").alias("last_change"),
        )
    )
    return hubs.join(versions, hubs["bk_customer"].eqNullSafe(versions["bk_customer"]), "left").select(
        hubs["bk_customer"], "customer_id", "hub_keys",
        F.coalesce("versions", F.lit(0)).alias("versions"),
        F.coalesce("emails", F.lit(0)).alias("emails"),
        "first_load", "last_change",
    )


def store_relocation_history(hub_store: DataFrame, sat_store: DataFrame) -> DataFrame:
    located = sat_store.where(F.col("location").isNotNull())
    per_store = located.groupBy("hk_store").agg(
        F.count_distinct(normalise("location")).alias("locations"),
        F.min(F.struct("load_date", "location"))["location"].alias("first_location"),
    )
    current = (
        located.where(F.col("is_actived"))
        .withColumn("_r", F.row_number().over(
            Window.partitionBy("hk_store").orderBy(F.desc("load_date"), F.asc("location"))))
        .where(F.col("_r") == 1)
        .select("hk_store", F.col("location").alias("current_location"))
    )
    return (
        per_store.where(F.col("locations") >= 2)
        .join(hub_store.select("hk_store", "store_id"), "hk_store", "left")
        .join(current, "hk_store", "left")
        .select("hk_store", "store_id", "locations", "first_location", "current_location")
    )


def customer_snapshot_as_of(hub_customer: DataFrame, sat_customer: DataFrame, at: str) -> DataFrame:
    t = F.lit(at).cast("timestamp_ntz")
    return (
        valid_at(sat_customer, t)
        .select("hk_customer", "customer_name", "email", "phone")
        .join(hub_customer.select("hk_customer", "customer_id"), "hk_customer")
        .select("hk_customer", "customer_id", "customer_name", "email", "phone")
        .distinct()
    )


def fact_transaction_as_of(link: DataFrame, sat_transaction: DataFrame, at: str) -> DataFrame:
    t = F.lit(at).cast("timestamp_ntz")
    sat = valid_at(sat_transaction, t).select(
        "hk_transaction", "transaction_id", "transaction_date", "total_amount", "cost", "profit"
    )
    links = link.where(F.col("load_date") <= t).select("hk_transaction", "hk_customer", "hk_product", "hk_store")
    return sat.join(links, "hk_transaction").select(
        "transaction_id", "hk_transaction", "hk_customer", "hk_product", "hk_store",
        "transaction_date", "total_amount", "cost", "profit",
    )


def _smallest(*columns: str) -> Column:
    """The smallest row of a group, compared column by column with nulls last."""
    order = [c for name in columns for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    return F.min(F.struct(*order))


def sales_as_recorded(fact: DataFrame, link: DataFrame, sat_customer: DataFrame, sat_product: DataFrame,
                      sat_store: DataFrame) -> DataFrame:
    """Every row of the fact with the attributes in force when the sale was loaded.

    Versions are looked up once per key and load time, not once per sale, so a
    busy store costs no more than a quiet one.  Of several versions in force
    the smallest counts.
    """
    sales = fact.select("transaction_id", "hk_transaction", "hk_customer", "hk_product", "hk_store", "total_amount").join(
        link.select("hk_transaction", F.col("load_date").alias("recorded_at")), "hk_transaction")
    attributes = []
    for key, sat, names in (
        ("hk_customer", sat_customer, ("customer_name",)),
        ("hk_product", sat_product, ("product_name", "category", "price")),
        ("hk_store", sat_store, ("store_name", "location")),
    ):
        asked = sales.select(key, "recorded_at").distinct()
        found = valid_at(sat.join(asked, key), F.col("recorded_at")).groupBy(key, "recorded_at").agg(
            _smallest(*names).alias(f"of_{key}"))
        sales = sales.join(found, [key, "recorded_at"], "left")
        attributes += [F.col(f"of_{key}")[name].alias(name) for name in names]
    return sales.select("transaction_id", "hk_transaction", "recorded_at", *attributes, "total_amount")


def product_price_changes(hub_product: DataFrame, sat_product: DataFrame, link: DataFrame,
                          sat_transaction: DataFrame) -> DataFrame:
    """Each instant at which a product's price changes, and the active sales at both prices.

    The price at an instant is the lowest one in force; while none is known,
    the last one stands.
    """
    priced = sat_product.where(F.col("price").isNotNull()).select("hk_product", "price", "load_date", "end_date").distinct()
    # a price can only change where a version starts or ends
    instants = priced.select("hk_product", F.explode(F.array("load_date", "end_date")).alias("changed_at")).where(
        F.col("changed_at").isNotNull()).distinct()
    prices = valid_at(priced.join(instants, "hk_product"), F.col("changed_at")).groupBy("hk_product", "changed_at").agg(
        F.min("price").alias("new_price"))
    before = F.lag("new_price").over(Window.partitionBy("hk_product").orderBy("changed_at"))
    changes = prices.withColumn("old_price", before).where(F.col("old_price") != F.col("new_price"))
    sold = (
        sat_transaction.where(F.col("is_actived")).select("hk_transaction", "price")
        .join(link.select("hk_transaction", "hk_product"), "hk_transaction")
        .groupBy("hk_product", "price").agg(F.count(F.lit(1)).alias("sales"))
    )
    for side in ("old_price", "new_price"):
        at_price = sold.select("hk_product", F.col("price").alias("at"), F.col("sales").alias(f"{side}_sales"))
        changes = changes.join(at_price.withColumnRenamed("hk_product", "of"),
                               (F.col("hk_product") == F.col("of")) & (F.col(side) == F.col("at")), "left").drop("of", "at")
    return changes.join(hub_product.select("hk_product", "product_id"), "hk_product", "left").select(
        "hk_product", "product_id", "changed_at", "old_price", "new_price",
        F.coalesce("old_price_sales", F.lit(0)).alias("old_price_sales"),
        F.coalesce("new_price_sales", F.lit(0)).alias("new_price_sales"),
    )


def duplicate_entity_keys(hubs: dict[str, DataFrame]) -> DataFrame:
    """Business keys held by several hub rows (renames), per entity."""
    parts = []
    for entity, hub in hubs.items():
        parts.append(
            hub.where(F.col(f"bk_{entity}").isNotNull())
            .groupBy(F.col(f"bk_{entity}").alias("bk"))
            .agg(F.min(f"{entity}_id").alias("raw_id"), F.count(F.lit(1)).alias("hub_rows"))
            .where(F.col("hub_rows") >= 2)
            .select(F.lit(entity).alias("entity"), "bk", "raw_id", "hub_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def amended_transactions(sat_transaction: DataFrame) -> DataFrame:
    return (
        sat_transaction.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("hk_transaction").alias("hash_keys"),
            F.count(F.lit(1)).alias("versions"),
            F.count_if("is_actived").alias("active_rows"),
        )
        .where(F.col("hash_keys") >= 2)
    )


def multi_active_versions(active_sats: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Keys with several active versions, per satellite."""
    parts = []
    for table, (hk, sat) in active_sats.items():
        parts.append(
            sat.where(F.col("is_actived"))
            .groupBy(F.col(hk).alias("hk"))
            .agg(F.count(F.lit(1)).alias("active_rows"), F.count_distinct("hash_diff").alias("hash_diffs"))
            .where(F.col("active_rows") >= 2)
            .select(F.lit(table).alias("table_name"), "hk", "active_rows", "hash_diffs")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_name_collisions(hub_store: DataFrame, sat_store: DataFrame) -> DataFrame:
    return (
        sat_store.where(F.col("is_actived") & F.col("store_name").isNotNull())
        .select("hk_store", "store_name")
        .join(hub_store.select("hk_store", "store_id"), "hk_store")
        .groupBy("store_name")
        .agg(F.count_distinct(normalise("store_id")).alias("stores"), F.count_distinct("hk_store").alias("hub_keys"))
        .where(F.col("stores") >= 2)
    )


def vault_integrity_check(hubs: dict[str, DataFrame], link: DataFrame, sats: dict[str, tuple[str, DataFrame]],
                          sat_parents: dict[str, DataFrame]) -> DataFrame:
    """Violations per structural rule of the vault; every count is 0 when sound."""
    checks = []

    def dup_rows(df: DataFrame, key: str) -> Column:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")
        )

    hub_dups = None
    for entity, hub in hubs.items():
        d = dup_rows(hub, f"hk_{entity}")
        hub_dups = d if hub_dups is None else hub_dups.unionByName(d)
    checks.append(hub_dups.agg(F.sum("violations").alias("violations")).select(
        F.lit("hub_key_unique").alias("check"), "violations"))
    checks.append(dup_rows(link, "hk_transaction").select(F.lit("link_key_unique").alias("check"), "violations"))

    orphan = link.select("hk_transaction", "hk_customer", "hk_product", "hk_store")
    for entity, hub in hubs.items():
        orphan = orphan.join(
            hub.select(F.col(f"hk_{entity}"), F.lit(True).alias(f"_has_{entity}")).distinct(), f"hk_{entity}", "left"
        )
    checks.append(
        orphan.where(F.col("_has_customer").isNull() | F.col("_has_product").isNull() | F.col("_has_store").isNull())
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("link_orphan").alias("check"), "violations")
    )

    sat_orphans = None
    flags = None
    order = None
    for name, (hk, sat) in sats.items():
        parent = sat_parents[name].select(hk).distinct()
        o = sat.join(parent, hk, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
        sat_orphans = o if sat_orphans is None else sat_orphans.unionByName(o)
        f = sat.where(F.col("is_actived") != F.col("end_date").isNull()).agg(F.count(F.lit(1)).alias("violations"))
        flags = f if flags is None else flags.unionByName(f)
        e = sat.where(F.col("end_date") < F.col("load_date")).agg(F.count(F.lit(1)).alias("violations"))
        order = e if order is None else order.unionByName(e)
    for label, part in (("sat_orphan", sat_orphans), ("active_flag", flags), ("end_before_load", order)):
        checks.append(part.agg(F.sum("violations").alias("violations")).select(F.lit(label).alias("check"),
                                                                                 "violations"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
