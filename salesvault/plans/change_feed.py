"""A stored feed of what each loaded file changed in the sales fact.

Copies of the fact elsewhere follow by applying the feed file by file.  The
feed lies beside the vault and grows by one part per load; a part counts once
its load is entered in the feed's list, so a stop in between neither loses nor
repeats changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvault.plans.storage import entries
from salesvault.plans.vault_jobs import Vault, loaded_vault

LIST_SCHEMA = "commit_id string, folder string"
FACT = ("transaction_id", "hk_transaction", "hk_customer", "hk_product", "hk_store", "transaction_date", "total_amount", "cost", "profit")


def fact_changes(touched: DataFrame, link: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of the fact that each of ``batches`` added or removed, one per copy.

    ``touched`` are the sale versions that these files inserted or closed.
    A row that a file closes and adds again with equal values gives nothing.
    """
    moved = F.explode(F.array(
        F.struct(F.col("load_batch").alias("batch_id"), F.lit(1).alias("copies")),
        F.struct(F.col("close_batch").alias("batch_id"), F.lit(-1).alias("copies")),
    ))
    moves = touched.select("*", moved.alias("moved")).select("*", "moved.*").join(batches, "batch_id")
    rows = moves.join(link.select("hk_transaction", "hk_customer", "hk_product", "hk_store"), "hk_transaction")
    net = rows.groupBy("batch_id", *FACT).agg(F.sum("copies").alias("copies")).where("copies != 0")
    change = F.when(F.col("copies") > 0, "added").otherwise("removed")
    return net.select("batch_id", change.alias("change"), *FACT, F.explode(F.sequence(F.lit(1), F.abs("copies"))).alias("copy")).drop("copy")


def update_feed(vault: Vault) -> DataFrame:
    """Add the changes of loads that the vault's feed lacks, and return the whole feed."""
    store, spark = vault.store, vault.store.spark
    listed = store.path("_fact_feed")
    done = {r.commit_id for r in entries(spark, listed, LIST_SCHEMA).collect()}
    for commit in store.loads():
        if commit in done:
            continue
        batches = store.log().where(F.col("commit_id") == commit).select("batch_id").distinct()
        changes = fact_changes(store.changed("sat_transaction", commit), vault.table("link_transaction"), batches)
        folder = f"fact_feed/{commit}-{uuid.uuid4().hex[:8]}"
        changes.write.parquet(store.path(folder))
        entry = spark.range(1).select(F.lit(commit).alias("commit_id"), F.lit(folder).alias("folder"))
        entry.coalesce(1).write.mode("append").parquet(listed)
    folders = [store.path(r.folder) for r in entries(spark, listed, LIST_SCHEMA).collect()]
    if not folders:
        fact = vault.fact()
        return fact.select(F.lit(0).cast("long").alias("batch_id"), F.lit("").alias("change"), *FACT).limit(0)
    return spark.read.parquet(*folders)


def fact_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every row that a delivered file added to or removed from the sales fact."""
    return update_feed(loaded_vault(spark, base))
