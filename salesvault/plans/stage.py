"""The hashed stage: landed rows plus business keys, hash keys and change hashes.

The stage is written once per load, in one projection with no shuffle.  Hashes
don't compress, so it holds the hash keys only, which several vault tables
read.  Business keys and change hashes each serve one or two tables; they
follow from the stored columns and are computed where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesvault.functions import hashing as H
from salesvault.sources.extracts import FIELDS

KEY_COLUMNS = (
    "bk_customer",
    "hk_customer",
    "bk_product",
    "hk_product",
    "bk_store",
    "hk_store",
    "bk_transaction",
    "hk_transaction",
)
BUSINESS_KEY_COLUMNS = KEY_COLUMNS[::2]
HASH_DIFF_COLUMNS = ("hd_customer", "hd_product", "hd_store", "hd_transaction")


def with_keys(landed: DataFrame, sep: str = "") -> DataFrame:
    """Add the eight key columns after the landed ones (the 25-column stage)."""
    return landed.select(
        "*",
        H.business_key("customer_id").alias("bk_customer"),
        H.entity_hash_key("customer_id", "customer_name", sep).alias("hk_customer"),
        H.business_key("product_id").alias("bk_product"),
        H.entity_hash_key("product_id", "product_name", sep).alias("hk_product"),
        H.business_key("store_id").alias("bk_store"),
        H.entity_hash_key("store_id", "store_name", sep).alias("hk_store"),
        H.business_key("transaction_id").alias("bk_transaction"),
        H.transaction_hash_key(sep).alias("hk_transaction"),
    )


def with_hash_diffs(keyed: DataFrame) -> DataFrame:
    """Add the four change hashes, computed from the stage's keys."""
    return keyed.select(
        "*",
        H.customer_hash_diff().alias("hd_customer"),
        H.product_hash_diff().alias("hd_product"),
        H.store_hash_diff().alias("hd_store"),
        H.transaction_hash_diff().alias("hd_transaction"),
    )


def hashed_stage(landed: DataFrame) -> DataFrame:
    """The 25 stage columns (plus ``batch_id, line_no``) of landed rows."""
    return with_keys(landed).select("batch_id", "line_no", *FIELDS, *KEY_COLUMNS)


def load_stage(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Stage rows as a load writes them: landed columns, hash keys and their file's load order.

    ``files`` holds ``batch_id, load_ts, file_seq``; a file's rows load at
    ``load_ts`` and files load in ``(load_ts, file_seq)`` order.
    """
    staged = with_keys(landed).drop(*BUSINESS_KEY_COLUMNS)
    return staged.join(files.select("batch_id", "load_ts", "file_seq"), "batch_id", "inner")


def with_business_keys(staged: DataFrame) -> DataFrame:
    """Written stage rows with the business keys that they were written without."""
    return staged.withColumns({bk: H.business_key(bk.replace("bk_", "") + "_id") for bk in BUSINESS_KEY_COLUMNS})


def ready_to_load(staged: DataFrame) -> DataFrame:
    """Written stage rows with all that the vault tables take from them: business keys and change hashes too."""
    return with_hash_diffs(with_business_keys(staged))
