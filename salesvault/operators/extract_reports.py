"""Reports on delivered extract files, before or while they land.

They profile files for the operator, find late, repeated and resent sales and
amount mismatches, and expose the key derivations of the hashed stage.  All
are projections and partial aggregates over the lines; files and keys are
never gathered into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.functions import hashing as H
from salesvault.functions.text import is_marker, normalise, parse_sale_date, strip_spaces, to_amount, unmark
from salesvault.plans.storage import stored
from salesvault.sources.extracts import FIELDS

ENTITIES = (
    ("customer", "customer_id", "customer_name"),
    ("product", "product_id", "product_name"),
    ("store", "store_id", "store_name"),
)


def batch_profile(manifest: DataFrame, lines: DataFrame, acceptance: DataFrame) -> DataFrame:
    """Per file: lines, distinct sales, late lines, and whether it lands."""
    dated = lines.join(manifest.select("batch_id", "period_start"), "batch_id")
    per_file = dated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(~is_marker("transaction_id"), F.col("transaction_id"))).alias("transactions"),
        F.count_if(parse_sale_date("transaction_date") < F.col("period_start")).alias("late_lines"),
    )
    return (
        manifest.select("batch_id", "delivered_at", "layout")
        .join(per_file, "batch_id", "left")
        .join(acceptance, "batch_id", "left")
        .select(
            "batch_id", "delivered_at", "layout",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
            F.coalesce("accepted", F.lit(True)).alias("accepted"),
        )
    )


def file_delivery_lag(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Days from the end of each file's sales period to its arrival, and lines per day of lag.

    The lag is negative for a file that came before its period ended; lines
    per day are null unless the lag is positive.
    """
    counts = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    lag = F.date_diff(F.to_date("delivered_at"), F.col("period_end"))
    return manifest.join(counts, "batch_id", "left").select(
        "batch_id", "period_end", "delivered_at", lag.alias("lag_days"), F.coalesce("lines", F.lit(0)).alias("lines"),
        F.when(lag > 0, F.coalesce("lines", F.lit(0)) / lag).alias("lines_per_lag_day"),
    )


def late_rows(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines dated before the period their file was cut for."""
    d = parse_sale_date("transaction_date")
    return (
        lines.select("batch_id", "line_no", "transaction_id", d.alias("sale_date"))
        .join(manifest.select("batch_id", "period_start"), "batch_id")
        .where(F.col("sale_date") < F.col("period_start"))
        .select("batch_id", "line_no", "transaction_id", "sale_date",
                F.datediff("period_start", "sale_date").cast("int").alias("days_late"))
    )


def lapsed_customers(lines: DataFrame, before: str) -> DataFrame:
    """``customer``: normalised ids of customers whose latest dated sale lies before a day."""
    return (
        lines.select(normalise(unmark("customer_id")).alias("customer"), parse_sale_date("transaction_date").alias("day"))
        .where(F.col("customer").isNotNull())
        .groupBy("customer").agg(F.max("day").alias("last"))
        .where(F.col("last") < F.lit(before).cast("date"))
        .select("customer")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Groups of byte-identical lines within one file (null equal to null).

    A short hash finds the few lines that can have a copy; only these are compared whole.
    """
    line = F.xxhash64("batch_id", *FIELDS).alias("line")
    hashes = lines.select(line).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    likely = stored(hashes.where("n > 1").select("line"), "repeated_line_hashes")
    return (
        lines.select("*", line).join(likely, "line", "left_semi").groupBy("batch_id", *FIELDS)
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("batch_id", "first_line_no", "transaction_id", "copies")
    )


def resent_transactions(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Sales delivered in several files, and whether a resend changed them."""
    rows = landed.where(F.col("transaction_id").isNotNull()).join(
        manifest.select("batch_id", "delivered_at"), "batch_id"
    )
    version = F.struct("quantity", "transaction_date", "total_amount", "cost", "profit", "store_id")
    return rows.groupBy("transaction_id").agg(
        F.count_distinct("batch_id").alias("files"),
        F.min(F.struct("delivered_at", "batch_id"))["batch_id"].alias("first_batch_id"),
        F.count_distinct(version).alias("versions"),
        (F.count_distinct("total_amount") > 1).alias("amended"),
    ).where(F.col("files") >= 2)


def amount_mismatch(landed: DataFrame) -> DataFrame:
    """Sales whose total differs from price times quantity by more than half a cent."""
    qty = strip_spaces("quantity")
    considered = landed.where(
        F.col("price").isNotNull() & F.col("total_amount").isNotNull() & qty.rlike(r"^[0-9]+(\.0)?\z")
    )
    units = F.regexp_extract(qty, r"^([0-9]+)", 1)
    # Twelve decimals times twelve digits is exact; only larger numbers are rounded before they are multiplied.
    exact = F.col("price").try_cast("decimal(25,12)") * units.try_cast("decimal(12,0)")
    rough = F.try_multiply(F.col("price").try_cast("decimal(38,10)"), units.try_cast("decimal(20,0)"))
    expected = F.coalesce(exact.try_cast("decimal(18,2)"), rough.try_cast("decimal(18,2)"))
    total = to_amount("total_amount", "decimal(38,10)")
    return (
        considered.select("batch_id", "line_no", "transaction_id", expected.alias("expected"), total.alias("total"))
        .where(F.abs(F.col("total") - F.col("expected")) > F.lit(Decimal("0.005")))
        .select(
            "batch_id", "line_no", "transaction_id", "expected",
            F.col("total").cast("decimal(18,2)").alias("total_amount"),
            (F.col("total") - F.col("expected")).cast("decimal(18,2)").alias("difference"),
        )
    )


def _unpivoted(landed: DataFrame, **columns: tuple[str, ...]) -> DataFrame:
    """Distinct rows of one entity each, from one pass over the lines; ``columns`` maps names to a field per entity."""
    names = [e for e, _, _ in ENTITIES] + ["transaction"]
    rows = [F.struct(F.lit(e).alias("entity"), *(F.col(f).alias(c) for c, f in zip(columns, fields)))
            for e, *fields in zip(names, *columns.values())]
    return landed.select(F.inline(F.array(*rows))).distinct()


def business_keys(landed: DataFrame) -> DataFrame:
    ids = _unpivoted(landed, raw_id=(*(i for _, i, _ in ENTITIES), "transaction_id"))
    return ids.where(F.col("raw_id").isNotNull()).withColumn("bk", H.business_key("raw_id"))


def _entity_pairs(landed: DataFrame) -> DataFrame:
    return _unpivoted(landed, raw_id=tuple(i for _, i, _ in ENTITIES), raw_name=tuple(n for _, _, n in ENTITIES))


def entity_hash_keys(landed: DataFrame) -> DataFrame:
    return _entity_pairs(landed).withColumn("hk", H.entity_hash_key("raw_id", "raw_name"))


def hash_key_collisions(landed: DataFrame) -> DataFrame:
    pairs = _entity_pairs(landed).select(
        "entity",
        H.entity_hash_key("raw_id", "raw_name").alias("hk"),
        F.coalesce(normalise("raw_id"), F.lit("")).alias("n_id"),
        F.coalesce(normalise("raw_name"), F.lit("")).alias("n_name"),
    )
    return (
        pairs.groupBy("entity", "hk")
        .agg(F.count_distinct("n_id", "n_name").alias("pairs"))
        .where(F.col("pairs") >= 2)
    )


def transaction_hash_keys(landed: DataFrame) -> DataFrame:
    return landed.select("batch_id", "line_no", H.transaction_hash_key().alias("hk_transaction"))


def hash_diffs(staged: DataFrame) -> DataFrame:
    return staged.select("batch_id", "line_no", "hd_customer", "hd_product", "hd_store", "hd_transaction")
