"""Jobs over delivered extract files: landing, rejects, profiles, keys.

Each job takes a Spark session and the folder holding the extract tables
(``extract_batches``, ``sale_extract``, ``extract_lines``).  Delivered lines are
checked once and kept as a landing table, which all jobs over landed rows read;
``land_extract_rows``, ``hashed_stage`` and ``land_extract_csv`` write their
tables anew, and the other jobs add files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvault.operators import extract_reports as R
from salesvault.plans.landing_tables import LandingTables, delivered_csv, delivered_extracts
from salesvault.plans.stage import KEY_COLUMNS
from salesvault.sources import landing as L
from salesvault.sources.extracts import FIELDS, read_manifest, read_sale_lines


def landed_rows(spark: SparkSession, base: str) -> DataFrame:
    return delivered_extracts(spark, base).landed()


def land_extract_rows(spark: SparkSession, base: str) -> DataFrame:
    """Writes the landing table anew; its rows of accepted files, typed and with null markers as nulls."""
    return delivered_extracts(spark, base, replace=True).landed()


def landing_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Each invalid line with the first field and rule it breaks."""
    return L.landing_rejects(read_sale_lines(spark, base))


def null_marker_profile(spark: SparkSession, base: str) -> DataFrame:
    """True nulls and null markers per field, to size the cleanup."""
    return L.null_marker_profile(read_sale_lines(spark, base))


def batch_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: lines, sales, late lines, and whether it lands."""
    manifest = read_manifest(spark, base)
    lines = read_sale_lines(spark, base)
    files = delivered_extracts(spark, base).files()
    return R.batch_profile(manifest, lines, files.select("batch_id", (F.col("status") != "rejected").alias("accepted")))


def file_delivery_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: days from the end of its sales period to its arrival."""
    return R.file_delivery_lag(read_manifest(spark, base), read_sale_lines(spark, base))


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Sales dated before the period their file was cut for."""
    return R.late_rows(read_manifest(spark, base), read_sale_lines(spark, base))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines repeated verbatim inside one file."""
    return R.repeated_lines(read_sale_lines(spark, base))


def resent_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Sales sent in several files, and whether the resend changed them."""
    return R.resent_transactions(landed_rows(spark, base), read_manifest(spark, base))


def amount_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Landed sales whose total is not price times quantity."""
    return R.amount_mismatch(landed_rows(spark, base))


def business_keys(spark: SparkSession, base: str) -> DataFrame:
    """Business key of every landed customer, product, store and sale id."""
    return R.business_keys(landed_rows(spark, base))


def entity_hash_keys(spark: SparkSession, base: str) -> DataFrame:
    """Hash key of every landed (id, name) version of customers, products, stores."""
    return R.entity_hash_keys(landed_rows(spark, base))


def transaction_hash_key(spark: SparkSession, base: str) -> DataFrame:
    """Hash key of every landed sale, from its id and delivered measures."""
    return R.transaction_hash_keys(landed_rows(spark, base))


def hash_diffs(spark: SparkSession, base: str) -> DataFrame:
    """Change fingerprints of every landed row for the four histories."""
    return R.hash_diffs(delivered_extracts(spark, base).staged())


def hashed_stage(spark: SparkSession, base: str) -> DataFrame:
    """Writes the hashed stage anew; its 25 columns for every landed row."""
    return delivered_extracts(spark, base).staged(replace=True).select("batch_id", "line_no", *FIELDS, *KEY_COLUMNS)


def hash_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Hash keys reached by different normalised (id, name) pairs."""
    return R.hash_key_collisions(landed_rows(spark, base))


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of rejected files with the reason of each invalid one."""
    tables = delivered_extracts(spark, base)
    rejected = tables.files().where(F.col("status") == "rejected").select("batch_id")
    why = tables.checked().join(rejected, "batch_id", "left_semi").select("batch_id", "line_no", "failed_field", "failed_reason")
    return read_sale_lines(spark, base).join(rejected, "batch_id", "left_semi").join(why, ["batch_id", "line_no"])


def _named(rows: DataFrame, tables: LandingTables) -> DataFrame:
    """``rows`` with the name of their file in place of its number, and records in place of lines."""
    names = tables.files().select("batch_id", "source_file")
    return rows.join(names, "batch_id").withColumnRenamed("line_no", "record_no")


def land_extract_csv(spark: SparkSession, base: str) -> DataFrame:
    """Writes the landing table of the raw CSV files anew; its rows of files that pass every check."""
    tables = delivered_csv(spark, base, replace=True)
    return _named(tables.landed(), tables).select("source_file", "record_no", *FIELDS)


def csv_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Each raw CSV file that cannot land, with its first bad record and why."""
    tables = delivered_csv(spark, base)
    bad = _named(tables.checked().where(F.col("failed_reason").isNotNull()), tables)
    first = F.min(F.struct("record_no", "failed_reason")).alias("first")
    return bad.groupBy("source_file").agg(first).select("source_file", "first.record_no", F.col("first.failed_reason").alias("reason"))
