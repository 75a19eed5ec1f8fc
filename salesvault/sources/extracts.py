"""Readers for the delivered sales extracts.

An extract delivery consists of a manifest (one row per file: id, name, the
sales period it was cut for, arrival time, column layout) and the data lines
of those files with every field as delivered text.  A third table holds raw
CSV lines of files that have not been landed yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seventeen fields of an extract line, in file order.
FIELDS = (
    "transaction_id",
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "product_id",
    "product_name",
    "category",
    "price",
    "store_id",
    "store_name",
    "location",
    "quantity",
    "transaction_date",
    "total_amount",
    "cost",
    "profit",
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("layout", T.IntegerType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(f, T.StringType()) for f in FIELDS]
)

# Lines as they land: phone and price typed, the other fields as text.
LANDED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f, T.LongType() if f == "phone" else T.DoubleType() if f == "price" else T.StringType()) for f in FIELDS]
)

RAW_CSV_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _table(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_manifest(spark: SparkSession, base: str) -> DataFrame:
    """One row per delivered extract file."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_table(base, "extract_batches"))


def read_sale_lines(spark: SparkSession, base: str) -> DataFrame:
    """Data lines of the delivered files, every field as delivered text.

    A line occurs once, identified by ``(batch_id, line_no)``.
    """
    return spark.read.schema(LINES_SCHEMA).parquet(_table(base, "sale_extract"))


def read_raw_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Physical lines of raw CSV files waiting to be landed."""
    return spark.read.schema(RAW_CSV_SCHEMA).parquet(_table(base, "extract_lines"))
