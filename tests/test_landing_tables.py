"""Landing, quarantine and hashed stage as written tables: replaced as a whole, and added to by later files.  All sales are made up."""

import datetime as dt

import pytest

from salesvault.plans import extract_jobs
from salesvault.sources.extracts import FIELDS, LINES_SCHEMA, MANIFEST_SCHEMA


def sale(n, **changes):
    return dict(transaction_id=f"T{n}", customer_id="C1", customer_name="Ann", price="2.5", quantity="1", total_amount="2.5") | changes


def write(spark, folder, batches, price="2.5"):
    """Three sales per file; those of file 2 have a broken phone in one line."""
    manifest = [(b, f"f{b}.csv", dt.date(2025, 1, 1), dt.date(2025, 1, 28), dt.datetime(2025, 2, b), 17) for b in batches]
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).write.mode("overwrite").parquet(f"{folder}/extract_batches.parquet")
    lines = [(b, f"f{b}.csv", n, sale(n, price=price, phone="12-3" if (b, n) == (2, 1) else None)) for b in batches for n in range(3)]
    rows = [(*head, *(fields.get(f) for f in FIELDS)) for *head, fields in lines]
    spark.createDataFrame(rows, LINES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/sale_extract.parquet")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


def keys(df):
    return sorted((r.batch_id, r.line_no) for r in df.collect())


def test_no_deliveries(spark, folder):
    spark.createDataFrame([], MANIFEST_SCHEMA).write.parquet(f"{folder}/extract_batches.parquet")
    spark.createDataFrame([], LINES_SCHEMA).write.parquet(f"{folder}/sale_extract.parquet")
    assert extract_jobs.land_extract_rows(spark, folder).count() == extract_jobs.hashed_stage(spark, folder).count() == 0
    assert extract_jobs.business_keys(spark, folder).count() == 0
