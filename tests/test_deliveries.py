"""Files that are delivered over time: to the stored vault and to the file feed.  All sales are made up."""

import datetime as dt

from salesvault.plans import vault_jobs
from salesvault.sources.extracts import FIELDS, LINES_SCHEMA, MANIFEST_SCHEMA


def line(batch, n, day="1/5/2025", **fields):
    sale = dict(transaction_id=f"T{batch}-{n}", customer_id="C1", customer_name="Ann", product_id="P1", product_name="Pen", price="2.5",
                store_id="S1", store_name="North", quantity="1", transaction_date=day, total_amount="2.5") | fields
    return (batch, f"f{batch}.csv", n, *(sale.get(f) for f in FIELDS))


def batch(b):
    return (b, f"f{b}.csv", dt.date(2025, b, 1), dt.date(2025, b, 28), dt.datetime(2025, b + 1, 2), 17)


def write_tables(spark, folder, batches):
    spark.createDataFrame([batch(b) for b in batches], MANIFEST_SCHEMA).write.mode("overwrite").parquet(f"{folder}/extract_batches.parquet")
    rows = [line(b, n) for b in batches for n in range(3)]
    spark.createDataFrame(rows, LINES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/sale_extract.parquet")


def test_later_deliveries_join_the_stored_vault(spark, tmp_path, monkeypatch):
    tables = str(tmp_path / "tables")
    spark.conf.set(vault_jobs.VAULT_SETTING, str(tmp_path / "vault"))
    try:
        write_tables(spark, tables, [1])
        assert vault_jobs.incremental_load(spark, tables).select("batch_id").distinct().count() == 1
        write_tables(spark, tables, [1, 2])
        assert vault_jobs.incremental_load(spark, tables).select("batch_id").distinct().count() == 2
        commits = vault_jobs.loaded_vault(spark, tables).commits
        # what a later application does: nothing in memory, the folder from the setting
        monkeypatch.setattr(vault_jobs, "_OWN_VAULTS", {})
        assert vault_jobs.fact_transaction_view(spark, tables).count() == 6
        assert vault_jobs.loaded_vault(spark, tables).commits == commits and len(commits) == 2
        spent = vault_jobs.customer_lifetime_value(spark, tables).collect()
        assert [(r.customer_id, r.hash_keys, r.transaction_count, float(r.total_spent)) for r in spent] == [("C1", 1, 6, 15.0)]
    finally:
        spark.conf.unset(vault_jobs.VAULT_SETTING)
