"""A store branched from a loaded vault equals a vault loaded again from scratch."""

from __future__ import annotations

import os
from collections import Counter

from salesvault.plans import vault_jobs
from salesvault.plans.model import VAULT_TABLES
from salesvault.plans.storage import VaultStore, shared_root
from salesvault.sources.extracts import read_raw_csv_lines


def test_csv_load_on_branch_equals_fresh_vault(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    raw = read_raw_csv_lines(spark, folder)
    parent = vault_jobs.loaded_vault(spark, folder).store
    before = {t: Counter(parent.table(t).collect()) for t in VAULT_TABLES}

    branch = VaultStore(spark, shared_root(spark, "branch"), parent=parent)
    got_report = Counter(vault_jobs.load_csv_files(branch, raw).collect())
    fresh = vault_jobs.load_vault(spark, folder, shared_root(spark, "fresh"))
    want_report = Counter(vault_jobs.load_csv_files(fresh, raw).collect())
    assert got_report == want_report
    for t in VAULT_TABLES:
        assert Counter(branch.table(t).collect()) == Counter(fresh.table(t).collect())
        assert Counter(parent.table(t).collect()) == before[t]


def test_load_batch_from_csv_files(spark, tmp_path):
    # Made-up sales lines for the test, in two delivery files.
    header = ("TransactionID,CustomerID,CustomerName,Email,Phone,ProductID,ProductName,Category,Price,StoreID,"
              "StoreName,Location,Quantity,TransactionDate,TotalAmount,Cost,Profit")
    (tmp_path / "a.csv").write_text(header + "\r\nT1,C1,Ann Lee,ann@example.com,5550001,P1,Mug,Kitchen,10,"
                                    "S1,Main,Town,1,1/2/2025,10.00,4.00,6.00\r\n")
    (tmp_path / "b.csv").write_text(header + "\nT2,C1,Ann Lee,ann@example.org,5550001,P1,Mug,Kitchen,10,"
                                    "S1,Main,Town,2,1/3/2025,20.00,8.00,12.00\n")
    root = shared_root(spark, "batch")
    report = vault_jobs.load_batch(spark, str(tmp_path / "*.csv"), root, "2025-02-01 00:00:00")
    rows = {(os.path.basename(r.source_file), r.table_name): (r.rows_inserted, r.rows_closed)
            for r in report.collect()}
    assert rows[("a.csv", "sat_customer")] == (1, 0)
    assert rows[("b.csv", "sat_customer")] == (1, 1)
    assert rows[("b.csv", "hub_customer")] == (0, 0)
    store = VaultStore(spark, root)
    assert store.table("link_transaction").count() == 2
    assert spark.table("fact_transaction_view").count() == 2


def test_compaction_keeps_contents_and_later_loads(spark, data_dir):
    """Per-file commits, then a compaction, then more loads: same tables as without it."""
    from pyspark.sql import functions as F

    from salesvault.plans.loader import VaultLoader, extract_files
    from salesvault.sources.extracts import read_manifest, read_sale_lines

    folder = os.path.join(data_dir, "sf0.001")
    files = extract_files(read_manifest(spark, folder))
    lines = read_sale_lines(spark, folder)
    order = [r.batch_id for r in files.orderBy("load_ts", "file_seq").collect()]
    first = files.where(F.col("batch_id").isin(order[:3]))

    store = VaultStore(spark, shared_root(spark, "compact"))
    VaultLoader(store).load_files(lines, first, one_file_per_commit=True)
    before = {t: Counter(store.table(t).collect()) for t in VAULT_TABLES}
    store.compact()
    assert {t: Counter(store.table(t).collect()) for t in VAULT_TABLES} == before
    VaultLoader(store).load_files(lines, files)

    plain = VaultStore(spark, shared_root(spark, "plain"))
    VaultLoader(plain).load_files(lines, files)
    for t in VAULT_TABLES:
        assert Counter(store.table(t).collect()) == Counter(plain.table(t).collect())


def test_a_small_load_writes_no_snapshot(spark, tmp_path):
    """Unchanged rows carry over until changes add up; the tables are the same either way.  All sales are made up."""
    import datetime as dt

    from salesvault.plans import storage
    from salesvault.plans.loader import VaultLoader
    from salesvault.sources.extracts import FIELDS, LINES_SCHEMA

    def line(batch, n, **changes):
        sale = {"transaction_id": f"T{n}", "customer_id": f"C{n}", "customer_name": "Ann", "product_id": "P1", "price": "2", "quantity": "1"} | changes
        return (batch, "f", n, *(sale.get(f) for f in FIELDS))

    rows = [line(1, n) for n in range(100)] + [line(1, 100, transaction_id=None)]
    rows += [line(2, 3, email="new@example.com", quantity="2"), line(2, 101, transaction_id=None, quantity="7")]
    rows += [line(3, 3, quantity="3"), line(3, 4, email="a@example.com")]
    rows += [line(4, n, quantity="9") for n in range(60)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    files = spark.createDataFrame([(b, "f", dt.datetime(2025, 1, b), b, 17) for b in (1, 2, 3, 4)],
                                  "batch_id long, source_file string, load_ts timestamp_ntz, file_seq long, layout int")
    stepwise, once = VaultStore(spark, str(tmp_path / "steps")), VaultStore(spark, str(tmp_path / "once"))
    VaultLoader(stepwise).load_files(lines, files, one_file_per_commit=True)
    VaultLoader(once).load_files(lines, files)
    commits = [c for _, c in stepwise.commits()]
    written = {name: [os.path.isdir(stepwise.part_path(name, c, "active")) for c in commits] for name in ("sat_customer", "sat_transaction")}
    assert written == {"sat_customer": [True, False, False, True], "sat_transaction": [True, False, False, True]}
    for t in VAULT_TABLES:
        assert Counter(stepwise.table(t).collect()) == Counter(once.table(t).collect())
    upto = stepwise.commits()[:3]
    third = VaultStore(spark, str(tmp_path / "third"))
    VaultLoader(third).load_files(lines, files.where("batch_id < 4"))
    assert Counter(stepwise.active("sat_transaction", upto).collect()) == Counter(third.active("sat_transaction").collect())
    assert storage.SNAPSHOT_SHARE < 0.6


def test_history_file_of_many_blocks_fills_a_new_warehouse(spark, tmp_path):
    """One CSV file read in many blocks; a malformed one leaves nothing behind.  All sales are made up."""
    from salesvault.sources.extracts import FIELDS

    header = ",".join(FIELDS)
    row = lambda n: f'T{n},C{n % 7},"Lee,\n""Ann"" {n % 7}",NA,NA,P{n % 3},Pen,Office,2.5,S1,Main,Town,{n % 5 + 1},1/{n % 28 + 1}/2025,2.50,1.00,1.50'
    (tmp_path / "good.csv").write_text("\n".join([header, *(row(n) for n in range(500)), row(0)]) + "\n")
    (tmp_path / "bad.csv").write_text("\n".join([header, row(1), '"never closed' + row(2), *(row(n) for n in range(3, 300))]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        load = lambda name: {r.table_name: (r.row_count, r.active_count) for r in vault_jobs.load_history(
            spark, str(tmp_path / f"{name}.csv"), str(tmp_path / name), "2026-03-01 00:00:00").collect()}
        good, bad, again = load("good"), load("bad"), load("good")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert good == again == {
        "landing": (501, 501), "hashed_stage": (501, 501), "hub_customer": (7, 7), "hub_product": (3, 3), "hub_store": (1, 1),
        "link_transaction": (500, 500), "sat_customer": (7, 7), "sat_product": (3, 3), "sat_store": (1, 1), "sat_transaction": (500, 500),
    }
    assert set(bad) == set(good) and set(bad.values()) == {(0, 0)}
