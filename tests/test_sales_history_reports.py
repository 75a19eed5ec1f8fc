"""Reports over vault history against reference SQL, and the laws of feeds and vaults made from another vault."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest
from tests.test_reference_sql import canon
from salesvault.operators.sales_analysis import store_revenue_forecast
from salesvault.plans import change_feed, reference_sql, vault_jobs
from salesvault.plans.model import VAULT_TABLES


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def vault(spark, tables):
    return vault_jobs.loaded_vault(spark, tables)


@pytest.fixture(scope="module")
def database(vault):
    con = duckdb.connect()
    for name in (*VAULT_TABLES, "fact_transaction_view"):
        rows = vault.fact() if name == "fact_transaction_view" else vault.table(name)
        con.register("rows", rows.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
    return con


@pytest.mark.parametrize("name", ["sales_as_recorded", "product_price_changes", "products_bought_together"])
def test_report_matches_reference_sql(spark, tables, database, name):
    got = getattr(vault_jobs, name)(spark, tables)
    want = database.sql(f"SELECT {', '.join(got.columns)} FROM ({getattr(reference_sql, name.upper())})").fetchall()
    assert want and canon(got.collect()) == canon(want)


def test_feed_replays_to_the_fact_and_adds_each_file_once(spark, tables, vault):
    files = [r.batch_id for r in vault.store.log().select("batch_id", "load_ts", "file_seq").distinct().orderBy("load_ts", "file_seq").collect()]
    changes = change_feed.fact_change_feed(spark, tables).collect()
    fact = Counter()
    for batch in files:
        for row in (r for r in changes if r.batch_id == batch):
            fact[tuple(row)[2:]] += 1 if row.change == "added" else -1
        assert min(fact.values()) >= 0
    assert +fact == Counter(map(tuple, vault.fact().collect()))
    assert len({(r.batch_id, r[2:]) for r in changes}) == len({(r.batch_id, r.change, r[2:]) for r in changes})
    assert Counter(change_feed.fact_change_feed(spark, tables).collect()) == Counter(changes)


def test_forecast_weighs_recent_months_and_reports_its_error(spark):
    sale = lambda store, day, amount: ("T", "h", "c", "p", store, day, amount)
    rows = [sale("steady", f"{m}/3/2025", 100) for m in range(1, 13)] + [sale("rising", f"{m}/3/2025", 100 * m) for m in range(1, 13)]
    rows += [sale("new", "12/9/2025", 50), sale("new", "1/1/2099", 9), sale("new", "soon", 9), sale("new", "12/9/2025", None)]
    fact = spark.createDataFrame(
        rows, "transaction_id string, hk_transaction string, hk_customer string, hk_product string, hk_store string, "
        "transaction_date string, total_amount int")
    found = store_revenue_forecast(fact, dt.date(2025, 12, 1)).collect()
    assert {r.month for r in found} == {dt.date(2026, m, 1) for m in (1, 2, 3)} and len(found) == 9
    by_store = {r.hk_store: r for r in found}
    assert (by_store["steady"].expected_revenue, by_store["steady"].usual_error) == (100, 0)
    assert 1000 < by_store["rising"].expected_revenue < 1200 and by_store["rising"].usual_error > 100
    assert (by_store["new"].expected_revenue, by_store["new"].usual_error) == (50, None)
