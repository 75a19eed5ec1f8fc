"""The stored vault and its marts against a file-by-file replay in DuckDB.

The replay applies every accepted file in delivery order with literal SQL:
insert-if-absent for hubs and the link, then for each satellite an UPDATE
closing changed versions and an INSERT of the new ones, exactly as the rule
is stated.  Marts are then plain SQL over the replayed tables.  The Spark
vault, loaded in one pass, must hold the same rows.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from salesvault.plans import vault_jobs
from salesvault.plans.reference_sql import KEYED_CTE
from tests.test_reference_sql import canon

TABLES = ("extract_batches", "sale_extract")

STAGE = "WITH " + KEYED_CTE + """
SELECT k.*, b.delivered_at AS load_ts,
  md5(concat_ws('', hk_customer, lower(trim(customer_name)), lower(trim(email)), CAST(phone AS VARCHAR))) AS hd_customer,
  md5(concat_ws('', hk_product, lower(trim(product_name)), lower(trim(category)),
                regexp_replace(CAST(price AS VARCHAR), '\\.0$', ''))) AS hd_product,
  md5(concat_ws('', hk_store, lower(trim(store_name)), lower(trim(location)))) AS hd_store,
  md5(concat_ws('', hk_transaction, transaction_id, quantity, regexp_replace(CAST(price AS VARCHAR), '\\.0$', ''),
                transaction_date, trim(total_amount), trim(cost), trim(profit))) AS hd_transaction
FROM keyed k JOIN extract_batches b ON b.batch_id = k.batch_id
"""

DDL = """
CREATE TABLE hub_customer (bk_customer VARCHAR, hk_customer VARCHAR, customer_id VARCHAR, load_date TIMESTAMP);
CREATE TABLE hub_product (bk_product VARCHAR, hk_product VARCHAR, product_id VARCHAR, load_date TIMESTAMP);
CREATE TABLE hub_store (bk_store VARCHAR, hk_store VARCHAR, store_id VARCHAR, load_date TIMESTAMP);
CREATE TABLE link_transaction (bk_transaction VARCHAR, hk_transaction VARCHAR, hk_customer VARCHAR,
  hk_product VARCHAR, hk_store VARCHAR, load_date TIMESTAMP);
CREATE TABLE sat_customer (hk_customer VARCHAR, customer_name VARCHAR, email VARCHAR, phone VARCHAR,
  is_actived BOOLEAN, load_date TIMESTAMP, end_date TIMESTAMP, hash_diff VARCHAR);
CREATE TABLE sat_product (hk_product VARCHAR, product_name VARCHAR, category VARCHAR, price DECIMAL(10,2),
  is_actived BOOLEAN, load_date TIMESTAMP, end_date TIMESTAMP, hash_diff VARCHAR);
CREATE TABLE sat_store (hk_store VARCHAR, store_name VARCHAR, location VARCHAR,
  is_actived BOOLEAN, load_date TIMESTAMP, end_date TIMESTAMP, hash_diff VARCHAR);
CREATE TABLE sat_transaction (hk_transaction VARCHAR, transaction_id VARCHAR, quantity VARCHAR,
  price DECIMAL(18,2), transaction_date VARCHAR, total_amount DECIMAL(18,2), cost DECIMAL(18,2),
  profit DECIMAL(18,2), is_actived BOOLEAN, load_date TIMESTAMP, end_date TIMESTAMP, hash_diff VARCHAR);
"""


def hub_insert(table, bk, hk, raw):
    return f"""
INSERT INTO {table}
SELECT {bk}, {hk}, {raw}, $ts FROM (
  SELECT {bk}, {hk}, {raw},
    row_number() OVER (PARTITION BY {hk} ORDER BY {bk} ASC NULLS FIRST, {raw} ASC NULLS FIRST) AS r
  FROM s) t
WHERE r = 1 AND {hk} NOT IN (SELECT {hk} FROM {table})
"""


def sat_steps(table, hk, close_key, cols, hd):
    select_cols = ", ".join(cols)
    return [
        f"""UPDATE {table} SET is_actived = false, end_date = $ts
            WHERE is_actived AND EXISTS (SELECT 1 FROM s WHERE s.{close_key} = {table}.{close_key}
                                         AND s.{hd} <> {table}.hash_diff)""",
        f"""INSERT INTO {table}
            SELECT DISTINCT {select_cols}, true, $ts, NULL, s.{hd} FROM s
            WHERE NOT EXISTS (SELECT 1 FROM {table} v WHERE v.is_actived AND v.{hk} = s.{hk}
                              AND v.hash_diff = s.{hd})""",
    ]


def amount(c):
    return f"CAST(trim({c}) AS DECIMAL(18,2))"


STEPS = [
    hub_insert("hub_customer", "bk_customer", "hk_customer", "customer_id"),
    hub_insert("hub_product", "bk_product", "hk_product", "product_id"),
    hub_insert("hub_store", "bk_store", "hk_store", "store_id"),
    """INSERT INTO link_transaction
       SELECT bk_transaction, hk_transaction, hk_customer, hk_product, hk_store, $ts FROM (
         SELECT *, row_number() OVER (PARTITION BY hk_transaction ORDER BY bk_transaction ASC NULLS FIRST,
                                      hk_customer, hk_product, hk_store) AS r FROM s) t
       WHERE r = 1 AND hk_transaction NOT IN (SELECT hk_transaction FROM link_transaction)""",
    *sat_steps("sat_customer", "hk_customer", "hk_customer",
               ["s.hk_customer", "s.customer_name", "s.email", "CAST(s.phone AS VARCHAR)"], "hd_customer"),
    *sat_steps("sat_product", "hk_product", "hk_product",
               ["s.hk_product", "s.product_name", "s.category",
                "CAST(CAST(s.price AS VARCHAR) AS DECIMAL(10,2))"], "hd_product"),
    *sat_steps("sat_store", "hk_store", "hk_store", ["s.hk_store", "s.store_name", "s.location"], "hd_store"),
    *sat_steps("sat_transaction", "hk_transaction", "transaction_id",
               ["s.hk_transaction", "s.transaction_id", "s.quantity",
                "CAST(CAST(s.price AS VARCHAR) AS DECIMAL(18,2))", "s.transaction_date",
                amount("s.total_amount"), amount("s.cost"), amount("s.profit")], "hd_transaction"),
]

SALE_DATE_MACRO = """CREATE OR REPLACE MACRO sale_date(d) AS CAST(CASE
  WHEN regexp_full_match(trim(d), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(d), '%m/%d/%Y')
  WHEN regexp_full_match(trim(d), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(d), '%Y-%m-%d') END AS DATE)"""

MART_SQL = {
    "dim_customer_view": """SELECT DISTINCT h.hk_customer, h.customer_id, s.customer_name FROM hub_customer h
        JOIN sat_customer s ON s.hk_customer = h.hk_customer WHERE s.is_actived""",
    "dim_store_view": """SELECT DISTINCT h.hk_store, h.store_id, s.store_name FROM hub_store h
        JOIN sat_store s ON s.hk_store = h.hk_store WHERE s.is_actived""",
    "dim_product_view": """SELECT DISTINCT h.hk_product, h.product_id, s.product_name, s.category, s.price
        FROM hub_product h JOIN sat_product s ON s.hk_product = h.hk_product WHERE s.is_actived""",
    "fact_transaction_view": """CREATE OR REPLACE VIEW fact AS SELECT s.transaction_id, l.hk_transaction,
        l.hk_customer, l.hk_product, l.hk_store, s.transaction_date, s.total_amount, s.cost, s.profit
        FROM link_transaction l JOIN sat_transaction s ON s.hk_transaction = l.hk_transaction
        WHERE s.is_actived; SELECT * FROM fact""",
    "fact_customer_text_dates": """SELECT hk_customer, customer_id, customer_name, count(transaction_id),
        sum(total_amount), min(transaction_date), max(transaction_date) FROM (
          SELECT DISTINCT f.hk_customer, f.transaction_id, h.customer_id, c.customer_name, f.total_amount,
            f.transaction_date FROM fact f JOIN sat_customer c ON c.hk_customer = f.hk_customer AND c.is_actived
          JOIN hub_customer h ON h.hk_customer = f.hk_customer) t GROUP BY 1, 2, 3""",
    "fact_customer_store_view": """SELECT f.hk_store, s.store_name, f.transaction_date,
        count(DISTINCT f.hk_customer) FROM fact f JOIN sat_store s ON s.hk_store = f.hk_store AND s.is_actived
        GROUP BY 1, 2, 3""",
    "fact_product_cost_profit": """SELECT DISTINCT s.transaction_id, l.hk_store, l.hk_product, st.store_name,
        p.product_name, p.category, s.total_amount, s.cost, s.profit
        FROM link_transaction l JOIN sat_transaction s ON s.hk_transaction = l.hk_transaction AND s.is_actived
        JOIN sat_product p ON p.hk_product = l.hk_product AND p.is_actived
        JOIN sat_store st ON st.hk_store = l.hk_store AND st.is_actived""",
    "track_store_customer": """SELECT s.store_name, CAST(date_trunc('month', CAST(CASE
          WHEN regexp_full_match(trim(f.transaction_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(trim(f.transaction_date), '%m/%d/%Y')
          WHEN regexp_full_match(trim(f.transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(f.transaction_date), '%Y-%m-%d') END AS DATE)) AS TIMESTAMP) AS m,
        count(DISTINCT f.hk_customer) FROM fact f JOIN sat_store s ON s.hk_store = f.hk_store GROUP BY 1, 2""",
    "loss_making_sales": """SELECT hk_store, count(*), sum(profit), min(profit) FROM fact WHERE profit < 0
        GROUP BY 1""",
    "customer_store_switching": """WITH per AS (SELECT hk_customer, hk_store, count(*) AS n FROM fact GROUP BY 1, 2)
        SELECT hk_customer, count(*), sum(n), arg_min(hk_store, (-n, hk_store)),
          max(n) / sum(n) FROM per GROUP BY 1""",
    "amended_transactions": """SELECT transaction_id, count(DISTINCT hk_transaction), count(*),
        count(*) FILTER (WHERE is_actived) FROM sat_transaction WHERE transaction_id IS NOT NULL GROUP BY 1
        HAVING count(DISTINCT hk_transaction) >= 2""",
    "product_price_history": """SELECT h.product_id, s.hk_product, s.product_name, s.category, s.price,
        s.load_date, s.end_date, s.is_actived FROM sat_product s JOIN hub_product h ON h.hk_product = s.hk_product""",
    "fact_customer_view": """SELECT hk_customer, customer_id, customer_name, count(transaction_id), sum(total_amount),
        arg_min(transaction_date, (sale_date(transaction_date), transaction_date))
          FILTER (WHERE sale_date(transaction_date) IS NOT NULL),
        arg_max(transaction_date, (sale_date(transaction_date), transaction_date))
          FILTER (WHERE sale_date(transaction_date) IS NOT NULL)
        FROM (SELECT DISTINCT f.hk_customer, f.transaction_id, h.customer_id, c.customer_name, f.total_amount,
            f.transaction_date FROM fact f JOIN sat_customer c ON c.hk_customer = f.hk_customer AND c.is_actived
          JOIN hub_customer h ON h.hk_customer = f.hk_customer) t GROUP BY 1, 2, 3""",
    "fact_customer_behavior": """SELECT DISTINCT f.transaction_id, f.hk_customer, d.customer_id, d.customer_name,
        st.store_name, p.product_name, f.total_amount FROM fact f
        JOIN (SELECT DISTINCT h.hk_customer, h.customer_id, c.customer_name FROM hub_customer h
              JOIN sat_customer c ON c.hk_customer = h.hk_customer WHERE c.is_actived) d ON d.hk_customer = f.hk_customer
        JOIN (SELECT DISTINCT h.hk_store, s.store_name FROM hub_store h JOIN sat_store s ON s.hk_store = h.hk_store
              WHERE s.is_actived) st ON st.hk_store = f.hk_store
        JOIN (SELECT DISTINCT h.hk_product, s.product_name FROM hub_product h
              JOIN sat_product s ON s.hk_product = h.hk_product WHERE s.is_actived) p ON p.hk_product = f.hk_product""",
    "customer_monthly_spend": """SELECT hk_customer, CAST(date_trunc('month', sale_date(transaction_date)) AS DATE) AS m,
        count(*), sum(total_amount) FROM fact WHERE sale_date(transaction_date) IS NOT NULL GROUP BY 1, 2""",
    "store_daily_revenue": """SELECT hk_store, sale_date(transaction_date) AS d, count(*), sum(total_amount),
        sum(cost), sum(profit) FROM fact WHERE d IS NOT NULL GROUP BY 1, 2""",
    "category_month_profit": """SELECT p.category, CAST(date_trunc('month', sale_date(f.transaction_date)) AS DATE) AS m,
        sum(f.total_amount) AS r, sum(f.cost), sum(f.profit) AS pr,
        CASE WHEN sum(f.total_amount) <> 0 THEN CAST(sum(f.profit) AS DOUBLE) / CAST(sum(f.total_amount) AS DOUBLE) END
        FROM fact f JOIN (SELECT DISTINCT h.hk_product, h.product_id, s.product_name, s.category, s.price
             FROM hub_product h JOIN sat_product s ON s.hk_product = h.hk_product WHERE s.is_actived) p
          ON p.hk_product = f.hk_product
        WHERE sale_date(f.transaction_date) IS NOT NULL GROUP BY 1, 2""",
    "store_month_revenue_rank": """SELECT m, hk_store, r, rank() OVER (PARTITION BY m ORDER BY r DESC NULLS LAST)
        FROM (SELECT CAST(date_trunc('month', sale_date(transaction_date)) AS DATE) AS m, hk_store, sum(total_amount) AS r
              FROM fact WHERE sale_date(transaction_date) IS NOT NULL GROUP BY 1, 2) t""",
    "store_daily_running_total": """SELECT hk_store, d, r, sum(r) OVER (PARTITION BY hk_store ORDER BY d)
        FROM (SELECT hk_store, sale_date(transaction_date) AS d, sum(COALESCE(total_amount, 0)) AS r
              FROM fact WHERE sale_date(transaction_date) IS NOT NULL GROUP BY 1, 2) t""",
    "new_vs_returning_customers": """WITH cm AS (SELECT DISTINCT hk_customer,
          CAST(date_trunc('month', sale_date(transaction_date)) AS DATE) AS m FROM fact WHERE sale_date(transaction_date) IS NOT NULL),
        f AS (SELECT hk_customer, min(m) AS fm FROM cm GROUP BY 1)
        SELECT m, count(*), count(*) FILTER (WHERE m = fm), count(*) FILTER (WHERE m <> fm)
        FROM cm JOIN f USING (hk_customer) GROUP BY 1""",
    "customer_cohort_retention": """WITH cm AS (SELECT DISTINCT hk_customer,
          CAST(date_trunc('month', sale_date(transaction_date)) AS DATE) AS m FROM fact WHERE sale_date(transaction_date) IS NOT NULL),
        f AS (SELECT hk_customer, min(m) AS fm FROM cm GROUP BY 1),
        sizes AS (SELECT fm, count(*) AS n FROM f GROUP BY 1)
        SELECT f.fm, CAST(date_diff('month', f.fm, cm.m) AS INTEGER) AS k, sizes.n, count(*),
          count(*) / sizes.n FROM cm JOIN f USING (hk_customer) JOIN sizes ON sizes.fm = f.fm GROUP BY 1, 2, 3""",
    "repeat_purchase_gap": """SELECT hk_customer, count(*), min(d), max(d),
        CAST(max(d) - min(d) AS DOUBLE) / (count(*) - 1)
        FROM (SELECT DISTINCT hk_customer, sale_date(transaction_date) AS d FROM fact) t WHERE d IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 2""",
    "basket_size_distribution": """SELECT l.hk_store, CASE WHEN regexp_full_match(trim(s.quantity), '[0-9]+(\\.0)?')
          THEN CAST(regexp_extract(trim(s.quantity), '^([0-9]+)', 1) AS INTEGER) END AS u, count(*)
        FROM link_transaction l JOIN sat_transaction s ON s.hk_transaction = l.hk_transaction AND s.is_actived
        GROUP BY 1, 2""",
    "top_customers_by_spend": """SELECT CAST(row_number() OVER (ORDER BY s DESC, hk_customer, customer_name NULLS FIRST)
          AS INTEGER) AS r, hk_customer, customer_id, customer_name, s
        FROM (SELECT hk_customer, customer_id, customer_name, sum(total_amount) AS s FROM (
          SELECT DISTINCT f.hk_customer, f.transaction_id, h.customer_id, c.customer_name, f.total_amount,
            f.transaction_date FROM fact f JOIN sat_customer c ON c.hk_customer = f.hk_customer AND c.is_actived
          JOIN hub_customer h ON h.hk_customer = f.hk_customer) t GROUP BY 1, 2, 3) u
        WHERE s IS NOT NULL QUALIFY r <= 100""",
    "top_products_by_profit": """SELECT category, CAST(r AS INTEGER), hk_product, product_name, p FROM (
        SELECT category, hk_product, product_name, p,
          row_number() OVER (PARTITION BY category ORDER BY p DESC, hk_product, product_name NULLS FIRST) AS r
        FROM (SELECT d.category, f.hk_product, d.product_name, sum(f.profit) AS p FROM fact f
              JOIN (SELECT DISTINCT h.hk_product, s.product_name, s.category, s.price FROM hub_product h
                    JOIN sat_product s ON s.hk_product = h.hk_product WHERE s.is_actived) d
                ON d.hk_product = f.hk_product GROUP BY 1, 2, 3) g WHERE p IS NOT NULL) t WHERE r <= 10""",
    "customer_snapshot_as_of": """SELECT DISTINCT s.hk_customer, h.customer_id, s.customer_name, s.email, s.phone
        FROM sat_customer s JOIN hub_customer h ON h.hk_customer = s.hk_customer
        WHERE s.load_date <= TIMESTAMP '2025-01-01 00:00:00'
          AND (s.end_date IS NULL OR s.end_date > TIMESTAMP '2025-01-01 00:00:00')""",
    "fact_transaction_as_of": """SELECT s.transaction_id, l.hk_transaction, l.hk_customer, l.hk_product, l.hk_store,
        s.transaction_date, s.total_amount, s.cost, s.profit
        FROM sat_transaction s JOIN link_transaction l ON l.hk_transaction = s.hk_transaction
        WHERE s.load_date <= TIMESTAMP '2025-07-01 00:00:00'
          AND (s.end_date IS NULL OR s.end_date > TIMESTAMP '2025-07-01 00:00:00')
          AND l.load_date <= TIMESTAMP '2025-07-01 00:00:00'""",
    "duplicate_entity_keys": """SELECT 'customer', bk_customer, min(customer_id), count(*) FROM hub_customer
          WHERE bk_customer IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
        UNION ALL SELECT 'product', bk_product, min(product_id), count(*) FROM hub_product
          WHERE bk_product IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
        UNION ALL SELECT 'store', bk_store, min(store_id), count(*) FROM hub_store
          WHERE bk_store IS NOT NULL GROUP BY 2 HAVING count(*) >= 2""",
    "multi_active_versions": """SELECT 'sat_customer', hk_customer, count(*), count(DISTINCT hash_diff)
          FROM sat_customer WHERE is_actived GROUP BY 2 HAVING count(*) >= 2
        UNION ALL SELECT 'sat_product', hk_product, count(*), count(DISTINCT hash_diff)
          FROM sat_product WHERE is_actived GROUP BY 2 HAVING count(*) >= 2
        UNION ALL SELECT 'sat_store', hk_store, count(*), count(DISTINCT hash_diff)
          FROM sat_store WHERE is_actived GROUP BY 2 HAVING count(*) >= 2
        UNION ALL SELECT 'sat_transaction', hk_transaction, count(*), count(DISTINCT hash_diff)
          FROM sat_transaction WHERE is_actived GROUP BY 2 HAVING count(*) >= 2""",
    "store_name_collisions": """SELECT s.store_name, count(DISTINCT lower(trim(h.store_id))), count(DISTINCT s.hk_store)
        FROM sat_store s JOIN hub_store h ON h.hk_store = s.hk_store
        WHERE s.is_actived AND s.store_name IS NOT NULL GROUP BY 1
        HAVING count(DISTINCT lower(trim(h.store_id))) >= 2""",
    "customer_change_history": """WITH hubs AS (SELECT bk_customer, min(customer_id) AS cid, count(*) AS n,
          min(load_date) AS fl FROM hub_customer GROUP BY 1),
        v AS (SELECT h.bk_customer, count(*) AS versions, count(DISTINCT lower(trim(s.email))) AS emails,
          max(s.load_date) AS lc FROM sat_customer s JOIN hub_customer h ON h.hk_customer = s.hk_customer GROUP BY 1)
        SELECT hubs.bk_customer, cid, n, COALESCE(versions, 0), COALESCE(emails, 0), fl, lc
        FROM hubs LEFT JOIN v ON v.bk_customer IS NOT DISTINCT FROM hubs.bk_customer""",
    "store_relocation_history": """WITH l AS (SELECT * FROM sat_store WHERE location IS NOT NULL),
        per AS (SELECT hk_store, count(DISTINCT lower(trim(location))) AS n,
          arg_min(location, (load_date, location)) AS first_loc FROM l GROUP BY 1),
        cur AS (SELECT hk_store, arg_max(location, (load_date, -1)) AS dummy FROM l GROUP BY 1),
        cur2 AS (SELECT hk_store, location AS cur_loc FROM (
          SELECT hk_store, location, row_number() OVER (PARTITION BY hk_store ORDER BY load_date DESC, location) AS r
          FROM l WHERE is_actived) t WHERE r = 1)
        SELECT per.hk_store, h.store_id, per.n, per.first_loc, cur2.cur_loc
        FROM per LEFT JOIN hub_store h ON h.hk_store = per.hk_store LEFT JOIN cur2 ON cur2.hk_store = per.hk_store
        WHERE per.n >= 2""",
}


def replay(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    con.execute(f"CREATE TABLE stage_all AS {STAGE}")
    con.execute(SALE_DATE_MACRO)
    con.execute(DDL)
    files = con.execute(
        "SELECT DISTINCT batch_id, load_ts FROM stage_all ORDER BY load_ts, batch_id").fetchall()
    for batch_id, ts in files:
        con.execute(f"CREATE OR REPLACE TEMP TABLE s AS SELECT * FROM stage_all WHERE batch_id = {batch_id}")
        for step in STEPS:
            con.execute(step, {"ts": ts})
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replayed(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, replay(folder)


@pytest.mark.parametrize("table", ["hub_customer", "hub_product", "hub_store", "link_transaction",
                                   "sat_customer", "sat_product", "sat_store", "sat_transaction"])
def test_vault_table_matches_replay(spark, replayed, table):
    folder, con = replayed
    got = getattr(vault_jobs, table)(spark, folder)
    want = con.execute(f"SELECT {', '.join(got.columns)} FROM {table}").fetchall()
    assert canon(got.collect()) == canon(want)


@pytest.mark.parametrize("mart", list(MART_SQL))
def test_mart_matches_replay(spark, replayed, mart):
    folder, con = replayed
    *setup, query = [q for q in MART_SQL["fact_transaction_view"].split(";")]
    for q in setup:
        con.execute(q)
    got = getattr(vault_jobs, mart)(spark, folder)
    rows = con.execute(MART_SQL[mart].split(";")[-1]).fetchall()
    if mart == "customer_store_switching":
        rows = [(a, b, c, d, float(e)) for a, b, c, d, e in rows]
        got = got.select("hk_customer", "stores", "sales", "main_store", F.round("main_share", 6))
        rows = [(a, b, c, d, round(e, 6)) for a, b, c, d, e in rows]
    assert canon(got.collect()) == canon(rows)


TABLE_OF_STEP = ["hub_customer", "hub_product", "hub_store", "link_transaction",
                 "sat_customer", "sat_customer", "sat_product", "sat_product",
                 "sat_store", "sat_store", "sat_transaction", "sat_transaction"]
CLOSING_STEPS = {4, 6, 8, 10}


def replay_counts(folder):
    """Per (file, table): rows inserted and rows closed, from the statements' own counts."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    con.execute(f"CREATE TABLE stage_all AS {STAGE}")
    con.execute(DDL)
    con.execute(MART_SQL["fact_transaction_view"].split(";")[0])
    out, audit = {}, {}
    files = con.execute("SELECT batch_id, load_ts, count(*) FROM stage_all GROUP BY 1, 2 ORDER BY 2, 1").fetchall()
    for batch_id, ts, lines in files:
        con.execute(f"CREATE OR REPLACE TEMP TABLE s AS SELECT * FROM stage_all WHERE batch_id = {batch_id}")
        for i, step in enumerate(STEPS):
            n = con.execute(step, {"ts": ts}).fetchall()[0][0]
            ins, closed = out.get((batch_id, TABLE_OF_STEP[i]), (0, 0))
            out[(batch_id, TABLE_OF_STEP[i])] = (ins, closed + n) if i in CLOSING_STEPS else (ins + n, closed)
        facts = con.execute("SELECT count(*) FROM fact").fetchall()[0][0]
        audit[batch_id] = (ts, lines, *[out[(batch_id, t)][0] for t in TABLE_OF_STEP[:4]], facts)
    return out, audit, con


def test_load_report_matches_replay(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    want, audit, _ = replay_counts(folder)
    rows = vault_jobs.incremental_load(spark, folder).collect()
    got = {(r.batch_id, r.table_name): (r.rows_inserted, r.rows_closed) for r in rows if r.status == "loaded"}
    assert got == want
    assert all(r.rows_inserted == 0 and r.rows_closed == 0 for r in rows if r.status != "loaded")
    trail = {r.batch_id: tuple(r)[1:] for r in vault_jobs.load_audit_trail(spark, folder).collect()}
    assert {b: v for b, v in trail.items() if b in audit} == audit


def test_identity_clusters_match_union_find(spark, replayed):
    folder, con = replayed
    nodes = [r[0] for r in con.execute("SELECT hk_customer FROM hub_customer").fetchall()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = con.execute("""
        SELECT 'bk' || bk_customer, hk_customer FROM hub_customer WHERE bk_customer IS NOT NULL
        UNION SELECT 'e' || lower(trim(email)), hk_customer FROM sat_customer WHERE email IS NOT NULL
        UNION SELECT 'p' || phone, hk_customer FROM sat_customer WHERE phone IS NOT NULL""").fetchall()
    first = {}
    for key, node in groups:
        if node not in parent:
            continue
        if key in first:
            a, b = find(first[key]), find(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[key] = node
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.hk_customer: (r.cluster_id, r.cluster_size)
           for r in vault_jobs.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_estimates_within_their_bounds(spark, replayed):
    folder, con = replayed
    con.execute(MART_SQL["fact_transaction_view"].split(";")[0])
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        """SELECT hk_store, CAST(date_trunc('month', sale_date(transaction_date)) AS DATE), count(DISTINCT hk_customer)
           FROM fact WHERE sale_date(transaction_date) IS NOT NULL GROUP BY 1, 2""").fetchall())
    est = {(r.hk_store, r.month): r.customers_est
           for r in vault_jobs.approx_store_monthly_customers(spark, folder).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    counts = dict(con.execute("SELECT hk_product, count(*) FROM fact GROUP BY 1").fetchall())
    n = sum(counts.values())
    top = {r.hk_product: r.sales_est for r in vault_jobs.approx_top_products(spark, folder).collect()}
    assert all(p in top for p, c in counts.items() if c >= 0.005 * n)
    assert not any(counts.get(p, 0) < 0.004 * n for p in top)
    assert all(abs(top[p] - counts[p]) <= 0.001 * n for p in top)

    values = {}
    for cat, v in con.execute(
            """SELECT d.category, CAST(f.total_amount AS DOUBLE) FROM fact f JOIN (SELECT DISTINCT h.hk_product,
                 s.product_name, s.category, s.price FROM hub_product h JOIN sat_product s
                 ON s.hk_product = h.hk_product WHERE s.is_actived) d ON d.hk_product = f.hk_product
               WHERE f.total_amount IS NOT NULL""").fetchall():
        values.setdefault(cat, []).append(v)
    for r in vault_jobs.approx_amount_quantiles(spark, folder).collect():
        vs = values[r.category]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in vs) / len(vs)
            at_or_below = sum(x <= v for x in vs) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_integrity_and_replay_reports(spark, replayed):
    folder, con = replayed
    checks = {r.check: r.violations for r in vault_jobs.vault_integrity_check(spark, folder).collect()}
    assert checks == {c: 0 for c in ("hub_key_unique", "link_key_unique", "link_orphan", "sat_orphan",
                                     "active_flag", "end_before_load")}
    replay = {r.table_name: (r.rows_inserted, r.rows_closed) for r in vault_jobs.replay_batch(spark, folder).collect()}
    for t in ("hub_customer", "hub_product", "hub_store", "link_transaction"):
        assert replay[t] == (0, 0)
    for t in ("sat_customer", "sat_product", "sat_store", "sat_transaction"):
        assert replay[t][0] == replay[t][1]
    marts = {r.mart_name: r.row_count for r in vault_jobs.publish_marts_job(spark, folder).collect()}
    for name, n in marts.items():
        assert n == getattr(vault_jobs, name)(spark, folder).count()
