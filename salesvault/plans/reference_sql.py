"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement reads the extract tables registered as views under their own
names (``extract_batches``, ``sale_extract``) and states the job's result
directly from the landing rules, independently of the DataFrame code, so the
tests can compare the two.  The vault's type-2 satellites and the marts over
them depend on applying files in order and are tested against a file-by-file
replay instead.
"""

from __future__ import annotations

from salesvault.sources.extracts import FIELDS

MARKERS_SQL = "('', 'NA', 'N/A', 'NULL', 'NAN', '-')"
NUMBER_RE = "' *[+-]?[0-9]+(\\.[0-9]+)? *'"
PHONE_RE = "' *[+-]?[0-9]{1,18} *'"


def _clean(f: str) -> str:
    return f"CASE WHEN upper(trim({f})) IN {MARKERS_SQL} THEN NULL ELSE {f} END"


def _failure(f: str) -> str:
    """SQL CASE giving the rule a cleaned field breaks, or NULL."""
    rule = f"WHEN length({f}) > 100 THEN 'too_long'"
    if f == "phone":
        rule += f" WHEN {f} IS NOT NULL AND NOT regexp_full_match({f}, {PHONE_RE}) THEN 'bad_phone'"
    elif f == "price":
        rule += f" WHEN {f} IS NOT NULL AND NOT regexp_full_match({f}, {NUMBER_RE}) THEN 'bad_price'"
    elif f in ("total_amount", "cost", "profit"):
        rule += f" WHEN {f} IS NOT NULL AND NOT regexp_full_match({f}, {NUMBER_RE}) THEN 'bad_amount'"
    return f"CASE {rule} END"


_CLEANED = ",\n    ".join(f"{_clean(f)} AS {f}" for f in FIELDS)
_FIRST_FAILURE = "COALESCE(" + ", ".join(
    f"CASE WHEN ({_failure(f)}) IS NOT NULL THEN {{'field': '{f}', 'reason': ({_failure(f)})}} END" for f in FIELDS
) + ")"

# Lines once per (batch_id, line_no), null markers as NULL, first failing rule.
CHECKED_LINES_CTE = f"""
lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM sale_extract),
cleaned AS (
  SELECT batch_id, line_no,
    {_CLEANED}
  FROM lines
),
checked AS (SELECT *, {_FIRST_FAILURE} AS failure FROM cleaned)
"""

# Typed landing rows of the accepted files of the manifest.
LANDED_CTE = CHECKED_LINES_CTE + """,
bad_files AS (SELECT DISTINCT batch_id FROM checked WHERE failure IS NOT NULL),
landed AS (
  SELECT c.batch_id, c.line_no, transaction_id, customer_id, customer_name, email,
    CAST(trim(phone) AS BIGINT) AS phone, product_id, product_name, category,
    CAST(trim(price) AS DOUBLE) AS price, store_id, store_name, location, quantity, transaction_date,
    total_amount,
    CASE WHEN b.layout = 15 THEN NULL ELSE cost END AS cost,
    CASE WHEN b.layout = 15 THEN NULL ELSE profit END AS profit
  FROM checked c JOIN extract_batches b ON b.batch_id = c.batch_id
  WHERE c.batch_id NOT IN (SELECT batch_id FROM bad_files)
)
"""

LAND_EXTRACT_ROWS = "WITH " + LANDED_CTE + "SELECT * FROM landed"

LANDING_REJECTS = "WITH " + CHECKED_LINES_CTE + """
SELECT batch_id, line_no, failure.field AS field, failure.reason AS reason
FROM checked WHERE failure IS NOT NULL
"""

NULL_MARKER_PROFILE = "WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM sale_extract)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS "column", count(*) AS lines, count(*) FILTER (WHERE {f} IS NULL) AS true_nulls,
  count(*) FILTER (WHERE upper(trim({f})) IN {MARKERS_SQL}) AS markers,
  count(DISTINCT CASE WHEN upper(trim({f})) IN {MARKERS_SQL} THEN {f} END) AS distinct_markers
FROM lines"""
    for f in FIELDS
)

SALE_DATE_SQL = """CASE
  WHEN regexp_full_match(trim({d}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(trim({d}), '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match(trim({d}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(trim({d}), '%Y-%m-%d') AS DATE)
END"""

BATCH_PROFILE = "WITH " + CHECKED_LINES_CTE + f""",
raw AS (SELECT DISTINCT ON (batch_id, line_no) * FROM sale_extract),
per_file AS (
  SELECT r.batch_id, count(*) AS lines,
    count(DISTINCT CASE WHEN upper(trim(r.transaction_id)) NOT IN {MARKERS_SQL} THEN r.transaction_id END)
      AS transactions,
    count(*) FILTER (WHERE {SALE_DATE_SQL.format(d='r.transaction_date')} < b.period_start) AS late_lines
  FROM raw r JOIN extract_batches b ON b.batch_id = r.batch_id
  GROUP BY r.batch_id
),
bad AS (SELECT DISTINCT batch_id FROM checked WHERE failure IS NOT NULL)
SELECT b.batch_id, b.delivered_at, b.layout, COALESCE(p.lines, 0) AS lines,
  COALESCE(p.transactions, 0) AS transactions, COALESCE(p.late_lines, 0) AS late_lines,
  b.batch_id NOT IN (SELECT batch_id FROM bad) AS accepted
FROM extract_batches b LEFT JOIN per_file p ON p.batch_id = b.batch_id
"""

FILE_DELIVERY_LAG = """
SELECT b.batch_id, b.period_end, b.delivered_at,
  CAST(CAST(b.delivered_at AS DATE) - b.period_end AS INTEGER) AS lag_days, count(s.batch_id) AS lines,
  CASE WHEN CAST(b.delivered_at AS DATE) > b.period_end
    THEN count(s.batch_id) / CAST(CAST(b.delivered_at AS DATE) - b.period_end AS DOUBLE) END AS lines_per_lag_day
FROM extract_batches b LEFT JOIN sale_extract s ON s.batch_id = b.batch_id
GROUP BY b.batch_id, b.period_end, b.delivered_at
"""

LATE_ROWS = f"""
WITH raw AS (SELECT DISTINCT ON (batch_id, line_no) * FROM sale_extract),
d AS (SELECT r.batch_id, r.line_no, r.transaction_id, {SALE_DATE_SQL.format(d='r.transaction_date')} AS sale_date,
        b.period_start
      FROM raw r JOIN extract_batches b ON b.batch_id = r.batch_id)
SELECT batch_id, line_no, transaction_id, sale_date, CAST(period_start - sale_date AS INTEGER) AS days_late
FROM d WHERE sale_date < period_start
"""

REPEATED_LINES = f"""
WITH raw AS (SELECT DISTINCT ON (batch_id, line_no) * FROM sale_extract)
SELECT batch_id, min(line_no) AS first_line_no, transaction_id, count(*) AS copies
FROM raw GROUP BY batch_id, {", ".join(FIELDS)}
HAVING count(*) >= 2
"""

_N = "lower(trim({}))"


def _n(c: str) -> str:
    return _N.format(c)


def _price_text(c: str) -> str:
    return f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"


KEYED_CTE = LANDED_CTE + f""",
keyed AS (
  SELECT *,
    CASE WHEN customer_id IS NOT NULL THEN md5({_n('customer_id')}) END AS bk_customer,
    md5(concat_ws('', {_n('customer_id')}, {_n('customer_name')})) AS hk_customer,
    CASE WHEN product_id IS NOT NULL THEN md5({_n('product_id')}) END AS bk_product,
    md5(concat_ws('', {_n('product_id')}, {_n('product_name')})) AS hk_product,
    CASE WHEN store_id IS NOT NULL THEN md5({_n('store_id')}) END AS bk_store,
    md5(concat_ws('', {_n('store_id')}, {_n('store_name')})) AS hk_store,
    CASE WHEN transaction_id IS NOT NULL THEN md5({_n('transaction_id')}) END AS bk_transaction,
    md5(concat_ws('', {_n('transaction_id')}, {_n('quantity')}, {_n('transaction_date')}, {_n('total_amount')},
                  {_n('cost')}, {_n('profit')})) AS hk_transaction
  FROM landed
)
"""

HASHED_STAGE = "WITH " + KEYED_CTE + "SELECT * FROM keyed"

TRANSACTION_HASH_KEY = "WITH " + KEYED_CTE + "SELECT batch_id, line_no, hk_transaction FROM keyed"

HASH_DIFFS = "WITH " + KEYED_CTE + f"""
SELECT batch_id, line_no,
  md5(concat_ws('', hk_customer, {_n('customer_name')}, {_n('email')}, CAST(phone AS VARCHAR))) AS hd_customer,
  md5(concat_ws('', hk_product, {_n('product_name')}, {_n('category')}, {_price_text('price')})) AS hd_product,
  md5(concat_ws('', hk_store, {_n('store_name')}, {_n('location')})) AS hd_store,
  md5(concat_ws('', hk_transaction, transaction_id, quantity, {_price_text('price')}, transaction_date,
                trim(total_amount), trim(cost), trim(profit))) AS hd_transaction
FROM keyed
"""

BUSINESS_KEYS = "WITH " + LANDED_CTE + """,
ids AS (
  SELECT 'customer' AS entity, customer_id AS raw_id FROM landed
  UNION SELECT 'product', product_id FROM landed
  UNION SELECT 'store', store_id FROM landed
  UNION SELECT 'transaction', transaction_id FROM landed
)
SELECT entity, raw_id, md5(lower(trim(raw_id))) AS bk FROM ids WHERE raw_id IS NOT NULL
"""

_PAIRS = """
pairs AS (
  SELECT 'customer' AS entity, customer_id AS raw_id, customer_name AS raw_name FROM landed
  UNION SELECT 'product', product_id, product_name FROM landed
  UNION SELECT 'store', store_id, store_name FROM landed
)
"""

ENTITY_HASH_KEYS = "WITH " + LANDED_CTE + "," + _PAIRS + f"""
SELECT entity, raw_id, raw_name, md5(concat_ws('', {_n('raw_id')}, {_n('raw_name')})) AS hk FROM pairs
"""

HASH_KEY_COLLISIONS = "WITH " + LANDED_CTE + "," + _PAIRS + f"""
SELECT entity, md5(concat_ws('', {_n('raw_id')}, {_n('raw_name')})) AS hk,
  count(DISTINCT (COALESCE({_n('raw_id')}, ''), COALESCE({_n('raw_name')}, ''))) AS pairs
FROM pairs GROUP BY 1, 2 HAVING pairs >= 2
"""

AMOUNT_MISMATCH = "WITH " + LANDED_CTE + """,
considered AS (
  SELECT batch_id, line_no, transaction_id,
    CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)) * CAST(regexp_extract(trim(quantity), '^([0-9]+)', 1)
      AS DECIMAL(20,0)) AS DECIMAL(18,2)) AS expected,
    CAST(trim(total_amount) AS DECIMAL(38,10)) AS total
  FROM landed
  WHERE price IS NOT NULL AND total_amount IS NOT NULL AND regexp_full_match(trim(quantity), '[0-9]+(\\.0)?')
)
SELECT batch_id, line_no, transaction_id, expected, CAST(total AS DECIMAL(18,2)) AS total_amount,
  CAST(total - expected AS DECIMAL(18,2)) AS difference
FROM considered WHERE abs(total - expected) > 0.005
"""

RESENT_TRANSACTIONS = "WITH " + LANDED_CTE + """,
rows AS (SELECT l.*, b.delivered_at FROM landed l JOIN extract_batches b ON b.batch_id = l.batch_id
         WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(DISTINCT batch_id) AS files,
  arg_min(batch_id, (delivered_at, batch_id)) AS first_batch_id,
  count(DISTINCT (quantity, transaction_date, total_amount, cost, profit, store_id)) AS versions,
  count(DISTINCT total_amount) > 1 AS amended
FROM rows GROUP BY transaction_id HAVING count(DISTINCT batch_id) >= 2
"""


def _hub_sql(entity: str, bk: str, hk: str, raw: str) -> str:
    return "WITH " + KEYED_CTE + f""",
ranked AS (
  SELECT k.{bk}, k.{hk}, k.{raw}, b.delivered_at AS load_date,
    row_number() OVER (PARTITION BY k.{hk} ORDER BY b.delivered_at, b.batch_id,
                       k.{bk} ASC NULLS FIRST, k.{raw} ASC NULLS FIRST) AS r
  FROM keyed k JOIN extract_batches b ON b.batch_id = k.batch_id
)
SELECT {bk}, {hk}, {raw}, load_date FROM ranked WHERE r = 1
"""


HUB_CUSTOMER = _hub_sql("customer", "bk_customer", "hk_customer", "customer_id")
HUB_PRODUCT = _hub_sql("product", "bk_product", "hk_product", "product_id")
HUB_STORE = _hub_sql("store", "bk_store", "hk_store", "store_id")

LINK_TRANSACTION = "WITH " + KEYED_CTE + """,
ranked AS (
  SELECT k.bk_transaction, k.hk_transaction, k.hk_customer, k.hk_product, k.hk_store, b.delivered_at AS load_date,
    row_number() OVER (PARTITION BY k.hk_transaction ORDER BY b.delivered_at, b.batch_id,
      k.bk_transaction ASC NULLS FIRST, k.hk_customer, k.hk_product, k.hk_store) AS r
  FROM keyed k JOIN extract_batches b ON b.batch_id = k.batch_id
)
SELECT bk_transaction, hk_transaction, hk_customer, hk_product, hk_store, load_date FROM ranked WHERE r = 1
"""


# Reports over the vault: these statements read the vault's tables and the sales fact.
SALES_AS_RECORDED = """
SELECT f.transaction_id, f.hk_transaction, l.load_date AS recorded_at,
  (SELECT s.customer_name FROM sat_customer s WHERE s.hk_customer = f.hk_customer AND s.load_date <= l.load_date
     AND (s.end_date IS NULL OR s.end_date > l.load_date) ORDER BY 1 NULLS LAST LIMIT 1) AS customer_name,
  p.product_name, p.category, p.price, t.store_name, t.location, f.total_amount
FROM fact_transaction_view f JOIN link_transaction l ON l.hk_transaction = f.hk_transaction
LEFT JOIN LATERAL (SELECT * FROM sat_product s WHERE s.hk_product = f.hk_product AND s.load_date <= l.load_date
  AND (s.end_date IS NULL OR s.end_date > l.load_date)
  ORDER BY product_name NULLS LAST, category NULLS LAST, price NULLS LAST LIMIT 1) p ON true
LEFT JOIN LATERAL (SELECT * FROM sat_store s WHERE s.hk_store = f.hk_store AND s.load_date <= l.load_date
  AND (s.end_date IS NULL OR s.end_date > l.load_date)
  ORDER BY store_name NULLS LAST, location NULLS LAST LIMIT 1) t ON true
"""

PRODUCT_PRICE_CHANGES = """
WITH instants AS (SELECT hk_product, load_date AS t FROM sat_product UNION SELECT hk_product, end_date FROM sat_product WHERE end_date IS NOT NULL),
prices AS (
  SELECT i.hk_product, i.t, (SELECT min(s.price) FROM sat_product s WHERE s.hk_product = i.hk_product AND s.load_date <= i.t
    AND (s.end_date IS NULL OR s.end_date > i.t)) AS price
  FROM instants i
),
steps AS (
  SELECT hk_product, t, last_value(price IGNORE NULLS) OVER past AS now,
    last_value(price IGNORE NULLS) OVER (PARTITION BY hk_product ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM prices WINDOW past AS (PARTITION BY hk_product ORDER BY t)
),
sold AS (SELECT l.hk_product, s.price FROM sat_transaction s JOIN link_transaction l ON l.hk_transaction = s.hk_transaction WHERE s.is_actived)
SELECT hk_product, (SELECT h.product_id FROM hub_product h WHERE h.hk_product = steps.hk_product) AS product_id,
  t AS changed_at, before AS old_price, now AS new_price,
  (SELECT count(*) FROM sold WHERE sold.hk_product = steps.hk_product AND sold.price = before) AS old_price_sales,
  (SELECT count(*) FROM sold WHERE sold.hk_product = steps.hk_product AND sold.price = now) AS new_price_sales
FROM steps WHERE before <> now
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH sales AS (
  SELECT DISTINCT lower(trim(c.customer_id)) AS customer, lower(trim(p.product_id)) AS product,
    {SALE_DATE_SQL.format(d='f.transaction_date')} AS day
  FROM fact_transaction_view f JOIN hub_customer c ON c.hk_customer = f.hk_customer JOIN hub_product p ON p.hk_product = f.hk_product
),
baskets AS (SELECT customer, day, list(product) AS products FROM sales
  WHERE customer IS NOT NULL AND product IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
items AS (SELECT customer, day, unnest(products) AS product FROM baskets),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.customer = b.customer AND a.day = b.day AND a.product < b.product GROUP BY ALL)
SELECT *, baskets * (SELECT count(*) FROM baskets)
  / CAST((SELECT count(*) FROM items WHERE product = product_a) * (SELECT count(*) FROM items WHERE product = product_b) AS DOUBLE) AS lift
FROM pairs
"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "land_extract_rows": LAND_EXTRACT_ROWS,
        "landing_rejects": LANDING_REJECTS,
        "null_marker_profile": NULL_MARKER_PROFILE,
        "batch_profile": BATCH_PROFILE,
        "file_delivery_lag": FILE_DELIVERY_LAG,
        "late_rows": LATE_ROWS,
        "repeated_lines": REPEATED_LINES,
        "resent_transactions": RESENT_TRANSACTIONS,
        "amount_mismatch": AMOUNT_MISMATCH,
        "business_keys": BUSINESS_KEYS,
        "entity_hash_keys": ENTITY_HASH_KEYS,
        "transaction_hash_key": TRANSACTION_HASH_KEY,
        "hash_diffs": HASH_DIFFS,
        "hashed_stage": HASHED_STAGE,
        "hash_key_collisions": HASH_KEY_COLLISIONS,
        "hub_customer": HUB_CUSTOMER,
        "hub_product": HUB_PRODUCT,
        "hub_store": HUB_STORE,
        "link_transaction": LINK_TRANSACTION,
    }
