"""Type-2 history: the all-files-at-once algorithm against a file-by-file replay.

The replay below applies the two steps of the satellite rule literally, one
file at a time, in plain Python.  Random small feeds with few keys, few
versions, case variants (several rows with one change hash), tied arrival
times and keys that skip files must give the same rows whether they are
loaded at once, in two groups, or file by file through the stored vault.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesvault.operators.history import apply_history
from salesvault.plans.model import SAT_STORE, SAT_TRANSACTION

STORE_SCHEMA = "hk_store string, store_name string, location string, hd_store string, load_ts timestamp_ntz, " \
               "file_seq bigint, batch_id bigint"


def replay(files, close_key, insert_key):
    """Apply files one at a time with the literal close-then-insert rule."""
    rows = []
    for load_ts, seq, batch, frows in sorted(files, key=lambda f: (f[0], f[1])):
        for r in rows:
            ck = close_key(r["t"])
            if r["end"] is None and ck is not None:
                if any(close_key(x) == ck and x["hash"] != r["t"]["hash"] for x in frows):
                    r["end"] = load_ts
        still = {(insert_key(r["t"]), r["t"]["hash"]) for r in rows if r["end"] is None}
        distinct = {tuple(sorted(x.items())) for x in frows}
        for d in sorted(distinct):
            x = dict(d)
            if (insert_key(x), x["hash"]) not in still:
                rows.append({"t": x, "load": load_ts, "end": None})
    return Counter(
        (tuple(sorted(r["t"].items())), r["load"], r["end"], r["end"] is None) for r in rows
    )


def random_store_files(rng, n_files=6, n_keys=3):
    base = dt.datetime(2025, 1, 1)
    files = []
    for b in range(1, n_files + 1):
        ts = base + dt.timedelta(days=rng.choice([b, b, b - 1 if b > 1 else b]))
        frows = []
        for k in range(n_keys):
            if rng.random() < 0.35:
                continue
            for _ in range(rng.randint(1, 3)):
                v = rng.randint(0, 2)
                name = rng.choice([f"Store {v}", f"STORE {v}"])
                frows.append({"hk": f"k{k}", "name": name, "loc": "x", "hash": f"h{k}-{v}"})
        files.append((ts, b, b, frows))
    return files


def store_frame(spark, files):
    rows = [(r["hk"], r["name"], r["loc"], r["hash"], ts, seq, b) for ts, seq, b, frows in files for r in frows]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def as_counter(df):
    out = Counter()
    for r in df.collect():
        t = {"hk": r.hk_store, "name": r.store_name, "loc": r.location, "hash": r.hash_diff}
        out[(tuple(sorted(t.items())), r.load_date, r.end_date, r.is_actived)] += 1
    return out


def store_replay(files):
    return replay(files, close_key=lambda t: t["hk"], insert_key=lambda t: t["hk"])


@pytest.mark.parametrize("seed", range(6))
def test_all_files_at_once_equals_replay(spark, seed):
    rng = random.Random(seed)
    files = random_store_files(rng)
    rows, untouched = apply_history(SAT_STORE, store_frame(spark, files), None)
    assert untouched is None
    assert as_counter(rows) == store_replay(files)


@pytest.mark.parametrize("seed", range(6, 10))
def test_two_groups_equal_replay(spark, seed):
    rng = random.Random(seed)
    files = sorted(random_store_files(rng), key=lambda f: (f[0], f[1]))
    first, second = files[:3], files[3:]
    rows1, _ = apply_history(SAT_STORE, store_frame(spark, first), None)
    active = rows1.where("is_actived")
    closed1 = rows1.where(~F.col("is_actived"))
    rows2, untouched = apply_history(SAT_STORE, store_frame(spark, second), active)
    final = closed1.unionByName(rows2.select(*closed1.columns)).unionByName(untouched.select(*closed1.columns))
    assert as_counter(final) == store_replay(files)


def test_truth_table_rows(spark):
    """The eight cases of the satellite rule, one key each, over two files."""
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    cases = {
        "none-A": ([], ["A"]),
        "A-A": (["A"], ["A"]),
        "A-B": (["A"], ["B"]),
        "A-absent": (["A"], []),
        "none-AB": ([], ["A", "B"]),
        "A-AB": (["A"], ["A", "B"]),
        "AB-AB": (["A", "B"], ["A", "B"]),
        "BA-A": (["B"], ["A"]),
    }
    files = [(t1, 1, 1, []), (t2, 2, 2, [])]
    for key, (f1, f2) in cases.items():
        for i, versions in enumerate((f1, f2)):
            for v in versions:
                files[i][3].append({"hk": key, "name": v, "loc": "x", "hash": f"{key}:{v}"})
    rows, _ = apply_history(SAT_STORE, store_frame(spark, files), None)
    got = as_counter(rows)
    assert got == store_replay(files)
    active = {(dict(t)["hk"], dict(t)["name"]) for (t, _, _, a), n in got.items() if a}
    assert ("A-A", "A") in active and ("A-B", "B") in active and ("A-B", "A") not in active
    assert ("A-AB", "A") in active and ("A-AB", "B") in active
    assert sum(n for (t, ld, _, _), n in got.items() if dict(t)["hk"] == "A-A") == 1


TX_SCHEMA = (
    "hk_transaction string, transaction_id string, quantity string, price double, transaction_date string, "
    "total_amount string, cost string, profit string, hd_transaction string, load_ts timestamp_ntz, "
    "file_seq bigint, batch_id bigint"
)


@pytest.mark.parametrize("seed", range(4))
def test_transaction_history_closes_on_raw_id(spark, seed):
    """Close on the raw id, insert on (hash key, change hash); null ids never close."""
    rng = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    files, rows = [], []
    for b in range(1, 6):
        ts = base + dt.timedelta(hours=b)
        frows = []
        for tid in ("T1", "T2", None):
            if rng.random() < 0.3:
                continue
            amount = rng.choice(["10.00", "11.00"])
            hk = f"hk-{(tid or '').lower()}-{amount}"
            h = f"hd-{tid}-{amount}"
            frows.append({"hk": hk, "tid": tid, "amount": amount, "hash": h})
            rows.append((hk, tid, "1", 10.0, "1/1/2025", amount, "5.00", "5.00", h, ts, b, b))
        files.append((ts, b, b, frows))
    df = spark.createDataFrame(rows, TX_SCHEMA)
    out, _ = apply_history(SAT_TRANSACTION, df, None)
    got = Counter()
    for r in out.collect():
        t = {"hk": r.hk_transaction, "tid": r.transaction_id, "amount": f"{r.total_amount:.2f}", "hash": r.hash_diff}
        got[(tuple(sorted(t.items())), r.load_date, r.end_date, r.is_actived)] += 1
    want = replay(files, close_key=lambda t: t["tid"], insert_key=lambda t: t["hk"])
    assert got == want


def sale(rng, tid):
    """A made-up version of a sale; ids that start alike can share hashes, as T1 with 23 units and T12 with 3."""
    units, price = rng.choice(["23", "3", "5"]), rng.choice([2.0, 32.0])
    return {"hk": f"hk-{tid or ''}{units}", "tid": tid, "units": units, "price": f"{price:.2f}", "hash": f"hd-{tid or ''}{units}{price:.0f}"}


def sale_rows(files):
    return [(r["hk"], r["tid"], r["units"], float(r["price"]), "1/1/2025", "1", "1", "0", r["hash"], ts, b, b) for ts, _, b, frows in files for r in frows]


def sale_versions(df):
    got = Counter()
    for r in df.collect():
        t = {"hk": r.hk_transaction, "tid": r.transaction_id, "units": r.quantity, "price": f"{r.price:.2f}", "hash": r.hash_diff}
        got[(tuple(sorted(t.items())), r.load_date, r.end_date, r.is_actived)] += 1
    return got


@pytest.mark.parametrize("seed", range(3))
def test_sales_that_share_hashes_insert_once(spark, seed):
    """Different ids under one hash key and change hash: at once, and continued from stored rows."""
    rng = random.Random(seed)
    files = []
    for b in range(1, 8):
        ids = [t for t in ("T1", "T12", "T", "T123", None) if rng.random() < 0.5]
        files.append((dt.datetime(2025, 3, b), b, b, [sale(rng, t) for t in ids for _ in range(rng.choice([1, 1, 2]))]))
    want = replay(files, close_key=lambda t: t["tid"], insert_key=lambda t: t["hk"])
    rows, _ = apply_history(SAT_TRANSACTION, spark.createDataFrame(sale_rows(files), TX_SCHEMA), None)
    assert sale_versions(rows) == want
    first, _ = apply_history(SAT_TRANSACTION, spark.createDataFrame(sale_rows(files[:4]), TX_SCHEMA), None)
    later, untouched = apply_history(SAT_TRANSACTION, spark.createDataFrame(sale_rows(files[4:]), TX_SCHEMA), first.where("is_actived"))
    assert sale_versions(first.where("not is_actived").unionByName(later).unionByName(untouched)) == want


def test_one_row_for_two_sales_with_equal_hashes(spark):
    version = lambda tid, units: {"hk": "hk-T123", "tid": tid, "units": units, "price": "2.00", "hash": "hd-T1232"}
    files = [(dt.datetime(2025, 1, 1), 1, 1, [version("T1", "23")]), (dt.datetime(2025, 1, 2), 2, 2, [version("T12", "3")])]
    rows, _ = apply_history(SAT_TRANSACTION, spark.createDataFrame(sale_rows(files), TX_SCHEMA), None)
    assert [(r.transaction_id, r.is_actived) for r in rows.collect()] == [("T1", True)]


try:
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
except ImportError:
    given = None

if given is not None:
    version = st.tuples(st.integers(0, 2), st.integers(0, 2), st.booleans())
    feed = st.lists(st.lists(version, max_size=5), min_size=1, max_size=5)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(feed=feed, partitions=st.integers(1, 6))
    def test_history_property(spark, feed, partitions):
        """Any feed, any partitioning: same rows as the replay; active exactly when open."""
        base = dt.datetime(2025, 1, 1)
        files = []
        for b, rows in enumerate(feed, start=1):
            frows = [{"hk": f"k{k}", "name": (f"V{v}" if upper else f"v{v}"), "loc": "x", "hash": f"h{k}-{v}"}
                     for k, v, upper in rows]
            files.append((base + dt.timedelta(days=b // 2), b, b, frows))
        df = store_frame(spark, files).repartition(partitions)
        rows, _ = apply_history(SAT_STORE, df, None)
        got = as_counter(rows)
        assert got == store_replay(files)
        assert all(active == (end is None) for (_, _, end, active) in got)
