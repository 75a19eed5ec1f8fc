"""Physical plans of every job: no Python UDFs, no Cartesian or nested-loop joins."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from salesvault.plans import extract_jobs, vault_jobs

JOBS = [
    (extract_jobs, n) for n in ("land_extract_rows", "landing_rejects", "null_marker_profile", "batch_profile",
                                "late_rows", "repeated_lines", "resent_transactions", "amount_mismatch",
                                "business_keys", "entity_hash_keys", "transaction_hash_key", "hash_diffs",
                                "hashed_stage", "hash_key_collisions", "land_extract_csv", "csv_rejects")
] + [
    (vault_jobs, n) for n in ("hub_customer", "sat_transaction", "dim_customer_view", "dim_store_view",
                              "dim_product_view", "fact_transaction_view", "fact_customer_view",
                              "fact_customer_text_dates", "fact_customer_store_view", "fact_product_cost_profit",
                              "track_store_customer", "fact_customer_behavior", "customer_monthly_spend",
                              "store_daily_revenue", "category_month_profit", "top_customers_by_spend",
                              "top_products_by_profit", "store_month_revenue_rank", "store_daily_running_total",
                              "new_vs_returning_customers", "customer_cohort_retention", "repeat_purchase_gap",
                              "loss_making_sales", "customer_store_switching", "basket_size_distribution",
                              "approx_store_monthly_customers", "approx_amount_quantiles", "product_price_history",
                              "customer_change_history", "store_relocation_history", "customer_snapshot_as_of",
                              "fact_transaction_as_of", "duplicate_entity_keys", "amended_transactions",
                              "multi_active_versions", "store_name_collisions", "vault_integrity_check",
                              "load_audit_trail")
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_slow_operators(spark, small_tables, module, name):
    df = getattr(module, name)(spark, small_tables)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_mart_scans_skip_history(spark, small_tables):
    """Marts read only the active snapshot of satellites, never closed rows."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        vault_jobs.fact_transaction_view(spark, small_tables).explain("formatted")
    plan = out.getvalue()
    assert "sat_transaction/active/commit=" in plan
    assert "sat_transaction/changed/" not in plan
    assert os.path.isdir(small_tables)
