"""Tests for the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import re

import pytest

from orderloom.jobs import all_jobs
from orderloom.plans.loading.setup import open_store
from orderloom.plans.maintenance.archive import find_unsettled_orders
from orderloom.sources.tables import Tables
from tests.support import get_query_plan, session_settings

COLUMN_JOBS = [
    "clean_amounts",
    "convert_dates",
    "conversion_diagnostics",
    "normalize_order_refs",
    "split_addresses",
    "validate_columns",
]


@pytest.mark.parametrize("job", COLUMN_JOBS)
def test_column_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Exchange|Python", get_query_plan(all_jobs()[job](spark, sample_dir))
    )


def test_sql_functions_are_inlined(spark, sample_dir):
    plan = get_query_plan(all_jobs()["sql_cleansing"](spark, sample_dir))
    assert "regexp_replace" in plan and "Python" not in plan


def test_scans_prune_unused_columns(spark, sample_dir):
    plan = get_query_plan(all_jobs()["normalize_order_refs"](spark, sample_dir))
    assert "ReadSchema: struct<src_seq:bigint,order_ref:string>" in plan


def test_report_period_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(all_jobs()["supplier_monthly_summary"](spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2024-01-01\)", plan
    )


def test_median_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(all_jobs()["orders_nearest_median"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(order_total_amount", plan)


def test_validation_does_not_shuffle_extract_with_large_supplier_table(
    spark, large_sample_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_query_plan(all_jobs()["validate_extract"](spark, large_sample_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_top_suppliers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(all_jobs()["top_suppliers_by_region"](spark, sample_dir))
    assert re.search(r"row_number\(\), 5, Partial", plan)


def test_median_order_id_is_computed_once_and_pushed_down_to_invoices(
    spark, sample_dir
):
    plan = get_query_plan(all_jobs()["median_order_details"](spark, sample_dir))
    assert (
        re.search(r"PushedFilters: .*EqualTo\(order_id,", plan)
        and "po_orders" not in plan
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("pending_invoice_aging", "EqualTo(invoice_status,Pending)"),
        (
            "follow_up_worklist",
            "Or(In(invoice_status, [,Pending]),IsNull(invoice_status))",
        ),
    ],
)
def test_status_filters_are_pushed_down(spark, sample_dir, job, pushed):
    assert pushed in get_query_plan(all_jobs()[job](spark, sample_dir))


def test_find_unsettled_orders_pushes_down_invoice_status_filter(
    spark, sample_dir, out_dir
):
    plan = get_query_plan(
        find_unsettled_orders(open_store(Tables(spark, sample_dir), out_dir))
    )
    assert "Or(In(invoice_status, [,Pending]),IsNull(invoice_status))" in plan
