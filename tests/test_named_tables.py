"""Tests for loading and reading tables through the session catalog."""

from __future__ import annotations

import uuid
from datetime import date

import pytest

from orderloom.functions.catalog import register_functions
from orderloom.model import EXTRACT, INVOICES, ORDERS, SUPPLIERS
from orderloom.plans.loading.named import load_named_tables
from orderloom.plans.loading.setup import create_store
from orderloom.plans.reports.median_order import median_order
from orderloom.plans.reports.order_summary import order_summary, order_summary_report
from orderloom.plans.reports.supplier_summary import (
    supplier_monthly_summary,
    supplier_summary,
)
from orderloom.sources.catalog import NamedTables, TableNames
from orderloom.sources.store import Change
from tests.example import INVALID_ROWS, VALID_ROWS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_query_plan,
    collect_tuples,
)


@pytest.fixture
def names(spark, out_dir) -> TableNames:
    database = f"buying_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    names = TableNames(*(f"{database}.{name}" for name in TableNames._fields))
    NamedTables(spark, names).publish(create_store(spark, out_dir))
    return names


def stage(spark, rows: list[dict], columns: list[str] = EXTRACT.columns) -> str:
    spark.createDataFrame(make_arrow_table(EXTRACT, rows)).select(
        columns
    ).createOrReplaceTempView("staging")
    return "staging"


def row_counts(spark, names: TableNames) -> list[int]:
    reader_session = spark.newSession()
    return [
        reader_session.sql(f"SELECT count(*) FROM {name}").first()[0] for name in names
    ]


def test_other_sessions_see_only_committed_loads(spark, names, monkeypatch):
    assert row_counts(spark, names) == [0, 0, 0, 0]
    load_named_tables(spark, stage(spark, VALID_ROWS[:3] + INVALID_ROWS), names)
    assert row_counts(spark, names) == [1, 3, 2, 2]

    staging_view = stage(spark, VALID_ROWS[3:], EXTRACT.text_columns)
    with monkeypatch.context() as patch:
        patch.setattr(Change, "commit", lambda change, **options: None)
        load_named_tables(spark, staging_view, names)
    assert row_counts(spark, names) == [1, 3, 2, 2]

    assert [load_named_tables(spark, staging_view, names).is_new for _ in range(2)] == [
        True,
        False,
    ]
    assert row_counts(spark, names) == [3, 7, 5, 5]


def test_named_tables_support_reports_and_filter_pushdown(spark, names, out_dir):
    load_named_tables(spark, stage(spark, VALID_ROWS), names)
    orders_df, suppliers_df, invoices_df = map(
        NamedTables(spark, names).read, (ORDERS, SUPPLIERS, INVOICES)
    )
    assert collect_tuples(
        order_summary(orders_df, suppliers_df, invoices_df)
    ) == collect_tuples(order_summary_report(spark, out_dir))
    assert_same_rows(
        supplier_summary(orders_df, suppliers_df),
        supplier_monthly_summary(spark, out_dir),
    )
    assert median_order(
        orders_df, suppliers_df, invoices_df
    ).first().order_date == date(2024, 9, 1)

    plan = get_query_plan(
        spark.sql(f"SELECT order_ref FROM {names.orders} WHERE order_id = 3")
    )
    assert plan.count("PushedFilters") == 1 and "EqualTo(order_id,3)" in plan


def test_publish_rejects_table_names_owned_by_another_store(spark, names, tmp_path):
    with pytest.raises(FileExistsError):
        NamedTables(spark, names).publish(create_store(spark, str(tmp_path / "other")))


def test_unknown_date_style_in_sql_returns_null_and_error_message(spark):
    register_functions(spark)
    result_df = spark.sql(
        """SELECT convert_date('06-07-2024', style), date_style_message(style)
           FROM VALUES ('YYYY-MM'), ('MM/YY'), (NULL) AS styles(style)"""
    )
    assert collect_tuples(result_df) == [
        ("2024-07", None),
        (None, "Invalid Format Specifier: MM/YY"),
        (None, "Invalid Format Specifier: "),
    ]
    assert "unknown_date_style" in get_query_plan(result_df)
