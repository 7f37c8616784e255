"""Tests for the output and idempotency of jobs that write data."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from orderloom.model import ORDERS
from orderloom.plans.cleansing.columns import format_amounts
from orderloom.plans.loading.migrations import migrate_orders
from orderloom.plans.maintenance.archive import archive_closed_orders, get_archive_table
from orderloom.plans.maintenance.export import export_flat_orders
from orderloom.plans.maintenance.supplier_months import (
    SUPPLIER_MONTHS,
    build_totals,
    read_current_totals,
    refresh_totals,
)
from orderloom.plans.maintenance.upserts import (
    upsert_invoice_statuses,
    upsert_supplier_contacts,
)
from orderloom.plans.quality.constraints import validate_foreign_keys, validate_keys
from orderloom.plans.quality.profile import deduplicate_extract
from orderloom.plans.suppliers.duplicates import consolidate_suppliers
from orderloom.sources.store import Change, Store
from orderloom.sources.tables import Tables
from tests.example import VALID_ROWS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_data_folder,
    make_records,
    collect_tuples,
)


@pytest.mark.parametrize("job", [upsert_supplier_contacts, upsert_invoice_statuses])
def test_upsert_is_idempotent(spark, awkward_dir, out_dir, job):
    first_df, second_df = (job(spark, awkward_dir, out_dir) for _ in range(2))
    assert collect_tuples(second_df.select("action").distinct()) == [("unchanged",)]
    assert_same_rows(
        *(df.drop("action", "previous_status") for df in (first_df, second_df))
    )


@pytest.mark.parametrize("order", [1, -1])
def test_late_arriving_record_does_not_overwrite_newer_record(
    spark, tmp_path, out_dir, order
):
    # The contact details are synthetic.
    updates = make_records(
        "src_seq recorded_at invoice_status invoice_hold_reason supp_email supp_contact_name",
        (1, datetime(2024, 6, 1, tzinfo=UTC), "Paid", None, "new@ash.example", None),
        (
            2,
            datetime(2024, 1, 1, tzinfo=UTC),
            "Pending",
            "Query",
            "old@ash.example",
            "Kim",
        ),
        (3, None, "Void", None, "older@ash.example", "Lee"),
    )
    for row in updates[::order]:
        extract = [row | {"supplier_name": "Ash", "invoice_reference": "I"}]
        data_dir = write_data_folder(tmp_path / str(row["src_seq"]), extract=extract)
        statuses_df = upsert_invoice_statuses(spark, data_dir, out_dir)
        contacts_df = upsert_supplier_contacts(spark, data_dir, out_dir)
    assert collect_tuples(statuses_df.drop("previous_status", "action")) == [
        ("Ash", "I", "Paid", None)
    ]
    assert collect_tuples(contacts_df.select("contact_name", "email")) == [
        ("Kim", "new@ash.example")
    ]


def test_refresh_is_idempotent_and_rewrites_only_affected_months(
    spark, sample_dir, tmp_path, out_dir
):
    tables = Tables(spark, sample_dir)
    store = Store(spark, out_dir)
    july_df = Tables(
        spark, write_data_folder(tmp_path / "in", extract=VALID_ROWS[:3])
    ).extract
    build_totals(store, tables.orders, tables.suppliers)
    original_paths = set(store.paths(SUPPLIER_MONTHS))

    for _ in range(2):
        refresh_totals(Store(spark, out_dir), july_df, tables.suppliers, "july")

    store = Store(spark, out_dir)
    rewritten_paths = set(store.paths(SUPPLIER_MONTHS)) - original_paths
    assert list(rewritten_paths) == store.paths(SUPPLIER_MONTHS, ["2024-07-01"])
    changed_df = read_current_totals(store).filter("last_added > 0").drop("order_month")
    assert collect_tuples(changed_df) == [("ACME CO.LTD", 3, 30_000, 3)]


def test_archiving_is_atomic_and_idempotent(spark, sample_dir, out_dir, monkeypatch):
    original_commit = Change.commit

    def fail_before_archive_commit(change):
        if change.id.startswith("archive"):
            raise InterruptedError
        original_commit(change)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Change, "commit", fail_before_archive_commit)
        archive_closed_orders(spark, sample_dir, out_dir)
    assert_same_rows(Tables(spark, out_dir).orders, Tables(spark, sample_dir).orders)

    archive_paths = []
    for _ in range(2):
        result_df = archive_closed_orders(spark, sample_dir, out_dir)
        assert_matches_sql(result_df, "archive_closed_orders", sample_dir)
        archive_paths.append(Store(spark, out_dir).paths(get_archive_table(ORDERS)))
    assert archive_paths[0] == archive_paths[1] and len(archive_paths[0]) == 12

    store = Store(spark, out_dir)
    all_orders_df = store.read(ORDERS).union(store.read(get_archive_table(ORDERS)))
    assert_same_rows(all_orders_df, Tables(spark, sample_dir).orders)
    orphan_dfs = (
        validate_foreign_keys(spark, data_dir) for data_dir in (out_dir, sample_dir)
    )
    assert_same_rows(*(df.filter(df.parent_table == ORDERS.name) for df in orphan_dfs))


def test_load_does_not_reuse_archived_keys(spark, tmp_path, out_dir):
    closed_order = {
        "order_id": 3,
        "order_date": date(2020, 1, 1),
        "order_status": "Closed",
    }
    data_dir = write_data_folder(
        tmp_path / "in", orders=[closed_order], extract=VALID_ROWS
    )
    assert collect_tuples(
        archive_closed_orders(spark, data_dir, out_dir).select("store")
    ) == [("archive",)]
    assert migrate_orders(spark, data_dir, out_dir).filter("order_id <= 3").isEmpty()


def test_export_is_partitioned_by_month_with_header_in_each_file(
    spark, sample_dir, out_dir
):
    periods = collect_tuples(
        export_flat_orders(spark, sample_dir, out_dir).select("order_period")
    )
    csv_paths = list(Path(out_dir).rglob("*.csv"))
    assert {path.parent.name for path in csv_paths} == {
        f"order_period={p}" for (p,) in periods
    }
    assert all(
        path.read_bytes().startswith(b'"order_id","invoice_id"') for path in csv_paths
    )


def test_deduplicate_extract_removes_all_duplicates(spark, awkward_dir, out_dir):
    deduplicated_df = deduplicate_extract(spark, awkward_dir, out_dir)
    expected_df = Tables(spark, awkward_dir).extract.join(
        deduplicated_df, "src_seq", "left_semi"
    )
    assert_same_rows(Tables(spark, out_dir).extract, expected_df)
    assert deduplicate_extract(spark, out_dir).filter("copies > 1").isEmpty()


def test_consolidation_maps_orders_to_master_suppliers(spark, awkward_dir, out_dir):
    consolidate_suppliers(spark, awkward_dir, out_dir)
    master_ids = dict(collect_tuples(spark.read.parquet(f"{out_dir}/supplier_masters")))
    assert_same_rows(
        Tables(spark, out_dir).orders,
        [
            (order_id, master_ids.get(supplier_id, supplier_id), *values)
            for order_id, supplier_id, *values in collect_tuples(
                Tables(spark, awkward_dir).orders
            )
        ],
    )


def test_null_and_duplicate_keys_are_counted_and_written(spark, tmp_path, out_dir):
    orders = [{"order_id": key} for key in (1, 2, 2, 2, None)]
    data_dir = write_data_folder(tmp_path / "in", orders=orders)
    assert_matches_sql(
        validate_keys(spark, data_dir, out_dir), "validate_keys", data_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/faulty_keys"),
        [("po_orders", "order_id", "2", 3), ("po_orders", "order_id", None, 1)],
    )


def test_unparseable_amounts_are_reported(spark, tmp_path, out_dir):
    format_amounts(
        spark, write_data_folder(tmp_path / "in", extract=VALID_ROWS), out_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/diagnostics").select("src_seq", "message"),
        [
            (1, "Invalid Amount: 10,000"),
            (2, "Invalid Amount: 10,000"),
            (5, "Invalid Amount: -2,500.505"),
        ],
    )
