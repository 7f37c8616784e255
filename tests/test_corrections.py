"""Tests for releasing corrected rows from quarantine and rolling back loads, on synthetic data."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.model import (
    CORRECTIONS,
    EXTRACT,
    MODEL_TABLES,
    ORDERS,
    RENAMES,
    SUPPLIERS,
)
from orderloom.plans.loading.load import DIAGNOSTICS, QUARANTINE, load_extract
from orderloom.plans.loading.migrations import migrate_orders
from orderloom.plans.loading.release import release, release_quarantine
from orderloom.plans.loading.setup import open_store
from orderloom.plans.loading.withdrawal import roll_back_load, withdraw_load
from orderloom.plans.maintenance.archive import archive_closed_orders
from orderloom.plans.quality.constraints import faulty_keys, validate_foreign_keys
from orderloom.sources.store import Change, ReusedIdError, Store
from orderloom.sources.tables import Tables
from tests.example import INVALID_ROWS, VALID_ROWS
from tests.support import (
    assert_same_rows,
    write_data_folder,
    expected_result,
    make_records,
    collect_tuples,
)

JUNE = datetime(2024, 6, 30, 23, 59, tzinfo=UTC)
JULY = datetime(2024, 7, 1, tzinfo=UTC)


def read_store_contents(spark, root: str) -> list[Counter]:
    store = Store(spark, root)
    return [
        Counter(map(str, collect_tuples(store.read(t))))
        for t in (*MODEL_TABLES, QUARANTINE, DIAGNOSTICS)
    ]


@pytest.fixture
def mended_dir(tmp_path) -> str:
    return write_data_folder(
        tmp_path / "in",
        extract=VALID_ROWS + INVALID_ROWS,
        suppliers=make_records(
            "supplier_id supplier_name town", (1, "Zed", "Avlo"), (2, "Zed", "Brill")
        ),
        corrections=make_records(
            "correction_id src_seq field new_value corrected_at",
            (1, 8, "order_ref", "PO5", JUNE),
            (2, 8, "order_ref", "PO6", JUNE),
            (3, 8, "order_ref", "PO7", JULY),
            (4, 9, "order_date", "2024-02-03", None),
            (5, 9, "order_status", "", JUNE),
            (6, 10, "ORDER_DATE", "2024-02-03", JUNE),
            (7, 11, "supplier_name", "Fresh", JULY),
            (8, 1, "order_ref", "PO999", JUNE),
        ),
        renames=make_records(
            "rename_id supplier_id new_name corrected_at",
            (1, 1, "Zed North", JUNE),
            (2, 1, "n" * 256, JUNE),
            (3, 1, "", JUNE),
            (4, 3, "Not a stored supplier", JUNE),
        ),
    )


def test_rows_are_released_once_as_soon_as_valid(spark, mended_dir, out_dir):
    result_df = release_quarantine(spark, mended_dir, out_dir)
    assert_same_rows(
        result_df.select(
            "src_seq",
            "released_in",
            "reasons",
            "supplier_name",
            "town",
            "order_ref",
            "order_status",
        ),
        [
            (7, 1, None, "Zed", "Brill", "13", "Open"),
            (8, 1, None, "ACME CO.LTD", "Northton", "6", "Open"),
            (9, 2, None, "ACME CO.LTD", "Northton", "1", None),
            (
                10,
                None,
                "order_date:missing|supplier_name:missing",
                None,
                None,
                None,
                None,
            ),
            (11, 2, None, "Fresh", "Northton", "1", "Open"),
        ],
    )
    outputs = Tables(spark, out_dir)
    assert (
        outputs.suppliers.filter("supplier_id = 1").first().supplier_name == "Zed North"
    )
    assert outputs.orders.count() == 10 and faulty_keys(outputs.model).isEmpty()

    before = read_store_contents(spark, out_dir)
    inputs = Tables(spark, mended_dir)
    release(
        Store(spark, out_dir),
        inputs.read(CORRECTIONS),
        inputs.read(RENAMES).filter("supplier_id < 3"),
    )
    assert read_store_contents(spark, out_dir) == before


def test_release_is_atomic_and_assigns_unique_keys_to_duplicate_src_seqs(
    spark, mended_dir, out_dir, monkeypatch
):
    inputs = Tables(spark, mended_dir)
    store = open_store(inputs, out_dir)
    correction_dfs = (inputs.read(CORRECTIONS), inputs.read(RENAMES))
    for load_id in ("once", "again"):
        load_extract(store, inputs.extract, load_id)
    before = read_store_contents(spark, out_dir)
    with monkeypatch.context() as patch:
        patch.setattr(Change, "commit", lambda change: None)
        release(store, *correction_dfs)
    assert read_store_contents(spark, out_dir) == before

    assert (
        store.read(ORDERS, [release(store, *correction_dfs)])
        .select("order_id")
        .distinct()
        .count()
        == 8
    )


def test_sample_releases_match_row_by_row_corrections(
    spark, as_if_large, sample_dir, tmp_path
):
    extract, suppliers, corrections, renames = (
        pq.read_table(Path(sample_dir, f"{table.name}.parquet"))
        .sort_by(table.key)
        .to_pylist()
        for table in (EXTRACT, SUPPLIERS, CORRECTIONS, RENAMES)
    )
    pending_rows = {row["src_seq"]: row for row in extract}
    suppliers_by_id = {s["supplier_id"]: s for s in suppliers}
    columns = [
        "src_seq",
        "supplier_name",
        "town",
        *ORDERS.columns[2:],
        "item_amount",
        "invoice_amount",
    ]
    expected = []
    for release_no, is_effective in enumerate(
        [lambda _: False, lambda ts: ts and ts < JULY, lambda _: True]
    ):
        for entry in (
            entry for entry in renames if is_effective(entry["corrected_at"])
        ):
            if (
                entry["supplier_id"] in suppliers_by_id
                and 0 < len(entry["new_name"] or "") <= 255
            ):
                suppliers_by_id[entry["supplier_id"]]["supplier_name"] = entry[
                    "new_name"
                ]
        for entry in (
            entry for entry in corrections if is_effective(entry["corrected_at"])
        ):
            if (
                entry["src_seq"] in pending_rows
                and entry["field"] in EXTRACT.text_columns
            ):
                pending_rows[entry["src_seq"]][entry["field"]] = entry["new_value"]
        data_dir = write_data_folder(
            tmp_path / str(release_no),
            extract=pending_rows.values(),
            suppliers=suppliers,
        )
        for row in expected_result("migrate_orders", data_dir).to_pylist():
            del pending_rows[row["src_seq"]]
            expected += [(release_no, *map(row.get, columns))] if release_no else []
        merged_suppliers = expected_result("merge_new_suppliers", data_dir).to_pylist()
        suppliers += [row for row in merged_suppliers if row["origin"] == "extract"]
    expected += [
        (None, src_seq, *[None] * (len(columns) - 1)) for src_seq in pending_rows
    ]
    assert_same_rows(
        release_quarantine(spark, sample_dir).select("released_in", *columns), expected
    )


def test_rollback_preserves_other_loads_and_their_suppliers(spark, tmp_path, out_dir):
    loads = {
        "first": VALID_ROWS[:2],
        "wrong": VALID_ROWS[1:5] + VALID_ROWS[6:],
        "last": VALID_ROWS[5:6],
    }
    loads["wrong"] += INVALID_ROWS
    for load_id, rows in loads.items():
        migrate_orders(
            spark, write_data_folder(tmp_path / load_id, extract=rows), out_dir, load_id
        )

    for _ in range(2):
        assert_same_rows(
            withdraw_load(spark, out_dir, "wrong"),
            [
                ("ACME CO.LTD", "earlier", "Contact A", 3, 3, 3, 2, 1, 1, 20_000),
                ("o'neil-sons", "kept", "Contact B", 1, 1, 1, 1, 0, 1, 7_000),
                ("Zed", "removed", None, 1, 1, 0, 0, 0, 0, None),
            ],
        )
    store = Store(spark, out_dir)
    assert store.version == 5 and store.read(QUARANTINE).isEmpty()
    assert validate_foreign_keys(spark, out_dir).isEmpty()
    with pytest.raises(ReusedIdError):
        migrate_orders(spark, str(tmp_path / "wrong"), out_dir, "wrong")
    assert migrate_orders(spark, str(tmp_path / "wrong"), out_dir).count() == 5


def test_rollback_requires_separately_stored_load(spark, tmp_path, out_dir):
    migrate_orders(
        spark, write_data_folder(tmp_path / "in", extract=VALID_ROWS), out_dir, "merged"
    )
    archive_closed_orders(spark, out_dir, out_dir)
    for load_id in ("unknown", "opening", "merged"):
        with pytest.raises(LookupError):
            roll_back_load(Store(spark, out_dir), load_id)
