"""Tests for load output, failure handling and idempotency."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from orderloom import crosscheck
from orderloom.jobs import all_jobs
from orderloom.model import (
    EXTRACT,
    FILE_LINES,
    INVOICES,
    ITEMS,
    MODEL_TABLES,
    ORDERS,
    SUPPLIERS,
)
from orderloom.plans.loading import files
from orderloom.plans.loading.load import (
    DIAGNOSTICS,
    LINEAGE,
    QUARANTINE,
    InvalidExtractError,
    Load,
    load_extract,
)
from orderloom.plans.loading.migrations import merge_new_suppliers, migrate_orders
from orderloom.plans.loading.setup import create_model_tables, create_store
from orderloom.plans.quality.constraints import faulty_keys, validate_foreign_keys
from orderloom.sources.store import ReusedIdError, Store
from orderloom.sources.tables import Tables
from tests.example import INVALID_ROWS, VALID_ROWS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    write_data_folder,
    connect_duckdb,
    expected_result,
    collect_tuples,
    write_rows,
)


@pytest.fixture
def example_dir(tmp_path) -> str:
    return write_data_folder(tmp_path / "in", extract=VALID_ROWS + INVALID_ROWS)


def row_counts(spark, root: str) -> list[int]:
    return [df.count() for df in Tables(spark, root).model.values()]


def test_load_populates_all_tables(spark, example_dir, out_dir):
    migrate_orders(spark, example_dir, out_dir)
    store = Store(spark, out_dir)

    def read_with_lineage(table):
        return store.read(table.with_columns(**LINEAGE))

    assert row_counts(spark, out_dir) == [3, 7, 5, 5]
    assert_same_rows(
        store.read(SUPPLIERS).select(
            "supplier_name", "contact_name", "address", "town"
        ),
        [
            ("ACME CO.LTD", "Contact A", "12A Main Road ", "Northton"),
            ("o'neil-sons", "Contact B", None, "Easton"),
            ("Zed", None, None, None),
        ],
    )
    assert_same_rows(
        read_with_lineage(ITEMS).select("src_seq", "item_amount"),
        [(2, 6000), (3, 4000), (4, 10), (5, Decimal("0.5")), (7, 300)],
    )
    assert_same_rows(
        read_with_lineage(DIAGNOSTICS).select("src_seq", "message"),
        [(5, "Invalid Invoice Amount: 1.2.3"), (9, "Invalid Date Format: soon")],
    )
    assert_same_rows(
        read_with_lineage(QUARANTINE).selectExpr("src_seq", "inline(reasons)"),
        [
            (8, "order_ref", "missing"),
            (9, "order_date", "missing"),
            (10, "supplier_name", "missing"),
            (10, "order_date", "missing"),
            (11, "supplier_name", "too_long"),
        ],
    )
    assert_same_rows(
        read_with_lineage(QUARANTINE).select(EXTRACT.text_columns),
        Tables(spark, example_dir)
        .extract.filter("src_seq > 7")
        .select(EXTRACT.text_columns),
    )


def test_initial_load_requires_only_extract(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError):
        migrate_orders(spark, str(tmp_path / "mistyped"), out_dir)
    write_rows(tmp_path / "in" / f"{EXTRACT.name}.parquet", EXTRACT, VALID_ROWS)
    migrate_orders(spark, str(tmp_path / "in"), out_dir)
    assert row_counts(spark, out_dir) == [3, 7, 5, 5]


def test_strict_load_writes_nothing_if_any_row_is_invalid(spark, example_dir, out_dir):
    with pytest.raises(
        InvalidExtractError, match="4 invalid rows, the first at src_seq 8"
    ):
        migrate_orders(spark, example_dir, out_dir, on_invalid="fail")
    assert not list(Path(out_dir).rglob("*.parquet"))


def test_same_load_id_is_idempotent_and_new_id_appends(spark, example_dir, out_dir):
    extract_df = Tables(spark, example_dir).extract
    store = create_store(spark, out_dir)
    assert row_counts(spark, out_dir) == [0, 0, 0, 0]
    assert [load_extract(store, extract_df, load_id).is_new for load_id in "aab"] == [
        True,
        False,
        True,
    ]
    assert row_counts(spark, out_dir) == [3, 14, 10, 10]
    assert faulty_keys(Tables(spark, out_dir).model).isEmpty()


def test_failed_write_is_not_visible_and_can_be_retried(
    spark, example_dir, out_dir, monkeypatch
):
    def raise_disk_full(load):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Load, "rejected", raise_disk_full)
        migrate_orders(spark, example_dir, out_dir)
    assert row_counts(spark, out_dir) == [0, 0, 0, 0]
    migrate_orders(spark, example_dir, out_dir)
    assert row_counts(spark, out_dir) == [3, 7, 5, 5]


@pytest.mark.parametrize("orphan_key", [3, 2**63 - 2])
def test_new_keys_do_not_collide_with_existing_or_orphan_keys(
    spark, tmp_path, out_dir, orphan_key
):
    orphan = {"invoice_id": 2, "order_id": orphan_key}
    data_dir = write_data_folder(tmp_path / "in", extract=VALID_ROWS, invoices=[orphan])
    assert migrate_orders(spark, data_dir, out_dir).count() == 7
    assert faulty_keys(Tables(spark, out_dir).model).isEmpty()
    orphans = collect_tuples(validate_foreign_keys(spark, out_dir))
    assert orphans == [(INVOICES.name, 2, ORDERS.name, orphan_key)]


def test_load_preserves_inputs_and_creates_no_orphans(spark, awkward_dir, out_dir):
    def read_input_files():
        return {path: path.read_bytes() for path in Path(awkward_dir).rglob("*")}

    before = read_input_files()
    migrate_orders(spark, awkward_dir, out_dir)
    assert read_input_files() == before
    assert_same_rows(
        *(validate_foreign_keys(spark, root) for root in (out_dir, awkward_dir))
    )
    assert_same_rows(
        *(faulty_keys(Tables(spark, root).model) for root in (out_dir, awkward_dir))
    )


def test_supplier_merge_is_idempotent(spark, awkward, awkward_dir, tmp_path):
    merged = merge_new_suppliers(spark, awkward_dir).toArrow().to_pylist()
    assert len({row["supplier_id"] for row in merged}) == len(merged)
    rerun_dir = write_data_folder(
        tmp_path, extract=awkward["extract"], suppliers=merged
    )
    assert merge_new_suppliers(spark, rerun_dir).filter("origin = 'extract'").isEmpty()


def test_create_model_tables_does_not_overwrite_loaded_tables(
    spark, example_dir, out_dir
):
    migrate_orders(spark, example_dir, out_dir)
    with pytest.raises(FileExistsError):
        create_model_tables(spark, example_dir, out_dir)


def test_loads_staging_table_without_metadata_columns(spark, out_dir):
    staging_df = spark.createDataFrame(make_arrow_table(EXTRACT, VALID_ROWS)).select(
        EXTRACT.text_columns
    )
    extract_df = files.as_extract(staging_df, batch_id=4, first_seq=11)
    assert_same_rows(
        extract_df.select("src_seq", "batch_id", "order_date"),
        [(row["src_seq"] + 10, 4, row["order_date"]) for row in VALID_ROWS],
    )
    load_extract(create_store(spark, out_dir), extract_df, "first", on_invalid="fail")
    assert row_counts(spark, out_dir) == [3, 7, 5, 5]


def test_reading_files_stages_data_and_quarantines_malformed_lines(
    spark, awkward, awkward_dir, out_dir
):
    parsed_df = files.read_extract_files(spark, awkward_dir, out_dir)
    raw_lines = {
        (row["file_name"], row["line_no"]): row["line"] for row in awkward["file_lines"]
    }
    malformed_keys = collect_tuples(
        parsed_df.filter("kind = 'malformed'").select("file_name", "line_no")
    )
    quarantine_df = spark.read.parquet(f"{out_dir}/lines/kind=malformed")
    assert_same_rows(
        quarantine_df.select(FILE_LINES.columns),
        [(*key, raw_lines[key]) for key in malformed_keys],
    )
    staging_df = spark.read.parquet(f"{out_dir}/lines/kind=data")
    assert_same_rows(
        staging_df.drop("line"), parsed_df.filter("kind = 'data'").drop("kind")
    )


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_file_load_counts_reconcile_with_source_lines(
    spark, request, tmp_path, out_dir, source
):
    data_dir = request.getfixturevalue(source)
    lines = expected_result("read_extract_files", data_dir)
    staged = expected_result("stage_extract_files", data_dir)
    connection = connect_duckdb(
        write_data_folder(tmp_path / "staged", extract=staged.to_pylist())
    )
    connection.register("lines", lines).register("staged", staged)
    expected = connection.sql(f"""
        SELECT file_name, count_if(kind IN ('header', 'blank')), count_if(kind = 'malformed'),
               count(*) FILTER (NOT is_valid), count(*) FILTER (src_seq = first_seq),
               count(*) FILTER (is_valid), count(line_value) FILTER (is_valid),
               count(judged.invoice_reference) FILTER (is_valid), sum(total_value) FILTER (is_valid)
        FROM lines
        LEFT JOIN staged USING (file_name, line_no)
        LEFT JOIN (
            SELECT *, min(src_seq) FILTER (is_valid) OVER (PARTITION BY supplier_name) AS first_seq
            FROM ({crosscheck.build_query("judged_rows")})
        ) judged USING (src_seq)
        GROUP BY file_name""")
    assert_same_rows(
        files.migrate_extract_files(spark, data_dir, out_dir, "files"),
        expected.fetchall(),
    )
    assert validate_foreign_keys(spark, out_dir).isEmpty()
    assert [Store(spark, out_dir).parts(table) for table in MODEL_TABLES] == [
        ["files"]
    ] * 4


def write_delivery(data_dir: Path, rows: list[dict]) -> str:
    """Write the rows to a data directory as both an extract table and raw CSV file lines."""
    lines = (
        ",".join(f'"{row.get(name) or ""}"' for name in EXTRACT.text_columns)
        for row in rows
    )
    file_lines = [
        {"file_name": "f", "line_no": r["src_seq"], "line": line}
        for r, line in zip(rows, lines)
    ]
    return write_data_folder(data_dir, extract=rows, file_lines=file_lines)


@pytest.mark.parametrize(
    "job",
    [
        "load_and_report",
        "migrate_extract_files",
        "migrate_orders",
        "migrate_orders_all_or_nothing",
        "refresh_supplier_months",
    ],
)
def test_appends_new_extract_and_skips_duplicate_extract(spark, tmp_path, out_dir, job):
    def load_and_count_orders(dir_name: str, rows: list[dict], *load_id: str) -> int:
        result_df = all_jobs()[job](
            spark, write_delivery(tmp_path / dir_name, rows), out_dir, *load_id
        )
        if job == "refresh_supplier_months":
            return sum(row.total_orders for row in result_df.collect())
        return Tables(spark, out_dir).orders.count()

    assert load_and_count_orders("first", VALID_ROWS[:3], "monday") == 3
    assert load_and_count_orders("second", VALID_ROWS[3:5]) == 5
    assert load_and_count_orders("third", VALID_ROWS[5:]) == 7
    assert load_and_count_orders("copy in another order", VALID_ROWS[2::-1]) == 7
    with pytest.raises(ReusedIdError):
        load_and_count_orders("other rows", VALID_ROWS[:2], "monday")


def test_stages_initial_files_without_existing_extract(spark, tmp_path):
    lines = [{"file_name": "f", "line_no": 1, "line": "PO1" + "," * 16}]
    write_rows(tmp_path / f"{FILE_LINES.name}.parquet", FILE_LINES, lines)
    staged_df = files.stage_extract_files(spark, str(tmp_path))
    assert collect_tuples(staged_df.select("src_seq", "batch_id", "order_ref")) == [
        (1, 1, "PO1")
    ]
