"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and retries."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.jobs import all_jobs
from orderloom.model import EXTRACT, ORDERS
from orderloom.sources.folders import HadoopPath, get_shared_folder
from orderloom.sources.store import Change, Store, Version
from orderloom.streaming import migrate, rolling
from orderloom.streaming.totals import (
    MONTHLY_SUMMARIES,
    SUMMARY_VALUES,
    SUPPLIER_MONTH_TOTALS,
    stream_median_totals,
    stream_supplier_month_totals,
)
from tests.support import (
    TABLES,
    assert_matches_sql,
    assert_near_rank,
    expected_result,
    collect_tuples,
    write_rows,
)

EXACT_STREAMS = [
    "stream_conversion_failures",
    "stream_deduplicate_extract",
    "stream_invoice_actions",
    "stream_load_deliveries",
    "stream_orders_awaiting_invoice",
    "stream_region_spend",
    "stream_supplier_month_totals",
]


def deliveries(data_dir: Path, tables: dict, num_batches: int) -> Iterator[str]:
    """Write extract batches in ``src_seq`` order, not event time; yield ``data_dir`` after each."""
    for name, table in TABLES.items():
        if table is not EXTRACT:
            write_rows(data_dir / f"{table.name}.parquet", table, tables.get(name, ()))
    rows = sorted(tables["extract"], key=lambda row: row["src_seq"])
    for i in range(num_batches):
        batch = rows[i * len(rows) // num_batches : (i + 1) * len(rows) // num_batches]
        staging_path = data_dir / f"{EXTRACT.name}.parquet" / ".arriving"
        write_rows(staging_path, EXTRACT, batch)
        staging_path.rename(staging_path.with_name(f"{i}.parquet"))
        yield str(data_dir)


@pytest.fixture(autouse=True)
def merge_parts_early(monkeypatch):
    monkeypatch.setattr(rolling, "PARTS_PER_TIER", 2)
    monkeypatch.setattr(migrate, "LOADS_PER_PART", 2)


@pytest.mark.parametrize("job", EXACT_STREAMS)
def test_result_is_up_to_date_after_each_restart(
    spark, awkward, tmp_path, out_dir, job
):
    for data_dir in deliveries(tmp_path / "in", awkward, 3):
        assert_matches_sql(all_jobs()[job](spark, data_dir, out_dir), job, data_dir)


@pytest.mark.parametrize(
    "job", ["stream_invoice_actions", "stream_orders_awaiting_invoice"]
)
def test_state_lookup_works_without_broadcast_joins(
    spark, as_if_large, awkward, tmp_path, job
):
    for data_dir in deliveries(tmp_path / "in", awkward, 2):
        assert_matches_sql(
            all_jobs()[job](spark, data_dir, str(tmp_path / "out")), job, data_dir
        )


def test_each_batch_is_visible_to_readers_while_stream_runs(
    spark, awkward, tmp_path, out_dir
):
    job = "stream_supplier_month_totals"
    input_dir = tmp_path / "in"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            all_jobs()[job], spark, str(input_dir), out_dir, every="1 second"
        )
        try:
            for version, data_dir in enumerate(deliveries(input_dir, awkward, 2), 1):
                deadline = time.monotonic() + 120
                while Store(spark, out_dir).version < version:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
                assert_matches_sql(
                    SUPPLIER_MONTH_TOTALS.read(Store(spark, out_dir)), job, data_dir
                )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(future.result(), job, data_dir)


@pytest.mark.parametrize(
    ("job", "committed"),
    [
        ("stream_load_deliveries", True),
        ("stream_region_spend", True),
        ("stream_supplier_month_totals", True),
        ("stream_invoice_actions", False),
    ],
)
def test_interrupted_micro_batch_is_applied_exactly_once(
    spark, awkward, tmp_path, out_dir, monkeypatch, job, committed
):
    original_commit = Change.commit

    def fail_first_micro_batch(change, **options):
        is_micro_batch = change.id.endswith("/0")
        if committed or not is_micro_batch:
            original_commit(change, **options)
        if is_micro_batch:
            raise InterruptedError

    batches = deliveries(tmp_path / "in", awkward, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Change, "commit", fail_first_micro_batch)
        all_jobs()[job](spark, next(batches), out_dir)

    data_dir = next(batches)
    assert_matches_sql(all_jobs()[job](spark, data_dir, out_dir), job, data_dir)


def test_medians_stay_within_rank_tolerance_across_restarts(
    spark, awkward, tmp_path, out_dir
):
    for data_dir in deliveries(tmp_path / "in", awkward, 3):
        medians = collect_tuples(stream_median_totals(spark, data_dir, out_dir))
        totals_by_month = defaultdict(list)
        for row in expected_result("converted_rows", data_dir).to_pylist():
            if row["order_day"] and row["total_value"] is not None:
                totals_by_month[row["order_day"].replace(day=1)].append(
                    row["total_value"]
                )

        assert sorted(month for month, *_ in medians) == sorted(totals_by_month)
        for month, count, median in medians:
            assert count == len(totals_by_month[month])
            assert_near_rank(median, totals_by_month[month], 0.5, 0.02)


def test_long_running_stream_compacts_parts_and_prunes_change_ids(
    spark, awkward, tmp_path, out_dir
):
    for data_dir in deliveries(tmp_path / "in", awkward, 4):
        stream_supplier_month_totals(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    assert len(store.parts(SUPPLIER_MONTH_TOTALS.table)) <= rolling.PARTS_PER_TIER
    assert store.state["changes"] == ["supplier_month_totals/3"]


def test_long_running_load_bounds_parts_change_ids_and_scratch_folders(
    spark, as_if_large, awkward_dir
):
    def list_dirs(prefix: str) -> set[str]:
        return {
            name
            for name in HadoopPath(spark, shared_dir).names()
            if name.startswith(prefix)
        }

    shared_dir = f"{get_shared_folder(spark)}/orderloom"
    scratch_dirs_before = list_dirs("scratch")
    replay_dirs_before = list_dirs("replay")
    migrate.stream_migrate_orders(spark, awkward_dir, instalments=4)
    store = Store(
        spark, f"{shared_dir}/{(list_dirs('replay') - replay_dirs_before).pop()}"
    )
    assert store.state["changes"] == ["opening", "stream-load/0/3"]
    assert store.parts(ORDERS)[1:] == ["stream-load/2/3"]
    # The replay starts the stream twice.
    assert len(list_dirs("scratch") - scratch_dirs_before) == 2


@pytest.mark.parametrize(
    "job", ["stream_invoice_actions", "stream_orders_awaiting_invoice"]
)
def test_late_arriving_record_reads_only_affected_history_partitions(
    spark, tmp_path, out_dir, monkeypatch, job
):
    def make_row(src_seq: int, month: int, status: str | None) -> dict:
        recorded_at = datetime(2023, 1, 10, tzinfo=UTC) + timedelta(30 * month, src_seq)
        invoice = {"invoice_reference": status and "TBA", "invoice_status": status}
        return {
            "src_seq": src_seq,
            "recorded_at": recorded_at,
            "supplier_name": "Ash",
            "order_ref": f"PO{month}",
            **invoice,
        }

    monkeypatch.setattr(rolling, "PARTS_PER_TIER", 16)
    history = [make_row(n, n // 2, "Pending" if n % 2 else None) for n in range(48)]
    (data_dir,) = deliveries(tmp_path / "in", {"extract": history}, 1)
    all_jobs()[job](spark, data_dir, out_dir)

    requested_paths = []
    original_paths = Version.paths

    def spy_paths(version, table, parts=None) -> list[str]:
        paths = original_paths(version, table, parts)
        requested_paths.extend(paths if spark.streams.active else [])
        return paths

    monkeypatch.setattr(Version, "paths", spy_paths)
    write_rows(
        Path(data_dir, f"{EXTRACT.name}.parquet", "late.parquet"),
        EXTRACT,
        [make_row(99, 3, "Paid")],
    )
    assert_matches_sql(all_jobs()[job](spark, data_dir, out_dir), job, data_dir)
    assert 1 <= len(requested_paths) <= 2


def test_quantile_summary_size_is_bounded_for_many_large_totals(
    spark, tmp_path, out_dir
):
    totals = [10**17 + Decimal(n * 7_919 % 100_000) / 1_000 for n in range(100_000)]
    extract = [
        {"src_seq": n, "order_date": "1-3-2024", "order_total_amount": str(total)}
        for n, total in enumerate(totals)
    ]
    for data_dir in deliveries(tmp_path / "in", {"extract": extract}, 2):
        ((_, count, median),) = collect_tuples(
            stream_median_totals(spark, data_dir, out_dir)
        )
        assert_near_rank(median, totals[:count], 0.5, 0.002)
    assert count == len(totals)
    assert Store(spark, out_dir).read(MONTHLY_SUMMARIES.table).count() <= SUMMARY_VALUES
