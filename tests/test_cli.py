"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from orderloom import cli
from orderloom.jobs import all_jobs
from tests.example import VALID_ROWS
from tests.support import write_data_folder, collect_tuples


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_runs_load_and_report_jobs_by_name(spark, tmp_path, out_dir, capsys):
    data_dir = write_data_folder(tmp_path / "in", extract=VALID_ROWS)
    save_dir = str(tmp_path / "saved")
    cli.main(["migrate_orders", data_dir, "--out-dir", out_dir, "--on-invalid", "fail"])
    assert "o'neil-sons" in capsys.readouterr().out

    cli.main(
        [
            "supplier_monthly_summary",
            out_dir,
            "--start",
            "2024-07-01",
            "--save",
            save_dir,
        ]
    )
    assert sorted(
        collect_tuples(spark.read.parquet(save_dir).select("total_orders"))
    ) == [(1,), (3,)]

    statement = "SELECT format_amount(sum(item_amount)) FROM po_items"
    cli.main(["sql_cleansing", out_dir, "--statement", statement])
    assert "10,310.50" in capsys.readouterr().out

    cli.main(
        ["sql_cleansing", out_dir, "--statement", "SELECT message FROM diagnostics"]
    )
    assert "Invalid Invoice Amount: 1.2.3" in capsys.readouterr().out


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_help_and_readme_list_all_jobs():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    help_text = cli.build_parser().format_help()
    assert [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
