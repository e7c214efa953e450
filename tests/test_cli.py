"""End-to-end tests for jobs run through the CLI."""

import uuid
from pathlib import Path

import pytest

from campuslake.cli import main
from tests.extracts import write_extract
from tests.school import make_bronze_table, make_rows


@pytest.fixture
def run(lake):
    def run_command(*args, namespace=lake.warehouse.namespace):
        return main([*args, "--lake", lake.root, "--namespace", namespace], lake.spark)

    return run_command


def test_incremental_jobs_print_table_summaries(spark, lake, run, tmp_path, capsys):
    def run_and_capture(*args):
        assert run(*args) == 0
        return capsys.readouterr().out.replace(" ", "")

    extract_path = write_extract(
        tmp_path,
        {
            "invoices": make_rows("invoices", [{}, {}]),
            "payments": make_rows("payments"),
        },
    )
    assert "|inserted|2|" in run_and_capture(
        "balances", "--extract", extract_path, "--load", "1"
    )

    for name in ("customers", "subscriptions"):
        lake.bronze.write(f"billing/{name}", make_bronze_table(spark, name))
    assert "|true|1|" in run_and_capture("history", "--day", "2024-04-01")

    make_bronze_table(spark, "leads", [{}] * 3).write.parquet(str(tmp_path / "inbox"))
    assert "|3|" in run_and_capture(
        "stream", "leads", "--inbox", str(tmp_path / "inbox")
    )


def test_missing_layer_error_includes_table_name(run, capsys):
    assert run("inventory") == 1
    assert "enrollments was not found" in capsys.readouterr().err
