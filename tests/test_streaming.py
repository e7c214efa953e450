"""Test that streams process records exactly once, even after a crash between a batch write and its checkpoint commit."""

from datetime import datetime
from pathlib import Path

from campuslake.streaming.base import STATE_SETTINGS
from campuslake.streaming.jobs import (
    GradeQualityMonitor,
    InvoiceBalanceStream,
    ProductSalesStream,
    SilverStream,
)
from tests.helpers import collect_by_key, values
from tests.school import make_bronze_table, make_silver_tables


def run_stream_with_crash_recovery(lake, job_factory, first_batch, second_batch):
    """Process the first batch, delete its checkpoint commits to simulate a crash, and restart with the second batch."""
    input_path = f"{lake.root}/inbox"
    job = job_factory()
    make_bronze_table(lake.spark, job.source.name, first_batch).write.parquet(
        f"{input_path}/1"
    )
    job.catch_up(input_path)
    for commit_file in Path(job.root, "progress", "commits").iterdir():
        commit_file.unlink()

    make_bronze_table(lake.spark, job.source.name, second_batch).write.parquet(
        f"{input_path}/2"
    )
    return job_factory().catch_up(input_path)


def test_silver_stream_cleanses_and_appends_subscriptions(lake):
    subscriptions_df = run_stream_with_crash_recovery(
        lake,
        lambda: SilverStream(lake, "subscriptions"),
        [{}, {"end_date": "2024-03-09"}],
        [{"subscription_id": 3}],
    )
    flags = {
        key: row.end_date_quality_valid
        for key, row in collect_by_key(subscriptions_df, "subscription_id").items()
    }
    assert flags == {1: True, 2: False, 3: True}
    assert lake.silver.tables()["subscriptions"].count() == 3


def test_each_invoice_line_is_written_once(spark, lake):
    sales_df = run_stream_with_crash_recovery(
        lake,
        lambda: ProductSalesStream(lake, make_silver_tables(spark)),
        [{}, {"invoice_item_id": 1}],
        [{}, {"invoice_id": None}, {"product_id": 9}],
    )
    assert {
        key: values(row, "currency sku")
        for key, row in collect_by_key(sales_df, "invoice_item_id").items()
    } == {
        1: ("USD", "LAB-1"),
        2: (None, "LAB-1"),
        3: ("USD", None),
    }
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)
    state_schemas = b"".join(
        path.read_bytes()
        for path in Path(lake.root).glob("streams/*/progress/state/**/schema")
    )
    assert b"invoice_item_id" in state_schemas and b"decimal" not in state_schemas


def test_invoice_balances_handle_late_duplicate_and_undated_payments(spark, lake):
    silver = make_silver_tables(spark, invoices=[{}, {}, {"total": None}, {}])
    first_batch = [
        {"amount": "60"},
        {"invoice_id": 2, "amount": "100.02"},
        {"invoice_id": 9},
    ]
    second_batch = [
        first_batch[0],
        {"payment_id": 4, "amount": "39.99", "paid_at": "2020-01-01"},
        {"payment_id": 5, "invoice_id": 3, "amount": None, "paid_at": "soon"},
    ]
    balances = collect_by_key(
        run_stream_with_crash_recovery(
            lake, lambda: InvoiceBalanceStream(lake, silver), first_batch, second_batch
        ),
        "invoice_id",
    )
    assert {
        key: values(row, "payment_count first_payment_at balance_state")
        for key, row in balances.items()
    } == {
        1: (2, datetime(2020, 1, 1), "balanced"),
        2: (1, datetime(2024, 3, 20), "overpaid"),
        3: (1, None, None),
    }


def test_quality_violations_are_counted_by_grade_date(spark, lake):
    first_batch = [{"score": "101"}, {"graded_at": "2024-03-02"}, {"graded_at": None}]
    second_batch = [
        first_batch[0],
        {"grade_id": 4, "weight": None, "enrollment_id": None},
        {"grade_id": 5, "graded_at": "2024-03"},
    ]
    daily_metrics_df = run_stream_with_crash_recovery(
        lake,
        lambda: GradeQualityMonitor(lake, make_silver_tables(spark)),
        first_batch,
        second_batch,
    )
    assert sorted(map(tuple, daily_metrics_df.collect())) == [
        ("2024-03-01", 3, 1, 2, 1, 1, True),
        ("2024-03-02", 1, 0, 0, 0, 0, False),
        ("missing", 1, 0, 0, 0, 0, False),
        ("unreadable", 1, 0, 0, 0, 0, True),
    ]
