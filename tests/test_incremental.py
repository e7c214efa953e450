"""Tests that incremental tables reach the same state regardless of how loads are batched, replayed or interrupted."""

import random
from datetime import date
from pathlib import Path

import pytest

from campuslake.operators.frames import create_literal_table
from campuslake.plans.balances import InvoiceBalances
from campuslake.plans.history import CustomerHistory, build_customer_snapshot
from campuslake.sources.batches import AppendTable, UpsertTable
from campuslake.sources.extract import read_silver_tables
from tests.comparison import assert_matches_sql
from tests.helpers import collect_by_key, values
from tests.school import make_bronze_tables, make_silver_tables

PAIR_SCHEMA = "id bigint, value bigint"
SNAPSHOT_SCHEMA = "customer_id bigint, segment string, running_subscriptions bigint"

EXPECTED_BALANCES_SQL = """
    SELECT invoice_id, count(payment_id) AS payment_count, total - coalesce(sum(amount), 0) AS balance_amount
    FROM invoices LEFT JOIN (SELECT DISTINCT * FROM payments) USING (invoice_id)
    GROUP BY invoice_id, total
"""


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    rng = random.Random(8)
    table = UpsertTable(spark, str(tmp_path), PAIR_SCHEMA, key=["id"], compact_every=3)
    states = [{}]
    for batch in range(11):
        updates = {key: batch for key in rng.sample(range(8), rng.randrange(4))}
        table.commit(batch, create_literal_table(spark, updates.items(), PAIR_SCHEMA))
        states.append({**states[-1], **updates})
        assert sorted(map(tuple, table.read().drop("batch").collect())) == sorted(
            states[-1].items()
        )
    for before in (0, 3, 9):
        assert sorted(map(tuple, table.read(before).drop("batch").collect())) == sorted(
            states[before].items()
        )
    assert {Path(file).parent.name for file in table.read().inputFiles()} <= {
        "snapshot-a",
        "batch-10",
    }


def test_uncommitted_batches_are_ignored_and_commits_are_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIR_SCHEMA)
    table.commit(1, create_literal_table(spark, [(1, 1)], PAIR_SCHEMA))
    create_literal_table(spark, [(9, 9)], PAIR_SCHEMA).write.parquet(
        str(tmp_path / "batch-5")
    )
    assert [row.id for row in table.read().collect()] == [1]

    table.commit(5, create_literal_table(spark, [(2, 2)], PAIR_SCHEMA))
    table.commit(1, create_literal_table(spark, [(3, 3)], PAIR_SCHEMA))
    assert sorted(row.id for row in table.read().collect()) == [1, 2]
    with pytest.raises(ValueError, match="too late"):
        table.commit(4, create_literal_table(spark, [], PAIR_SCHEMA))


def test_payments_apply_exactly_once_with_late_arriving_invoices(
    spark, tmp_path, monkeypatch
):
    def merge(load_id, invoice_ids, payments):
        silver = make_silver_tables(
            spark,
            invoices=[{"invoice_id": invoice_id} for invoice_id in invoice_ids],
            payments=[
                {"payment_id": key, "invoice_id": invoice_id, "amount": "40"}
                for key, invoice_id in payments
            ],
        )
        balances = InvoiceBalances(spark, str(tmp_path))
        balances.merge(load_id, silver["invoices"], silver["payments"])
        stored_rows = collect_by_key(balances.read(), "invoice_id")
        return {
            key: values(row, "paid_amount last_change")
            for key, row in stored_rows.items()
        }

    def fail_commit(*_):
        raise OSError("stopped after the ledger was written")

    assert merge(1, [1, 2], [(1, 1), (1, 1), (2, 3)]) == {
        1: (40, "inserted"),
        2: (0, "inserted"),
    }

    second_load = (2, [3], [(1, 1), (3, 2), (4, 9), (5, None)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "commit", fail_commit)
        merge(*second_load)
    with pytest.raises(ValueError, match="Load 2 was stopped"):
        merge(3, [], [])
    for _ in range(2):
        assert merge(*second_load) == {
            1: (40, "unchanged"),
            2: (40, "updated"),
            3: (40, "inserted"),
        }


def test_balances_are_independent_of_batch_boundaries(spark, extracts, tmp_path):
    silver = read_silver_tables(spark, extracts["awkward"])
    balances = InvoiceBalances(spark, str(tmp_path))
    invoices, payments = (
        silver[name].randomSplit([1.0, 1.0, 1.0], seed=1)
        for name in ("invoices", "payments")
    )
    for load_id, tables in enumerate(zip(invoices, payments)):
        balances.merge(load_id, *tables)
    merged_df = balances.read().select("invoice_id", "payment_count", "balance_amount")
    assert_matches_sql(merged_df, EXPECTED_BALANCES_SQL, extracts["awkward"])


def test_snapshot_counts_subscriptions_active_at_midnight(spark):
    date_ranges = [
        ("2023-06-01", None),
        ("2023-06-01", "2024-01-01"),
        ("2023-06-01", "2023-12-31 23:59:59"),
        ("2023-06-01", "2023-05-01"),
        ("2024-01-01", None),
        (None, None),
    ]
    bronze = make_bronze_tables(
        spark,
        customers=[{}, {}, {"created_at": "2024-01-01"}, {"created_at": None}],
        subscriptions=[
            {"start_date": start, "end_date": end} for start, end in date_ranges
        ],
    )
    snapshot = build_customer_snapshot(bronze, date(2024, 1, 1)).collect()
    assert {row.customer_id: row.running_subscriptions for row in snapshot} == {
        1: 2,
        2: 0,
    }


def test_scd2_history_opens_and_closes_versions_with_stable_surrogate_keys(
    spark, tmp_path
):
    history = CustomerHistory(spark, str(tmp_path))
    seen_keys = {}
    day1, day2, day3 = (date(year, 1, 1) for year in (2023, 2024, 2025))
    snapshots = {
        day1: {1: 0, 2: 1, 3: 1},
        day2: {1: 0, 2: 2, 4: 0},
        day3: {1: 0, 2: 1, 3: 1, 4: 0},
    }
    for day in (day1, day2, day2, day3, day1):
        rows = [
            (customer_id, None, active_count)
            for customer_id, active_count in snapshots[day].items()
        ]
        history.merge(create_literal_table(spark, rows, SNAPSHOT_SCHEMA), day)
        versions = collect_by_key(history.read(), "customer_id", "valid_from")
        assert all(
            seen_keys.setdefault(version, row.version_key) == row.version_key
            for version, row in versions.items()
        )

    assert len(set(seen_keys.values()) - {None}) == len(seen_keys)
    assert {
        version: values(row, "running_subscriptions valid_to is_current")
        for version, row in versions.items()
    } == {
        (1, day1): (0, None, True),
        (2, day1): (1, day2, False),
        (2, day2): (2, day3, False),
        (2, day3): (1, None, True),
        (3, day1): (1, day2, False),
        (3, day3): (1, None, True),
        (4, day2): (0, None, True),
    }


def test_append_table_compacts_batches_and_reuses_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIR_SCHEMA, compact_every=2)
    for batch in range(9):
        for _ in range(2):
            table.commit(
                10 * batch, create_literal_table(spark, [(batch, 0)], PAIR_SCHEMA)
            )
        assert sorted(row.id for row in table.read().collect()) == list(
            range(batch + 1)
        )
    assert sorted(row.id for row in table.read(before=30).collect()) == [0, 1, 2]
    assert [row.id for row in table.read_batch(80).collect()] == [8]
    assert (
        len(list(tmp_path.glob("batch-*"))),
        len(list(tmp_path.glob("segment-*"))),
    ) == (4, 4)
