"""Tests that quarantining loses no rows and produces tables that pass the quality gate."""

import re

from campuslake.plans import quarantine as job
from campuslake.quality.rules import RULES
from campuslake.runtime import checkpointed, session_settings
from campuslake.sources.tables import TableSet
from tests.helpers import collect_by_key, get_executed_plan, values
from tests.school import make_bronze_tables


def select_tables_and_rules(bronze, *names):
    tables = TableSet(
        bronze.place, {name: bronze.domains[name] for name in names}, bronze.__getitem__
    )
    return tables, [rule for rule in RULES if rule.table in names]


def test_quarantine_cascades_to_child_rows_and_preserves_raw_values(spark, lake):
    bronze = make_bronze_tables(
        spark,
        customers=[{}, {"created_at": "31/01/2024"}],
        invoices=[{}, {"customer_id": 2}],
        payments=[
            {},
            {"invoice_id": 2},
            {"payment_id": 2, "invoice_id": 2},
            {"invoice_id": 2, "amount": "-1"},
        ],
    )
    tables, rules = select_tables_and_rules(bronze, "customers", "invoices", "payments")
    job.quarantine(tables, lake, rules)

    def collect_quarantined(table_name, column):
        rows = lake.quarantine.read(f"billing/{table_name}").collect()
        return sorted(
            values(row, f"{column} quarantine_stage quarantine_reason") for row in rows
        )

    assert collect_quarantined("customers", "created_at") == [
        ("31/01/2024", "invalid", "date_parsing: created_at")
    ]
    assert collect_quarantined("invoices", "invoice_id") == [
        (2, "orphan", "foreign_key: customer_id")
    ]
    assert collect_quarantined("payments", "payment_id") == [
        (2, "orphan", "foreign_key: invoice_id"),
        (2, "repeat", "copy of another row"),
        (4, "invalid", "numeric_range: amount"),
    ]
    assert [
        row.payment_id for row in lake.silver.read("billing/payments").collect()
    ] == [1]


def test_large_duplicate_groups_are_fully_written_by_multiple_tasks(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(job, "COPIES_PER_CHUNK", 10)
    duplicates = [
        {"lead_id": lead_id}
        for lead_id, count in {1: 95, 2: 10, 3: 11, 4: 20}.items()
        for _ in range(count)
    ]
    tables, rules = select_tables_and_rules(
        make_bronze_tables(spark, leads=duplicates), "leads"
    )
    assert values(
        job.quarantine(tables, lake, rules).first(), "repeat_rows kept_rows"
    ) == (132, 4)
    assert len(lake.quarantine.read("crm/leads").inputFiles()) > 2


def test_otherwise_valid_rows_with_primary_key_conflict_are_all_quarantined(
    spark, lake
):
    customers = [
        {},
        {},
        {"customer_id": 2, "segment": "institution"},
        {"customer_id": 1, "created_at": "never"},
    ]
    bronze = make_bronze_tables(
        spark, customers=customers, invoices=[{}, {"customer_id": 2}]
    )
    tables, rules = select_tables_and_rules(bronze, "customers", "invoices")
    summary = collect_by_key(job.quarantine(tables, lake, rules), "table_name")
    assert values(summary["customers"], "invalid_rows kept_rows") == (3, 1)
    assert values(summary["invoices"], "orphan_rows kept_rows") == (1, 1)
    conflicts_df = lake.quarantine.read("billing/customers").filter(
        "quarantine_reason = 'primary_key: conflict'"
    )
    assert sorted(row.segment for row in conflicts_df.collect()) == [
        "individual",
        "institution",
    ]


def test_columns_are_cast_only_after_shuffle_join_with_parent(spark, lake, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(job, "checkpointed", checkpoint_spy)
    bronze = make_bronze_tables(
        spark, customers=[{}], invoices=[{}, {"customer_id": 9}]
    )
    tables, rules = select_tables_and_rules(bronze, "customers", "invoices")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        counts = collect_by_key(
            job.quarantine(lake.bronze.write_all(tables), lake, rules), "table_name"
        )
    assert values(counts["invoices"], "orphan_rows kept_rows") == (1, 1)
    after_join, before_join = re.split(r"\w+Join", plans[-1], maxsplit=1)
    assert "timestamp_ntz" in after_join and "timestamp_ntz" not in before_join
