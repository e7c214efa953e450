"""Tests for data quality rules: null handling, boundary values and how violations are reported."""

import logging
from collections import Counter
from decimal import Decimal

import pytest

from campuslake.errors import DuplicateKeyError
from campuslake.operators.frames import create_literal_table
from campuslake.quality import checks, findings, reconciliation
from campuslake.quality.rules import RULES, Rule
from tests.helpers import collect_single_row, values
from tests.school import make_bronze_tables, make_bronze_table


def make_column_overrides(column, *column_values):
    return [{column: value} for value in column_values]


def get_rules_for_tables(*table_names):
    return [rule for rule in RULES if rule.table in table_names]


def test_there_are_95_blocking_rules_and_one_warning():
    assert Counter(rule.severity for rule in RULES) == {"blocking": 95, "warning": 1}
    assert len({(rule.name, rule.table, rule.column) for rule in RULES}) == 96


def test_type_parsing_counts_unparseable_numeric_strings(spark):
    rows = [("1", "2.0", "7.50"), ("2", "two", None), ("3", "3", "7,50")]
    bronze = {
        "payments": create_literal_table(
            spark, rows, "payment_id string, invoice_id string, amount string"
        )
    }
    report = checks.validate_type_parsing(bronze)
    invalid_counts = {row.column_name: row.invalid_rows for row in report.collect()}
    assert invalid_counts == {"payment_id": 0, "invoice_id": 2, "amount": 1}


def test_weights_exactly_at_the_tolerance_pass(spark):
    weights = {1: "0.99", 2: "1.01", 3: "1.0101", 4: None, None: "7"}
    grades = [
        {"enrollment_id": enrollment_id, "weight": weight}
        for enrollment_id, weight in weights.items()
    ]
    report = checks.validate_grade_weights(make_bronze_tables(spark, grades=grades))
    assert tuple(collect_single_row(report)) == (4, 2, 0, Decimal("1.0101"), False)


def test_all_contacts_with_duplicate_email_are_reported(spark):
    contacts = make_bronze_table(
        spark,
        "contacts",
        make_column_overrides("email", "a", "a", "b", "A", None, None),
    )
    collisions = findings.find_email_collisions(contacts).collect()
    assert {row.contact_id: row.contacts_with_email for row in collisions} == {
        1: 2,
        2: 2,
    }


def test_student_with_multiple_customers_raises_in_strict_mode_and_is_reported_otherwise(
    spark,
):
    bronze = make_bronze_tables(
        spark,
        customers=make_column_overrides("external_ref", "S1", "S1", "S1", None, None),
        enrollments=[{}, {}],
    )
    tables = bronze["customers"], bronze["students"], bronze["enrollments"]
    with pytest.raises(DuplicateKeyError):
        reconciliation.build_identity_bridge(*tables)
    bridge_row = collect_single_row(
        reconciliation.build_identity_bridge(*tables, strict=False)
    )
    assert values(
        bridge_row, "customer_id customer_count is_conflict extra_join_rows"
    ) == (1, 3, True, 4)
