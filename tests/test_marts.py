"""Tests for marts against hand-calculated results, and for audits against injected defects."""

from decimal import Decimal

import pytest

from campuslake.marts.registry import MARTS
from campuslake.model import TABLES, with_string_keys
from campuslake.operators.frames import (
    derive,
    create_literal_table,
    summarise,
    union_all,
)
from campuslake.sources.tables import TableSet, cleanse_tables
from tests.helpers import collect_by_key, collect_single_row, values
from tests.school import make_bronze_tables, make_silver_tables


def mart(spark, name, **overrides):
    return collect_by_key(
        MARTS[name].build(make_silver_tables(spark, **overrides)), MARTS[name].key
    )


def test_grades_are_normalized_by_actual_weight_sum(spark):
    scores = [
        (1, "80", "0.2"),
        (1, "60", "0.3"),
        (2, "70", "0"),
        (3, "100", "0.67"),
        (3, "100", "0.34"),
        (4, None, "1"),
    ]
    grades = [
        dict(zip(("enrollment_id", "score", "weight"), record)) for record in scores
    ]
    rows = mart(spark, "academic_performance", enrollments=[{}] * 5, grades=grades)
    columns = (
        "assessment_count weight_sum normalized_grade has_grades has_invalid_weight_sum"
    )
    assert [values(rows[enrollment_id], columns) for enrollment_id in range(1, 6)] == [
        (2, Decimal("0.5"), 68, True, True),
        (1, 0, None, True, True),
        (2, Decimal("1.01"), 100, True, False),
        (1, 1, 0, True, False),
        (0, None, None, False, False),
    ]


def test_invoices_are_settled_within_one_cent(spark):
    payments = [(1, "99.99"), (2, "99.98"), (3, "60"), (3, "60"), (4, "5")]
    rows = mart(
        spark,
        "invoice_financial",
        invoices=[{}, {}, {}, {"total": None}, {"total": "0", "status": "overdue"}],
        invoice_items=[
            {"invoice_id": 3, "line_total": total} for total in ("30", "30", "40.01")
        ],
        payments=[
            {"invoice_id": invoice_id, "amount": amount}
            for invoice_id, amount in payments
        ],
    )
    columns = "outstanding_amount overpayment_amount is_balanced is_outstanding payment_status_matches_balance"
    assert [values(rows[invoice_id], columns) for invoice_id in range(1, 6)] == [
        (Decimal("0.01"), 0, True, False, True),
        (Decimal("0.02"), 0, False, True, False),
        (0, 20, False, False, True),
        (None, None, False, False, True),
        (0, 0, True, False, False),
    ]
    assert values(rows[3], "invoice_item_count payment_count paid_amount") == (
        3,
        2,
        120,
    )
    assert values(rows[3], "invoice_item_difference invoice_items_match_header") == (
        Decimal("0.01"),
        True,
    )
    assert values(rows[5], "invoice_item_difference invoice_items_match_header") == (
        0,
        False,
    )


def test_invoice_line_preserves_unmatched_foreign_keys(spark):
    line = mart(
        spark,
        "product_sales",
        invoice_items=[{"invoice_id": 9, "product_id": 8, "unit_price": "1.005"}],
    )[1]
    columns = "invoice_id product_id sku currency is_student_customer unit_price"
    assert values(line, columns) == (9, 8, None, None, False, Decimal("1.00"))


def test_duration_uses_repaired_end_date(spark):
    overrides = [
        {"end_date": end} for end in ("2024-03-09", "2024-03-10", "2024-04-10")
    ]
    rows = mart(spark, "subscription_portfolio", subscriptions=overrides)
    assert [
        values(rows[n], "duration_days invalid_end_date_flag") for n in (1, 2, 3)
    ] == [
        (None, True),
        (-1, False),
        (30, False),
    ]


def test_null_stage_is_open_and_unknown_lead_status_sets_no_flags(spark):
    opportunity = mart(
        spark,
        "crm_opportunity",
        opportunities=[{"stage": None}],
        activities=[{}, {"type": "sms"}],
    )[1]
    assert values(
        opportunity, "is_open is_closed activity_count call_activity_count"
    ) == (True, False, 2, 1)
    lead = mart(spark, "crm_lead", leads=[{"status": "archived"}])[1]
    assert [flag for name, flag in lead.asDict().items() if name.startswith("is_")] == [
        False
    ] * 7


def test_student_360_aggregates_all_customers_and_uses_first_customer_attributes(spark):
    rows = mart(
        spark,
        "student_360",
        students=[{}, {"student_id": "S2"}],
        customers=[{"segment": None}, {"segment": "institution"}],
        invoices=[{}, {"customer_id": 2, "currency": "EUR"}],
        enrollments=[{}, {}],
        grades=[{"score": "70.01"}, {"enrollment_id": 2, "score": "80.04"}],
    )
    columns = "customer_id customer_segment invoice_count invoice_currency_count average_normalized_grade"
    assert values(rows["S1"], columns) == (1, None, 2, 2, 75.02)
    assert values(rows["S2"], columns) == (None, None, 0, 0, None)
    assert not any(
        flag for name, flag in rows["S2"].asDict().items() if name.startswith("has_")
    )


# Mart -> blocking check -> column overrides that must trigger the check when applied to the valid baseline row.
DEFECTS = {
    "academic_performance": {
        "missing_customers": {"customer_id": "NULL"},
        "missing_courses": {"course_name": "NULL"},
        "missing_professors": {"professor_name": "NULL"},
        "missing_semesters": {"semester_code": "NULL"},
        "zero_weight_sums": {"weight_sum": "0"},
        "invalid_normalized_grades": {"normalized_grade": "100.001"},
    },
    "invoice_financial": {
        "missing_customers": {"customer_segment": "NULL"},
        "missing_currencies": {"currency": "NULL"},
        "negative_invoice_totals": {"invoice_total": "-1"},
        "negative_invoice_item_totals": {"invoice_item_total": "-1"},
        "negative_paid_amounts": {"paid_amount": "-1"},
        "invalid_balance_calculations": {"paid_amount": "99.98"},
        "invalid_balance_splits": {"outstanding_amount": "0.02"},
        "contradictory_balance_flags": {
            "is_outstanding": "true",
            "is_overpaid": "true",
        },
        "invalid_item_flags": {"has_invoice_items": "false"},
        "invalid_payment_flags": {"payment_count": "0"},
    },
    "product_sales": {
        "missing_invoices": {"issued_at": "NULL"},
        "missing_customers": {"customer_segment": "NULL"},
        "missing_products": {"sku": "NULL"},
        "missing_currencies": {"currency": "NULL"},
        "non_positive_quantities": {"quantity": "0"},
        "negative_unit_prices": {"unit_price": "-1"},
        "negative_line_totals": {"line_total": "-1"},
        "invalid_line_calculations": {"line_total": "100.02"},
    },
    "subscription_portfolio": {
        "missing_customers": {"customer_segment": "NULL"},
        "missing_products": {"sku": "NULL"},
        "missing_statuses": {"subscription_status": "NULL"},
        "missing_start_dates": {"start_date": "NULL"},
        "negative_monthly_prices": {"product_monthly_price": "-1"},
        "negative_durations": {"duration_days": "-1"},
        "invalid_dates_still_present": {"invalid_end_date_flag": "true"},
        "invalid_valid_date_orders": {"end_date": "start_date - INTERVAL 1 SECOND"},
        "invalid_active_flags": {"is_active": "NULL"},
        "invalid_student_flags": {"student_id": "NULL"},
    },
    "crm_opportunity": {
        "missing_accounts": {"account_name": "NULL"},
        "missing_stages": {"stage": "NULL"},
        "negative_amounts": {"amount": "-1"},
        "negative_activity_counts": {"activity_count": "-1"},
        "negative_contact_counts": {"contact_count": "-1"},
        "invalid_activity_type_totals": {"activity_count": "2"},
        "invalid_activity_flags": {"has_activities": "false"},
        "invalid_contact_flags": {"has_contacts": "false"},
        **{
            f"invalid_{flag}_flags": {f"is_{flag}": f"NOT is_{flag}"}
            for flag in ("won", "lost", "closed", "open")
        },
        "contradictory_open_closed_flags": {"is_open": "true"},
        "invalid_dates_still_present": {"invalid_close_date_flag": "true"},
        "invalid_valid_date_orders": {"close_date": "created_at - INTERVAL 1 SECOND"},
    },
    "crm_lead": {
        "missing_sources": {"lead_source": "NULL"},
        "missing_statuses": {"lead_status": "NULL"},
        "missing_scores": {"lead_score": "NULL"},
        "missing_created_dates": {"created_at": "NULL"},
        "invalid_scores": {"lead_score": "101"},
        **{
            f"invalid_{flag}_flags": {f"is_{flag}": f"NOT is_{flag}"}
            for flag in (
                "new",
                "contacted",
                "qualified",
                "converted",
                "lost",
                "open",
                "closed",
            )
        },
        "invalid_status_flag_totals": {"is_new": "true"},
        "contradictory_open_closed_flags": {"is_open": "true"},
    },
    "student_360": {
        "missing_customers": {"customer_id": "NULL"},
        "duplicated_customer_ids": {"student_id": "explode(array('S1', 'S2'))"},
        "negative_metric_rows": {"total_credits_completed": "-1"},
        "invalid_enrollment_status_totals": {"courses_completed": "0"},
        "invalid_average_grades": {"average_normalized_grade": "-0.01"},
        "invalid_academic_flags": {"has_academic_activity": "false"},
        "invalid_billing_flags": {"has_billing_activity": "false"},
        "invalid_subscription_history_flags": {"has_subscription_history": "false"},
        "invalid_active_subscription_flags": {"has_active_subscription": "false"},
        "invalid_outstanding_invoice_flags": {"has_outstanding_invoices": "true"},
        "invalid_overdue_invoice_flags": {"has_overdue_invoices": "true"},
    },
}


@pytest.mark.parametrize("name", MARTS)
def test_each_blocking_check_detects_its_injected_defect(spark, name):
    checks = MARTS[name].checks.blocking
    mart_df = MARTS[name].build(make_silver_tables(spark))
    assert DEFECTS[name].keys() == checks.keys()
    valid_df = create_literal_table(
        spark, mart_df.collect(), mart_df.schema.toDDL().replace(" NOT NULL", "")
    )
    cases = {"none": {}, **DEFECTS[name]}
    cases_df = union_all(
        derive(valid_df, defect=f"'{defect}'", **overrides)
        for defect, overrides in cases.items()
    )

    counts = collect_by_key(summarise(cases_df, "defect", **checks), "defect")
    assert not any(counts["none"][check] for check in checks)
    assert {check: counts[check][check] for check in checks} == dict.fromkeys(checks, 1)


def test_audit_reports_grain_violations(spark):
    lead_mart = MARTS["crm_lead"]
    silver = make_silver_tables(spark)
    invalid_df = derive(
        lead_mart.build(silver), lead_id="explode(array(1L, 1L, NULL, NULL))"
    )
    result = collect_single_row(lead_mart.audit(invalid_df, silver))
    assert not result.is_valid
    assert lead_mart.audit_failures(result.asDict()) == [
        "actual_rows is 4, not 1",
        "null_lead_ids is 2, not 0",
        "duplicated_lead_ids is 2, not 0",
    ]


def test_invoices_for_unknown_student_fail_control_total(spark):
    student_mart = MARTS["student_360"]
    silver = make_silver_tables(
        spark, customers=[{}, {"external_ref": "S9"}], invoices=[{}, {"customer_id": 2}]
    )
    result = collect_single_row(student_mart.audit(student_mart.build(silver), silver))
    assert not result.is_valid
    assert student_mart.audit_failures(result.asDict()) == [
        "student_invoice_total is 1, not 2"
    ]


def test_marts_support_string_keys_and_semester_column_aliases(spark):
    bronze = make_bronze_tables(spark)
    table_specs = with_string_keys(TABLES)

    def load_with_string_keys(name):
        id_columns = [
            column
            for column in bronze[name].columns
            if column.endswith("_id") and column != "student_id"
        ]
        df = derive(
            bronze[name], **{column: f"'ID-' || {column}" for column in id_columns}
        )
        return df.withColumnsRenamed({"semester_year": "year", "semester_half": "half"})

    silver = cleanse_tables(
        TableSet(bronze.place, bronze.domains, load_with_string_keys), table_specs
    )
    for name in ("academic_performance", "product_sales", "crm_opportunity"):
        mart_df = MARTS[name].build(silver)
        assert collect_single_row(mart_df)[MARTS[name].key] == "ID-1"
        assert collect_single_row(MARTS[name].audit(mart_df, silver)).is_valid
