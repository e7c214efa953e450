"""Data quality checks that each mart must pass before it is published.

Blocking checks count technical failures, such as grain violations or failed lookups, and must be 0.
Informational metrics describe source data anomalies and never block publishing.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from campuslake.functions.logic import any_of, holds
from campuslake.functions.numbers import (
    beyond,
    count_if,
    rounded_mean,
    divide_and_round,
    row_sum,
)
from campuslake.marts.students import (
    ACADEMIC_COUNTS,
    BILLING_COUNTS,
    SUBSCRIPTION_COUNTS,
)
from campuslake.model import ACTIVITY_TYPES, ENROLLMENT_STATUSES, LEAD_STATUSES
from campuslake.operators.joins import lookup
from campuslake.sources.tables import Tables


@dataclass(frozen=True)
class ControlTotal:
    """A reconciliation check: the sum of a mart's ``column`` must equal the count of ``source_rows`` in Silver."""

    name: str
    column: str
    expectation: str
    source_rows: Callable[[Tables], DataFrame]


@dataclass(frozen=True)
class Audit:
    """Data quality checks for one mart, in addition to its row count and key checks.

    ``blocking`` and ``informational`` map metric names to aggregate expressions over the mart.
    """

    blocking: Mapping[str, str]
    informational: Mapping[str, str] = field(default_factory=dict)
    control_totals: tuple[ControlTotal, ...] = ()


def _count_nulls(column: str) -> str:
    return count_if(f"{column} IS NULL")


def _count_negatives(column: str) -> str:
    return count_if(f"{column} < 0")


def _count_flag_mismatches(flag: str, condition: str) -> str:
    return count_if(f"{flag} IS DISTINCT FROM {holds(condition)}")


def _make_student_billing_source(table: str) -> Callable[[Tables], DataFrame]:
    def get_source_rows(silver: Tables) -> DataFrame:
        student_customers = silver["customers"].filter("external_ref IS NOT NULL")
        return lookup(silver[table], student_customers, "customer_id", "left_semi")

    return get_source_rows


ACADEMIC_PERFORMANCE = Audit(
    blocking={
        "missing_customers": _count_nulls("customer_id"),
        "missing_courses": _count_nulls("course_name"),
        "missing_professors": _count_nulls("professor_name"),
        "missing_semesters": _count_nulls("semester_code"),
        "zero_weight_sums": count_if("has_grades AND weight_sum = 0"),
        "invalid_normalized_grades": count_if("normalized_grade NOT BETWEEN 0 AND 100"),
    },
)

INVOICE_FINANCIAL = Audit(
    blocking={
        "missing_customers": _count_nulls("customer_segment"),
        "missing_currencies": _count_nulls("currency"),
        "negative_invoice_totals": _count_negatives("invoice_total"),
        "negative_invoice_item_totals": _count_negatives("invoice_item_total"),
        "negative_paid_amounts": _count_negatives("paid_amount"),
        "invalid_balance_calculations": count_if(
            beyond("invoice_total - paid_amount - balance_amount")
        ),
        "invalid_balance_splits": count_if(
            beyond("outstanding_amount - overpayment_amount - balance_amount")
        ),
        "contradictory_balance_flags": count_if("is_outstanding AND is_overpaid"),
        "invalid_item_flags": _count_flag_mismatches(
            "has_invoice_items", "invoice_item_count > 0"
        ),
        "invalid_payment_flags": _count_flag_mismatches(
            "has_payments", "payment_count > 0"
        ),
    },
    informational={
        "student_invoices": count_if("is_student_customer"),
        "invoices_without_items": count_if("NOT has_invoice_items"),
        "invoices_without_payments": count_if("NOT has_payments"),
        "invoice_item_mismatches": count_if(
            "has_invoice_items AND NOT invoice_items_match_header"
        ),
        "balanced_invoices": count_if("is_balanced"),
        "outstanding_invoices": count_if("is_outstanding"),
        "overpaid_invoices": count_if("is_overpaid"),
        "status_balance_mismatches": count_if("NOT payment_status_matches_balance"),
    },
)

PRODUCT_SALES = Audit(
    blocking={
        "missing_invoices": _count_nulls("issued_at"),
        "missing_customers": _count_nulls("customer_segment"),
        "missing_products": _count_nulls("sku"),
        "missing_currencies": _count_nulls("currency"),
        "non_positive_quantities": count_if("quantity <= 0"),
        "negative_unit_prices": _count_negatives("unit_price"),
        "negative_line_totals": _count_negatives("line_total"),
        "invalid_line_calculations": count_if(
            beyond("line_total - quantity * unit_price")
        ),
    },
    informational={
        "student_sales_lines": count_if("is_student_customer"),
        "non_student_sales_lines": count_if("NOT is_student_customer"),
        "currency_count": "count(DISTINCT currency)",
        "product_category_count": "count(DISTINCT product_category)",
    },
)

SUBSCRIPTION_PORTFOLIO = Audit(
    blocking={
        "missing_customers": _count_nulls("customer_segment"),
        "missing_products": _count_nulls("sku"),
        "missing_statuses": _count_nulls("subscription_status"),
        "missing_start_dates": _count_nulls("start_date"),
        "negative_monthly_prices": _count_negatives("product_monthly_price"),
        "negative_durations": _count_negatives("duration_days"),
        "invalid_dates_still_present": count_if(
            "invalid_end_date_flag AND end_date IS NOT NULL"
        ),
        "invalid_valid_date_orders": count_if(
            "NOT invalid_end_date_flag AND end_date < start_date"
        ),
        "invalid_active_flags": _count_flag_mismatches(
            "is_active", "subscription_status = 'active'"
        ),
        "invalid_student_flags": _count_flag_mismatches(
            "is_student_customer", "student_id IS NOT NULL"
        ),
    },
    informational={
        "active_subscriptions": count_if("subscription_status = 'active'"),
        "paused_subscriptions": count_if("subscription_status = 'paused'"),
        "cancelled_subscriptions": count_if("subscription_status = 'cancelled'"),
        "student_subscriptions": count_if("is_student_customer"),
        "non_student_subscriptions": count_if("NOT is_student_customer"),
        "invalid_end_dates": count_if("invalid_end_date_flag"),
        "subscriptions_without_end_date": _count_nulls("end_date"),
        "inactive_product_subscriptions": count_if("NOT product_active"),
        "product_category_count": "count(DISTINCT product_category)",
        "average_duration_days": rounded_mean("duration_days"),
    },
)

CRM_OPPORTUNITY = Audit(
    blocking={
        "missing_accounts": _count_nulls("account_name"),
        "missing_stages": _count_nulls("stage"),
        "negative_amounts": _count_negatives("amount"),
        "negative_activity_counts": _count_negatives("activity_count"),
        "negative_contact_counts": _count_negatives("contact_count"),
        "invalid_activity_type_totals": count_if(
            "activity_count != "
            + row_sum(
                f"{activity_type}_activity_count" for activity_type in ACTIVITY_TYPES
            )
        ),
        "invalid_activity_flags": _count_flag_mismatches(
            "has_activities", "activity_count > 0"
        ),
        "invalid_contact_flags": _count_flag_mismatches(
            "has_contacts", "contact_count > 0"
        ),
        "invalid_won_flags": _count_flag_mismatches("is_won", "stage = 'won'"),
        "invalid_lost_flags": _count_flag_mismatches("is_lost", "stage = 'lost'"),
        "invalid_closed_flags": _count_flag_mismatches(
            "is_closed", "stage IN ('won', 'lost')"
        ),
        "invalid_open_flags": _count_flag_mismatches(
            "is_open", "stage IS NULL OR stage NOT IN ('won', 'lost')"
        ),
        "contradictory_open_closed_flags": count_if("is_open AND is_closed"),
        "invalid_dates_still_present": count_if(
            "invalid_close_date_flag AND close_date IS NOT NULL"
        ),
        "invalid_valid_date_orders": count_if(
            "NOT invalid_close_date_flag AND close_date < created_at"
        ),
    },
    informational={
        **{
            f"{state}_opportunities": count_if(f"is_{state}")
            for state in ("open", "closed", "won", "lost")
        },
        "opportunities_without_activities": count_if("activity_count = 0"),
        "opportunities_without_contacts": count_if("contact_count = 0"),
        "invalid_close_dates": count_if("invalid_close_date_flag"),
        "average_activity_count": rounded_mean("activity_count"),
        "average_contact_count": rounded_mean("contact_count"),
    },
)

CRM_LEAD = Audit(
    blocking={
        "missing_sources": _count_nulls("lead_source"),
        "missing_statuses": _count_nulls("lead_status"),
        "missing_scores": _count_nulls("lead_score"),
        "missing_created_dates": _count_nulls("created_at"),
        "invalid_scores": count_if(f"NOT {holds('lead_score BETWEEN 0 AND 100')}"),
        **{
            f"invalid_{status}_flags": _count_flag_mismatches(
                f"is_{status}", f"lead_status = '{status}'"
            )
            for status in LEAD_STATUSES
        },
        "invalid_open_flags": _count_flag_mismatches(
            "is_open", "lead_status IN ('new', 'contacted', 'qualified')"
        ),
        "invalid_closed_flags": _count_flag_mismatches(
            "is_closed", "lead_status IN ('converted', 'lost')"
        ),
        "invalid_status_flag_totals": count_if(
            "1 != " + row_sum(f"is_{status}" for status in LEAD_STATUSES)
        ),
        "contradictory_open_closed_flags": count_if("is_open AND is_closed"),
    },
    informational={
        **{
            f"{state}_leads": count_if(f"is_{state}")
            for state in (*LEAD_STATUSES, "open", "closed")
        },
        "lead_source_count": "count(DISTINCT lead_source)",
        "average_lead_score": rounded_mean("lead_score"),
        "lead_conversion_rate": f"coalesce({divide_and_round(count_if('is_converted'), 'count(*)', 4)}, 0D)",
    },
)

STUDENT_360 = Audit(
    blocking={
        "missing_customers": _count_nulls("customer_id"),
        "duplicated_customer_ids": "count(*) - count(DISTINCT struct(customer_id))",
        "negative_metric_rows": count_if(
            any_of(
                f"{column} < 0"
                for column in (*ACADEMIC_COUNTS, *BILLING_COUNTS, *SUBSCRIPTION_COUNTS)
            )
        ),
        "invalid_enrollment_status_totals": count_if(
            "courses_enrolled != "
            + row_sum(f"courses_{status}" for status in ENROLLMENT_STATUSES)
        ),
        "invalid_average_grades": count_if(
            "average_normalized_grade NOT BETWEEN 0 AND 100"
        ),
        "invalid_academic_flags": _count_flag_mismatches(
            "has_academic_activity", "courses_enrolled > 0"
        ),
        "invalid_billing_flags": _count_flag_mismatches(
            "has_billing_activity", "invoice_count > 0"
        ),
        "invalid_subscription_history_flags": _count_flag_mismatches(
            "has_subscription_history", "subscription_count > 0"
        ),
        "invalid_active_subscription_flags": _count_flag_mismatches(
            "has_active_subscription", "active_subscription_count > 0"
        ),
        "invalid_outstanding_invoice_flags": _count_flag_mismatches(
            "has_outstanding_invoices", "outstanding_invoice_count > 0"
        ),
        "invalid_overdue_invoice_flags": _count_flag_mismatches(
            "has_overdue_invoices", "overdue_invoice_count > 0"
        ),
    },
    control_totals=(
        ControlTotal(
            "academic_enrollment_total",
            "courses_enrolled",
            "expected_enrollments",
            lambda silver: silver["enrollments"],
        ),
        ControlTotal(
            "student_invoice_total",
            "invoice_count",
            "expected_student_invoices",
            _make_student_billing_source("invoices"),
        ),
        ControlTotal(
            "student_subscription_total",
            "subscription_count",
            "expected_student_subscriptions",
            _make_student_billing_source("subscriptions"),
        ),
    ),
    informational={
        "students_without_academic_activity": count_if("NOT has_academic_activity"),
        "students_without_billing_activity": count_if("NOT has_billing_activity"),
        "students_without_subscription_history": count_if(
            "NOT has_subscription_history"
        ),
        "students_with_active_subscription": count_if("has_active_subscription"),
        "students_with_outstanding_invoices": count_if("has_outstanding_invoices"),
        "students_with_overdue_invoices": count_if("has_overdue_invoices"),
    },
)
