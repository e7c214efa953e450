"""``student_360``: one row per student across academics, billing and subscriptions.

The mart has invoice counts but no amounts, because one student can be billed in several currencies.
"""

from pyspark.sql import DataFrame

from campuslake.functions.numbers import rounded_mean, total, round_float_noise
from campuslake.marts.academic import build_course_enrollments
from campuslake.marts.billing import invoice_financial
from campuslake.marts.dimensions import get_student_customers
from campuslake.marts.subscriptions import subscription_portfolio
from campuslake.model import (
    ENROLLMENT_STATUSES,
    INVOICE_STATUSES,
    SUBSCRIPTION_STATUSES,
)
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import attach_summary
from campuslake.sources.tables import Tables

# The mart's published columns, in order.
COLUMNS = """
    student_id customer_id
    student_first_name student_last_name student_email birth_date student_enrolled_at student_country
    customer_first_name customer_last_name customer_email customer_country customer_created_at
    customer_segment
    courses_enrolled courses_completed courses_active courses_failed courses_dropped
    total_credits_enrolled total_credits_completed assessment_count enrollments_with_grades
    enrollments_with_invalid_weight_sum average_normalized_grade has_academic_activity
    invoice_count paid_invoice_count pending_invoice_count overdue_invoice_count outstanding_invoice_count
    overpaid_invoice_count invoices_without_items invoices_without_payments invoice_item_mismatch_count
    payment_status_mismatch_count invoice_currency_count
    has_billing_activity has_outstanding_invoices has_overdue_invoices
    subscription_count active_subscription_count paused_subscription_count cancelled_subscription_count
    invalid_end_date_count subscription_product_category_count average_subscription_duration_days
    has_subscription_history has_active_subscription
""".split()

ACADEMIC_COUNTS = {
    "courses_enrolled": "count(*)",
    **{
        f"courses_{status}": f"count_if(enrollment_status = '{status}')"
        for status in ENROLLMENT_STATUSES
    },
    "total_credits_enrolled": total("credits"),
    "total_credits_completed": total("if(enrollment_status = 'completed', credits, 0)"),
    "assessment_count": total("assessment_count"),
    "enrollments_with_grades": "count_if(has_grades)",
    "enrollments_with_invalid_weight_sum": "count_if(has_invalid_weight_sum)",
}

BILLING_COUNTS = {
    "invoice_count": "count(*)",
    **{
        f"{status}_invoice_count": f"count_if(invoice_status = '{status}')"
        for status in INVOICE_STATUSES
    },
    "outstanding_invoice_count": "count_if(is_outstanding)",
    "overpaid_invoice_count": "count_if(is_overpaid)",
    "invoices_without_items": "count_if(NOT has_invoice_items)",
    "invoices_without_payments": "count_if(NOT has_payments)",
    "invoice_item_mismatch_count": "count_if(has_invoice_items AND NOT invoice_items_match_header)",
    "payment_status_mismatch_count": "count_if(NOT payment_status_matches_balance)",
    "invoice_currency_count": "count(DISTINCT currency)",
}

SUBSCRIPTION_COUNTS = {
    "subscription_count": "count(*)",
    **{
        f"{status}_subscription_count": f"count_if(subscription_status = '{status}')"
        for status in SUBSCRIPTION_STATUSES
    },
    "invalid_end_date_count": "count_if(invalid_end_date_flag)",
    "subscription_product_category_count": "count(DISTINCT product_category)",
}

# Maps each flag to a count column. The flag is true when the count is positive.
_FLAGS = {
    "has_academic_activity": "courses_enrolled",
    "has_billing_activity": "invoice_count",
    "has_outstanding_invoices": "outstanding_invoice_count",
    "has_overdue_invoices": "overdue_invoice_count",
    "has_subscription_history": "subscription_count",
    "has_active_subscription": "active_subscription_count",
}

_AVERAGES = ("average_normalized_grade", "average_subscription_duration_days")

# The expressions that the summaries evaluate on each upstream mart.
UPSTREAM_INPUTS = {
    "academic_performance": (
        "student_id",
        "normalized_grade",
        *ACADEMIC_COUNTS.values(),
    ),
    "invoice_financial": ("student_id", *BILLING_COUNTS.values()),
    "subscription_portfolio": (
        "student_id",
        "duration_days",
        *SUBSCRIPTION_COUNTS.values(),
    ),
}


def summarise_academics(enrollments: DataFrame) -> DataFrame:
    """Aggregate ``academic_performance`` by student. Graded enrollments are weighted equally in the average."""
    avg_grade = f"bround({round_float_noise('avg(normalized_grade)')}, 2)"
    return _aggregate_by_student(
        enrollments, **ACADEMIC_COUNTS, average_normalized_grade=avg_grade
    )


def summarise_billing(invoices: DataFrame) -> DataFrame:
    """Aggregate ``invoice_financial`` by student, across all customers that reference the student."""
    return _aggregate_by_student(invoices, **BILLING_COUNTS)


def summarise_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Aggregate ``subscription_portfolio`` by student, across all customers that reference the student."""
    avg_duration = rounded_mean("duration_days")
    return _aggregate_by_student(
        subscriptions,
        **SUBSCRIPTION_COUNTS,
        average_subscription_duration_days=avg_duration,
    )


def _aggregate_by_student(mart_df: DataFrame, **aggregates: str) -> DataFrame:
    return summarise(
        mart_df.filter("student_id IS NOT NULL"), "student_id", **aggregates
    )


def join_student_summaries(silver: Tables, *summary_dfs: DataFrame) -> DataFrame:
    """Join students to their customer record and the per-student summaries, then derive the flags.

    Students without any activity are retained with counts of 0.
    """
    aliases = {
        f"student_{name}": name
        for name in ("first_name", "last_name", "email", "enrolled_at", "country")
    }
    students = project(silver["students"], "student_id", "birth_date", **aliases)
    students = students.join(
        get_student_customers(silver["customers"]), "student_id", "left"
    )
    for summary_df in summary_dfs:
        students = attach_summary(
            students, summary_df, "student_id", nullable=_AVERAGES
        )
    return derive(
        students,
        **{
            flag: f"{count} > 0"
            for flag, count in _FLAGS.items()
            if count in students.columns
        },
    )


def student_360(
    silver: Tables,
    enrollments: DataFrame | None = None,
    invoices: DataFrame | None = None,
    subscriptions: DataFrame | None = None,
) -> DataFrame:
    """Build ``student_360``. Pass any materialised upstream marts to reuse them; the rest are built from Silver."""
    return join_student_summaries(
        silver,
        summarise_academics(
            build_course_enrollments(silver) if enrollments is None else enrollments
        ),
        summarise_billing(invoice_financial(silver) if invoices is None else invoices),
        summarise_subscriptions(
            subscription_portfolio(silver) if subscriptions is None else subscriptions
        ),
    ).selectExpr(*COLUMNS)
