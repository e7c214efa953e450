"""Dashboard measure definitions: named aggregates over one mart each, valid under any grouping.

KPI reports and breakdowns share these formulas so that each metric is defined consistently.
Every rate is 0 when its denominator is 0.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from campuslake.errors import MixedCurrencyError
from campuslake.functions.numbers import (
    count_if,
    mean,
    rate,
    fraction_if,
    total,
    total_amount,
)
from campuslake.operators.frames import summarise
from campuslake.operators.joins import bounded_summarise


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate expression over ``mart``.

    Monetary measures are only valid within a single currency. On empty input, means are null and all others are 0.
    """

    mart: str
    formula: str
    is_money: bool
    is_mean: bool


_FORMULAS = {
    "academic_performance": {
        "total_enrollments": "count(*)",
        "completed_enrollments": count_if("enrollment_status = 'completed'"),
        "failed_enrollments": count_if("enrollment_status = 'failed'"),
        "dropped_enrollments": count_if("enrollment_status = 'dropped'"),
        "completion_rate": fraction_if("enrollment_status = 'completed'"),
        "failure_rate": fraction_if("enrollment_status = 'failed'"),
        "dropout_rate": fraction_if("enrollment_status = 'dropped'"),
        "average_normalized_grade": "avg(normalized_grade)",
        "invalid_weight_enrollments": count_if("has_invalid_weight_sum"),
        "invalid_weight_rate": fraction_if("has_invalid_weight_sum"),
    },
    "invoice_financial": {
        "total_invoices": "count(*)",
        "invoiced_amount": total_amount("invoice_total"),
        "paid_amount": total_amount("paid_amount"),
        "outstanding_amount": total_amount("outstanding_amount"),
        "overpayment_amount": total_amount("overpayment_amount"),
        "outstanding_invoices": count_if("is_outstanding"),
        "overdue_invoices": count_if("invoice_status = 'overdue'"),
        "overdue_invoice_rate": fraction_if("invoice_status = 'overdue'"),
        "invoices_without_items": count_if("NOT has_invoice_items"),
        "invoices_without_payments": count_if("NOT has_payments"),
        "item_mismatches": count_if(
            "has_invoice_items AND NOT invoice_items_match_header"
        ),
        "item_quality_alerts": count_if("NOT invoice_items_match_header"),
        "collection_rate": rate("sum(paid_amount)", "sum(invoice_total)"),
    },
    "product_sales": {
        "invoice_lines": "count(*)",
        "units_sold": total("quantity"),
        "sales_amount": total_amount("line_total"),
        "product_invoice_count": "count(DISTINCT invoice_id)",
        "average_line_value": mean("line_total"),
    },
    "subscription_portfolio": {
        "total_subscriptions": "count(*)",
        "active_subscriptions": count_if("is_active"),
        "paused_subscriptions": count_if("subscription_status = 'paused'"),
        "cancelled_subscriptions": count_if("subscription_status = 'cancelled'"),
        "active_subscription_rate": fraction_if("is_active"),
        "student_subscriptions": count_if("is_student_customer"),
        "invalid_end_dates": count_if("invalid_end_date_flag"),
        "average_subscription_duration": mean("duration_days"),
    },
    "crm_opportunity": {
        "total_opportunities": "count(*)",
        "open_opportunities": count_if("is_open"),
        "closed_opportunities": count_if("is_closed"),
        "won_opportunities": count_if("is_won"),
        "lost_opportunities": count_if("is_lost"),
        "closed_win_rate": rate(count_if("is_won"), count_if("is_closed")),
        "average_activity_count": mean("activity_count"),
        "opportunities_without_activities": count_if("NOT has_activities"),
        "opportunities_without_contacts": count_if("NOT has_contacts"),
        "invalid_close_dates": count_if("invalid_close_date_flag"),
    },
    "crm_lead": {
        "total_leads": "count(*)",
        "converted_leads": count_if("is_converted"),
        "qualified_leads": count_if("is_qualified"),
        "lost_leads": count_if("is_lost"),
        "lead_conversion_rate": fraction_if("is_converted"),
        "average_lead_score": mean("lead_score"),
    },
    "student_360": {
        "total_students": "count(*)",
        "students_with_academic_activity": count_if("has_academic_activity"),
        "students_with_billing_activity": count_if("has_billing_activity"),
        "students_with_subscription_history": count_if("has_subscription_history"),
        "students_with_active_subscription": count_if("has_active_subscription"),
        "students_with_outstanding_invoices": count_if("has_outstanding_invoices"),
        "students_with_overdue_invoices": count_if("has_overdue_invoices"),
        "student_active_subscription_rate": fraction_if("has_active_subscription"),
        "average_student_grade": "avg(average_normalized_grade)",
        "average_completed_courses": mean("courses_completed"),
    },
}

# These can be sliced like any other measure, but are excluded from each mart's standard measure set.
_ENGAGEMENT_FORMULAS = {
    "academic_performance": {
        "active_students": "count(DISTINCT if(enrollment_status = 'active', student_id, NULL))",
        "ungraded_enrollments": count_if("NOT has_grades"),
    },
    "crm_opportunity": {
        "average_opportunity_amount": mean("amount"),
        "average_contact_count": mean("contact_count"),
    },
}
ENGAGEMENT_MEASURES = tuple(
    name for formulas in _ENGAGEMENT_FORMULAS.values() for name in formulas
)

_MONETARY_MEASURES = {
    "invoiced_amount",
    "paid_amount",
    "outstanding_amount",
    "overpayment_amount",
    "collection_rate",
    "sales_amount",
    "average_line_value",
}

MEASURES = {
    name: Measure(
        mart,
        formula,
        is_money=name in _MONETARY_MEASURES,
        is_mean=name.startswith("average_"),
    )
    for mart, formulas in (*_FORMULAS.items(), *_ENGAGEMENT_FORMULAS.items())
    for name, formula in formulas.items()
}


def get_measure_names(mart: str) -> list[str]:
    """Return the names of a mart's standard measures."""
    return list(_FORMULAS[mart])


def formula(name: str) -> str:
    """Return the SQL aggregate expression for a measure."""
    return MEASURES[name].formula


def get_formulas(*names: str) -> dict[str, str]:
    """Return the SQL aggregate expressions for the given measures, keyed by measure name."""
    return {name: formula(name) for name in names}


def aggregate_measures(df: DataFrame, mart: str, *by: str) -> DataFrame:
    """Compute a mart's standard measures grouped by ``by``, which must include ``currency`` if any are monetary."""
    if _MONETARY_MEASURES.intersection(_FORMULAS[mart]) and "currency" not in by:
        raise MixedCurrencyError(f"Group the measures of {mart} by currency")
    if mart == "product_sales":
        return bounded_summarise(df, "invoice_id", *by, **_FORMULAS[mart])
    return summarise(df, *by, **_FORMULAS[mart])
