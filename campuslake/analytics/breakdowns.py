"""Aggregate tables for the dashboard's cards, slicers, matrices and charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnotnull

from campuslake.analytics import slicing
from campuslake.analytics.measures import formula, get_formulas
from campuslake.functions.logic import case_when
from campuslake.functions.numbers import mean, rate, total_amount
from campuslake.model import CURRENCIES
from campuslake.operators.frames import derive, to_aliased_columns, project, summarise
from campuslake.operators.joins import bounded_summarise
from campuslake.operators.ranking import top_k
from campuslake.sources.tables import Tables

_OVERVIEW_CARDS = (
    "total_students",
    "total_enrollments",
    "total_invoices",
    "total_subscriptions",
    "total_leads",
    "total_opportunities",
    "completion_rate",
    "overdue_invoices",
    "active_subscriptions",
    "lead_conversion_rate",
)


def build_overview(marts: Tables) -> DataFrame:
    """Return one row with the headline measures for the university, billing and CRM domains."""
    return slicing.evaluate(marts, _OVERVIEW_CARDS)


def aggregate_by_country_and_currency(marts: Tables) -> DataFrame:
    """Aggregate counts and amounts by student country and currency.

    The country filter propagates to every mart queried. The currency filter applies only to invoices and
    invoice lines, so the other counts repeat across a country's rows.
    """
    column_aliases = {
        "total_students": "students",
        "total_enrollments": "enrollments",
        "total_subscriptions": "subscriptions",
        "total_invoices": "invoices",
    }
    filters = {
        "student_360.student_country": isnotnull("student_country"),
        "invoice_financial.currency": CURRENCIES,
    }
    measures = [
        *column_aliases,
        "invoice_lines",
        "invoiced_amount",
        "units_sold",
        "sales_amount",
    ]
    return slicing.evaluate(
        marts, measures, by=list(filters), filters=filters
    ).withColumnsRenamed(column_aliases)


def academic_cube(enrollments: DataFrame) -> DataFrame:
    """Compute the academic measures for every combination of the semester, department and status slicers.

    The ``by_`` flags distinguish a rolled-up dimension (slicer not set) from an actual null value.
    """
    slicers = {
        "by_semester": "semester_code",
        "by_department": "department",
        "by_status": "enrollment_status",
    }
    measures = {
        "enrollments": "count(*)",
        **get_formulas(
            "completed_enrollments", "failed_enrollments", "dropped_enrollments"
        ),
        **get_formulas(
            "invalid_weight_enrollments",
            "completion_rate",
            "failure_rate",
            "dropout_rate",
        ),
        "invalid_weight_rate": formula("invalid_weight_rate"),
        "average_grade": formula("average_normalized_grade"),
    }
    grouping_flags = {
        flag: f"grouping({column}) = 0" for flag, column in slicers.items()
    }
    cube = enrollments.cube(*slicers.values()).agg(
        *to_aliased_columns(**grouping_flags, **measures)
    )
    return cube.selectExpr(*slicers, *slicers.values(), *measures)


def grade_by_dimension(enrollments: DataFrame) -> DataFrame:
    """Aggregate grades and active students for each course, department, semester and professor in one scan."""
    unpivot_expr = (
        "stack(4, 'course', string(course_id), 'department', department, "
        "'semester', string(semester_id), 'professor', string(professor_id)) AS (dimension, member_key)"
    )
    return summarise(
        enrollments.selectExpr("*", unpivot_expr).filter("member_key IS NOT NULL"),
        "dimension",
        "member_key",
        enrollments="count(*)",
        ungraded_enrollments="count_if(NOT has_grades)",
        active_students="count(DISTINCT if(enrollment_status = 'active', student_id, NULL))",
        average_grade=formula("average_normalized_grade"),
    )


def department_course_matrix(enrollments: DataFrame) -> DataFrame:
    """Roll up enrollment counts and mean grades by department and course, always including a grand total row."""
    course_totals = summarise(
        enrollments,
        "department",
        "course_id",
        "course_name",
        held="count(*)",
        graded="count(normalized_grade)",
        points="sum(normalized_grade)",
    )
    # A rollup over empty input has no grand total row, so add a zero-count placeholder and filter out its groups.
    placeholder_row = enrollments.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS held"
    )
    level_conditions = {
        "course": "grouping(course_id) = 0",
        "department": "grouping(department) = 0",
    }
    matrix = (
        course_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("department", "course_id")
        .agg(
            *to_aliased_columns(
                row_level=case_when(level_conditions, otherwise="total"),
                course_name=f"if({level_conditions['course']}, max(course_name), NULL)",
                enrollments="sum(held)",
                average_grade="try_divide(sum(points), sum(graded))",
            )
        )
    )
    return matrix.filter("enrollments > 0 OR row_level = 'total'").selectExpr(
        "row_level",
        "department",
        "course_id",
        "course_name",
        "enrollments",
        "average_grade",
    )


def get_top_dropout_courses(
    enrollments: DataFrame, courses: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` catalog courses by dropout rate, breaking ties by highest dropout count."""
    dropout_rates = summarise(
        enrollments,
        "course_id",
        enrollments="count(*)",
        **get_formulas("dropped_enrollments", "dropout_rate"),
    )
    catalog = project(
        courses,
        "course_id",
        course_code="code",
        course_name="name",
        department="department",
    )
    sort_order = (desc("dropout_rate"), desc("dropped_enrollments"), "course_id")
    return top_k(catalog.join(dropout_rates, "course_id"), k, *sort_order)


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate units sold, sales amounts and invoice counts by currency and product category."""
    return bounded_summarise(
        sales.filter("currency IS NOT NULL AND product_category IS NOT NULL"),
        "invoice_id",
        "currency",
        "product_category",
        line_count="count(*)",
        **get_formulas("units_sold", "sales_amount"),
        invoice_count=formula("product_invoice_count"),
        average_line_value=formula("average_line_value"),
    )


def open_opportunities_by_stage(opportunities: DataFrame) -> DataFrame:
    """Aggregate open opportunity counts, amounts and follow-up metrics by stage, including unknown stages."""
    return summarise(
        opportunities.filter("is_open"),
        "stage",
        opportunities="count(*)",
        open_amount=total_amount("amount"),
        average_amount=mean("amount"),
        average_activity_count=formula("average_activity_count"),
        average_contact_count=mean("contact_count"),
    )


def grade_by_subscription_attribute(
    students: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Aggregate grades by subscription status and by product category, counting each student once per value."""
    attributes = subscriptions.selectExpr(
        "student_id",
        "stack(2, 'subscription_status', subscription_status, 'product_category', product_category) "
        "AS (attribute_name, attribute_value)",
    )
    distinct_attributes = attributes.filter(
        "student_id IS NOT NULL AND attribute_value IS NOT NULL"
    ).distinct()
    return summarise(
        distinct_attributes.join(students, "student_id"),
        "attribute_name",
        "attribute_value",
        students="count(*)",
        graded_students="count(average_normalized_grade)",
        average_grade=formula("average_student_grade"),
    )


def billing_by_academic_outcome(students: DataFrame) -> DataFrame:
    """Aggregate invoice status counts, grouping students by their worst enrollment outcome."""
    outcome_conditions = {
        "no_enrollments": "courses_enrolled = 0",
        "failed": "courses_failed > 0",
        "dropped": "courses_dropped > 0",
    }
    return summarise(
        derive(
            students,
            academic_outcome=case_when(outcome_conditions, otherwise="good_standing"),
        ),
        "academic_outcome",
        students="count(*)",
        invoice_count="sum(invoice_count)",
        paid_invoices="sum(paid_invoice_count)",
        pending_invoices="sum(pending_invoice_count)",
        overdue_invoices="sum(overdue_invoice_count)",
        students_with_overdue_invoices=formula("students_with_overdue_invoices"),
        overdue_invoice_rate=rate("sum(overdue_invoice_count)", "sum(invoice_count)"),
    )


def student_segments(students: DataFrame) -> DataFrame:
    """Aggregate completed courses and subscription uptake by segment for students linked to a customer."""
    return summarise(
        students.filter("customer_segment IS NOT NULL"),
        "customer_segment",
        students="count(*)",
        completed_courses="sum(courses_completed)",
        **get_formulas(
            "average_completed_courses", "students_with_active_subscription"
        ),
        students_without_active_subscription="count_if(NOT has_active_subscription)",
        active_subscription_rate=formula("student_active_subscription_rate"),
    )
