"""Standalone reports computed directly from the Parquet extract in ``data_dir``, without publishing any mart.

Each report builds only the part of a mart that it needs. Unused lookups are omitted here, and Spark's
optimizer eliminates joins to unused summaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from campuslake.analytics import breakdowns, kpis, models, slicing
from campuslake.analytics.listing import (
    DASHBOARD_QUERIES,
    MeasureQuery,
    get_mart_dependencies,
    build_measure_listing,
)
from campuslake.analytics.measures import ENGAGEMENT_MEASURES, aggregate_measures
from campuslake.marts.academic import build_course_enrollments, build_enrollment_facts
from campuslake.marts.billing import (
    build_invoice_facts,
    invoice_financial,
    build_sales_facts,
)
from campuslake.marts.crm import crm_lead, crm_opportunity, build_opportunity_facts
from campuslake.marts.dimensions import with_customer, with_product, with_semester
from campuslake.marts.registry import materialise_marts
from campuslake.marts.students import (
    UPSTREAM_INPUTS,
    summarise_academics,
    summarise_billing,
    student_360,
    join_student_summaries,
    summarise_subscriptions,
)
from campuslake.marts.subscriptions import (
    build_subscription_facts,
    subscription_portfolio,
)
from campuslake.operators.frames import derive, prune_columns
from campuslake.runtime import materialise
from campuslake.sources.extract import read_silver_tables


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments, invoices, subscriptions and opportunities by status."""
    silver = read_silver_tables(spark, data_dir)
    return kpis.status_counts(
        build_enrollment_facts(silver),
        build_invoice_facts(silver),
        build_subscription_facts(silver),
        build_opportunity_facts(silver),
    )


def kpi_academic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion, failure and dropout rates, and the mean grade."""
    return kpis.academic(build_enrollment_facts(read_silver_tables(spark, data_dir)))


def kpi_department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by mean grade."""
    return kpis.department_performance(
        build_course_enrollments(read_silver_tables(spark, data_dir))
    )


def kpi_billing_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoiced, paid, outstanding and overpaid amounts per currency."""
    return kpis.billing_by_currency(
        build_invoice_facts(read_silver_tables(spark, data_dir))
    )


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in the currency with the most invoice lines."""
    return kpis.top_products(build_sales_facts(read_silver_tables(spark, data_dir)))


def kpi_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, status distribution and mean duration of the subscription portfolio."""
    silver = read_silver_tables(spark, data_dir)
    return kpis.subscription_overview(
        with_customer(build_subscription_facts(silver), silver)
    )


def kpi_subscriptions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active subscriptions per product category."""
    silver = read_silver_tables(spark, data_dir)
    return kpis.subscriptions_by_category(
        with_product(build_subscription_facts(silver), silver)
    )


def kpi_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open, won and lost opportunities, the win rate and follow-up gaps."""
    return kpis.opportunity_overview(
        build_opportunity_facts(read_silver_tables(spark, data_dir))
    )


def kpi_lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads at each stage of the funnel."""
    return kpis.lead_funnel(crm_lead(read_silver_tables(spark, data_dir)))


def kpi_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead volume, conversion rate and mean score."""
    return kpis.lead_overview(crm_lead(read_silver_tables(spark, data_dir)))


def kpi_conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lead sources by conversion rate."""
    return kpis.conversion_by_source(crm_lead(read_silver_tables(spark, data_dir)))


def kpi_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students with enrollments, invoices, subscriptions, open balances and overdue invoices."""
    silver = read_silver_tables(spark, data_dir)
    # None of these KPIs depend on credits or product categories, so skip those lookups.
    enrollments = derive(build_enrollment_facts(silver), credits="bigint(NULL)")
    subscriptions = derive(
        with_customer(build_subscription_facts(silver), silver),
        product_category="string(NULL)",
    )
    return kpis.student_overview(
        student_360(silver, enrollments, subscriptions=subscriptions)
    )


def kpi_grade_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the academic results of students with and without an active subscription."""
    return kpis.grade_by_subscription(student_360(read_silver_tables(spark, data_dir)))


def kpi_quality_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seven source data anomalies that are preserved in the marts."""
    silver = read_silver_tables(spark, data_dir)
    return kpis.quality_indicators(
        build_enrollment_facts(silver),
        build_invoice_facts(silver),
        build_subscription_facts(silver),
        build_opportunity_facts(silver),
    )


def kpi_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six key findings for a management summary."""
    silver = read_silver_tables(spark, data_dir)
    required_columns = ["department", *UPSTREAM_INPUTS["academic_performance"]]
    enrollments = materialise(
        prune_columns(build_course_enrollments(silver), required_columns)
    )
    students = student_360(silver, enrollments)
    return kpis.insights(
        enrollments,
        build_invoice_facts(silver),
        build_subscription_facts(silver),
        crm_lead(silver),
        students,
    )


def kpi_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active students, ungraded enrollments, and the mean amount and contact count per opportunity."""
    silver = read_silver_tables(spark, data_dir)
    marts = {
        "academic_performance": build_enrollment_facts(silver),
        "crm_opportunity": build_opportunity_facts(silver),
    }
    return slicing.evaluate(marts, ENGAGEMENT_MEASURES)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards of the executive dashboard."""
    silver = read_silver_tables(spark, data_dir)
    return breakdowns.build_overview(
        {
            "student_360": silver["students"],
            "academic_performance": build_enrollment_facts(silver),
            "invoice_financial": build_invoice_facts(silver),
            "subscription_portfolio": build_subscription_facts(silver),
            "crm_lead": crm_lead(silver),
            "crm_opportunity": silver["opportunities"],
        }
    )


def academic_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute academic measures for every combination of the semester, department and status slicers."""
    silver = read_silver_tables(spark, data_dir)
    return breakdowns.academic_cube(
        with_semester(build_course_enrollments(silver), silver)
    )


def student_filtered_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measures per student country and currency, propagating both filters one way through the model."""
    silver = read_silver_tables(spark, data_dir)
    subscriptions = with_customer(silver["subscriptions"], silver).select("student_id")
    invoices = invoice_financial(silver).select(
        "invoice_id", "student_id", "currency", "invoice_total"
    )
    return breakdowns.aggregate_by_country_and_currency(
        {
            "student_360": silver["students"].withColumnRenamed(
                "country", "student_country"
            ),
            "academic_performance": silver["enrollments"],
            "subscription_portfolio": materialise(subscriptions),
            "invoice_financial": materialise(invoices),
            "product_sales": silver["invoice_items"],
        }
    )


def measures_any_slice(
    spark: SparkSession,
    data_dir: str,
    queries: Sequence[MeasureQuery] = DASHBOARD_QUERIES,
) -> DataFrame:
    """Evaluate the given measure queries; defaults to all measures with the dashboard's groupings and filters."""
    return build_measure_listing(
        materialise_marts(
            read_silver_tables(spark, data_dir), get_mart_dependencies(queries)
        ),
        queries,
    )


def measures_academic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all academic measures per semester."""
    silver = read_silver_tables(spark, data_dir)
    return aggregate_measures(
        with_semester(build_enrollment_facts(silver), silver),
        "academic_performance",
        "semester_code",
    )


def measures_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all billing measures per currency and invoice status."""
    invoices = build_invoice_facts(read_silver_tables(spark, data_dir))
    return aggregate_measures(
        invoices, "invoice_financial", "currency", "invoice_status"
    )


def measures_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all sales measures per currency and product."""
    return aggregate_measures(
        build_sales_facts(read_silver_tables(spark, data_dir)),
        "product_sales",
        "currency",
        "product_id",
        "sku",
    )


def measures_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subscription measures per customer segment."""
    silver = read_silver_tables(spark, data_dir)
    return aggregate_measures(
        with_customer(build_subscription_facts(silver), silver),
        "subscription_portfolio",
        "customer_segment",
    )


def measures_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all opportunity measures per account industry."""
    return aggregate_measures(
        crm_opportunity(read_silver_tables(spark, data_dir)),
        "crm_opportunity",
        "industry",
    )


def measures_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all lead measures per source."""
    return aggregate_measures(
        crm_lead(read_silver_tables(spark, data_dir)), "crm_lead", "lead_source"
    )


def measures_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all student measures per country."""
    return aggregate_measures(
        student_360(read_silver_tables(spark, data_dir)),
        "student_360",
        "student_country",
    )


def main_sales_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency with the most invoice lines, which is used to rank product sales."""
    silver = read_silver_tables(spark, data_dir)
    return kpis.get_primary_currency(silver["invoices"], silver["invoice_items"])


def grade_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grades and active students by course, department, semester and professor."""
    return breakdowns.grade_by_dimension(
        build_course_enrollments(read_silver_tables(spark, data_dir))
    )


def department_course_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrollment counts and mean grade by department and course, with subtotals."""
    return breakdowns.department_course_matrix(
        build_course_enrollments(read_silver_tables(spark, data_dir))
    )


def top_dropout_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten courses with the highest dropout rate."""
    silver = read_silver_tables(spark, data_dir)
    return breakdowns.get_top_dropout_courses(
        build_enrollment_facts(silver), silver["courses"]
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product category within each currency."""
    return breakdowns.sales_by_category(
        build_sales_facts(read_silver_tables(spark, data_dir))
    )


def open_opportunities_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, value and follow-up activity of open opportunities by stage."""
    return breakdowns.open_opportunities_by_stage(
        build_opportunity_facts(read_silver_tables(spark, data_dir))
    )


def grade_by_subscription_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate student grades by subscription status and by subscribed product category."""
    silver = read_silver_tables(spark, data_dir)
    students = join_student_summaries(
        silver, summarise_academics(build_course_enrollments(silver))
    )
    return breakdowns.grade_by_subscription_attribute(
        students, subscription_portfolio(silver)
    )


def billing_by_academic_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down invoice statuses by the students' academic outcome."""
    silver = read_silver_tables(spark, data_dir)
    summaries = summarise_academics(
        build_course_enrollments(silver)
    ), summarise_billing(invoice_financial(silver))
    return breakdowns.billing_by_academic_outcome(
        join_student_summaries(silver, *summaries)
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed courses and subscription uptake by customer segment."""
    silver = read_silver_tables(spark, data_dir)
    summaries = summarise_academics(
        build_course_enrollments(silver)
    ), summarise_subscriptions(subscription_portfolio(silver))
    return breakdowns.student_segments(join_student_summaries(silver, *summaries))


def lead_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lead's conversion probability with a model trained on closed leads."""
    return models.predict_lead_conversion(crm_lead(read_silver_tables(spark, data_dir)))


def dropout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each enrollment's dropout probability from features available at enrollment time."""
    return models.predict_dropout_risk(
        build_enrollment_facts(read_silver_tables(spark, data_dir))
    )
