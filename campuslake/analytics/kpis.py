"""KPI reports for analysts. Each report accepts marts, or any DataFrames with the required mart columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, expr, isnull

from campuslake.analytics.measures import (
    aggregate_measures,
    formula,
    get_formulas,
    get_measure_names,
)
from campuslake.functions.numbers import mean, fraction_if, round_float_noise
from campuslake.functions.quoting import literal
from campuslake.functions.text import format_count, format_decimal, format_percentage
from campuslake.model import LEAD_STATUSES
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.joins import bounded_summarise
from campuslake.operators.ranking import (
    get_most_frequent,
    rank_summary,
    rank_distributed,
    top_k,
)


def status_counts(
    enrollments: DataFrame,
    invoices: DataFrame,
    subscriptions: DataFrame,
    opportunities: DataFrame,
) -> DataFrame:
    """Count rows per non-null status or stage, ranked by descending count within each table."""
    statuses = union_all(
        [
            project(
                enrollments, table_name="'enrollments'", status="enrollment_status"
            ),
            project(invoices, table_name="'invoices'", status="invoice_status"),
            project(
                subscriptions,
                table_name="'subscriptions'",
                status="subscription_status",
            ),
            project(opportunities, table_name="'opportunities'", status="stage"),
        ]
    )
    counts = summarise(
        statuses.filter("status IS NOT NULL"),
        "table_name",
        "status",
        row_count="count(*)",
    )
    return rank_summary(counts, desc("row_count"), "status", within=("table_name",))


def academic(enrollments: DataFrame) -> DataFrame:
    """Return one row with outcome rates and the mean grade across all enrollments."""
    return summarise(
        enrollments,
        **get_formulas("total_enrollments"),
        distinct_students="count(DISTINCT student_id)",
        **get_formulas(
            "completed_enrollments", "failed_enrollments", "dropped_enrollments"
        ),
        **get_formulas("completion_rate", "failure_rate", "dropout_rate"),
        active_rate=fraction_if("enrollment_status = 'active'"),
        **get_formulas(
            "average_normalized_grade",
            "invalid_weight_enrollments",
            "invalid_weight_rate",
        ),
    )


def department_performance(enrollments: DataFrame) -> DataFrame:
    """Rank departments by mean grade, using graded enrollments only."""
    department_stats = summarise(
        enrollments.filter("has_grades AND department IS NOT NULL"),
        "department",
        enrollments="count(*)",
        students="count(DISTINCT student_id)",
        average_grade=formula("average_normalized_grade"),
        completion_rate=formula("completion_rate"),
    )
    return rank_summary(
        department_stats, expr(round_float_noise("average_grade")).desc(), "department"
    )


def billing_by_currency(invoices: DataFrame) -> DataFrame:
    """Aggregate invoiced, paid, outstanding and overpaid amounts and reconciliation alerts by currency."""
    return summarise(
        invoices.filter("currency IS NOT NULL"),
        "currency",
        invoice_count="count(*)",
        **get_formulas(
            "invoiced_amount", "paid_amount", "outstanding_amount", "overpayment_amount"
        ),
        outstanding_invoices=formula("outstanding_invoices"),
        positive_balance_without_tolerance="count_if(balance_amount > 0)",
        **get_formulas(
            "overdue_invoices", "invoices_without_items", "invoices_without_payments"
        ),
        item_mismatches=formula("item_mismatches"),
        combined_item_quality_alerts=formula("item_quality_alerts"),
        overdue_rate=formula("overdue_invoice_rate"),
        collection_rate=formula("collection_rate"),
    )


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by sales amount in the currency with the most invoice lines.

    Only one currency is used because amounts are not comparable across currencies. Lines are aggregated once, by
    currency and product, to select both the currency and the products. Lines with any null product attribute are
    grouped into one row per currency and count only towards the currency selection.
    """
    columns = ("product_id", "sku", "product_name", "product_category")
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    lines = derive(
        sales.filter("currency IS NOT NULL"),
        **{name: f"if({not_null}, {name}, NULL)" for name in columns},
    )
    measures = {
        **get_formulas("units_sold", "sales_amount"),
        "invoice_count": formula("product_invoice_count"),
    }
    product_totals = bounded_summarise(
        lines, "invoice_id", "currency", *columns, **measures, lines="count(*)"
    )
    ranked = top_k(
        derive(
            product_totals, currency_lines="sum(lines) OVER (PARTITION BY currency)"
        ),
        k,
        *(
            desc("currency_lines"),
            "currency",
            isnull("product_id"),
            desc("sales_amount"),
            "product_id",
        ),
    )
    in_primary_currency = derive(
        ranked, main="first(currency) OVER (ORDER BY ranking)"
    ).filter("currency = main")
    return in_primary_currency.filter("product_id IS NOT NULL").select(
        "ranking", "currency", *columns, *measures
    )


def get_primary_currency(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Return the currency with the most invoice lines, pre-aggregating lines per invoice before the join."""
    line_counts = summarise(invoice_lines, "invoice_id", lines="count(*)").join(
        invoices, "invoice_id"
    )
    return get_most_frequent(line_counts, "currency", weight="lines")


def subscription_overview(subscriptions: DataFrame) -> DataFrame:
    """Return one row with the subscription count, status breakdown and mean duration."""
    overview = aggregate_measures(subscriptions, "subscription_portfolio")
    return overview.withColumnRenamed(
        "average_subscription_duration", "average_valid_duration_days"
    )


def subscriptions_by_category(subscriptions: DataFrame) -> DataFrame:
    """Return the count and share of active subscriptions in each product category."""
    return summarise(
        subscriptions.filter("product_category IS NOT NULL"),
        "product_category",
        subscription_count="count(*)",
        active_subscriptions=formula("active_subscriptions"),
        active_rate=formula("active_subscription_rate"),
    )


def opportunity_overview(opportunities: DataFrame) -> DataFrame:
    """Return one row with open, won and lost opportunity counts, the closed win rate and follow-up gaps."""
    return aggregate_measures(opportunities, "crm_opportunity")


def lead_funnel(leads: DataFrame) -> DataFrame:
    """Count leads per stage in funnel order, including stages with no leads."""
    stage_structs = ", ".join(
        f"struct({order} AS sort_order, '{status}' AS stage, count_if(lead_status = '{status}') AS leads)"
        for order, status in enumerate(LEAD_STATUSES, start=1)
    )
    funnel = summarise(leads, stages=f"array({stage_structs})")
    return funnel.selectExpr("inline(stages) AS (sort_order, lead_status, lead_count)")


def lead_overview(leads: DataFrame) -> DataFrame:
    """Return one row with lead counts, the conversion rate and the mean score."""
    return summarise(
        leads,
        **get_formulas(*get_measure_names("crm_lead")),
        lead_source_count="count(DISTINCT lead_source)",
    )


def conversion_by_source(leads: DataFrame) -> DataFrame:
    """Rank lead sources by conversion rate, then by lead count.

    The ranking is distributed because ``lead_source`` is free text with unbounded cardinality.
    """
    source_stats = derive(_aggregate_leads_by_source(leads), everything="0")
    return rank_distributed(
        source_stats, *_lead_source_sort_order(), within="everything"
    ).drop("everything")


def _lead_source_sort_order() -> list[Column]:
    return [desc("conversion_rate"), desc("leads"), asc("lead_source")]


def _aggregate_leads_by_source(leads: DataFrame) -> DataFrame:
    return summarise(
        leads.filter("lead_source IS NOT NULL"),
        "lead_source",
        leads="count(*)",
        converted=formula("converted_leads"),
        average_score=formula("average_lead_score"),
        conversion_rate=formula("lead_conversion_rate"),
    )


def student_overview(students: DataFrame) -> DataFrame:
    """Return one row with student counts for each type of activity."""
    return aggregate_measures(students, "student_360").drop(
        "average_student_grade", "average_completed_courses"
    )


def grade_by_subscription(students: DataFrame) -> DataFrame:
    """Compare the results of graded students with and without an active subscription."""
    return summarise(
        students.filter("average_normalized_grade IS NOT NULL"),
        "has_active_subscription",
        subscription_group="if(has_active_subscription, 'Active subscription', 'No active subscription')",
        students="count(*)",
        average_grade=formula("average_student_grade"),
        average_completed_courses=mean("courses_completed"),
        overdue_student_rate=fraction_if("has_overdue_invoices"),
    )


def quality_indicators(
    enrollments: DataFrame,
    invoices: DataFrame,
    subscriptions: DataFrame,
    opportunities: DataFrame,
) -> DataFrame:
    """Count the rows affected by each source data quality issue retained in the marts."""

    def count_issues(mart: str, df: DataFrame, **measures: str) -> DataFrame:
        map_entries = ", ".join(
            f"{literal(name)}, {formula(measure)}" for name, measure in measures.items()
        )
        counts = summarise(df, alerts=f"map({map_entries})").selectExpr(
            "explode(alerts)"
        )
        return project(
            counts,
            quality_indicator="key",
            mart_name=literal(mart),
            affected_rows="value",
        )

    return union_all(
        [
            count_issues(
                "academic_performance",
                enrollments,
                invalid_weight_sum="invalid_weight_enrollments",
            ),
            count_issues(
                "invoice_financial",
                invoices,
                no_items="invoices_without_items",
                no_payments="invoices_without_payments",
                item_mismatch="item_mismatches",
                item_alert="item_quality_alerts",
            ),
            count_issues(
                "subscription_portfolio",
                subscriptions,
                invalid_end_date="invalid_end_dates",
            ),
            count_issues(
                "crm_opportunity",
                opportunities,
                invalid_close_date="invalid_close_dates",
            ),
        ]
    )


def insights(
    enrollments: DataFrame,
    invoices: DataFrame,
    subscriptions: DataFrame,
    leads: DataFrame,
    students: DataFrame,
) -> DataFrame:
    """Return six key insights, each with a metric value and a sentence for a management summary."""
    subscriber_grade = "max(average_grade) FILTER (WHERE has_active_subscription)"
    non_subscriber_grade = (
        "max(average_grade) FILTER (WHERE NOT has_active_subscription)"
    )
    return union_all(
        [
            _build_insight_row(
                "academic",
                department_performance(enrollments).filter("ranking = 1"),
                subject="max(department)",
                value="max(average_grade)",
                shown=format_decimal("metric_value"),
                sentence="%2$s is the department with the highest mean grade, at %1$s.",
            ),
            _build_insight_row(
                "academic_quality",
                enrollments,
                value=formula("invalid_weight_enrollments"),
                shown=format_count("metric_value"),
                sentence="%s enrollments have assessment weights that do not total 1.",
            ),
            _build_insight_row(
                "billing",
                invoices,
                value=formula("item_mismatches"),
                shown=format_count("metric_value"),
                sentence="%s invoices differ from the sum of their lines.",
            ),
            _build_insight_row(
                "subscriptions",
                subscriptions,
                value=formula("active_subscription_rate"),
                shown=format_percentage("metric_value"),
                sentence="%s of all subscriptions are active.",
            ),
            _build_insight_row(
                "crm",
                _aggregate_leads_by_source(leads)
                .orderBy(*_lead_source_sort_order())
                .limit(1),
                subject="max(lead_source)",
                value="max(conversion_rate)",
                shown=format_percentage("metric_value"),
                sentence="Leads from %2$s convert most often, at %1$s.",
            ),
            _build_insight_row(
                "student_360",
                grade_by_subscription(students),
                value=f"{subscriber_grade} - {non_subscriber_grade}",
                shown=format_decimal("metric_value"),
                sentence="Mean grades with and without an active subscription differ by %s points, "
                "which shows an association and not a cause.",
            ),
        ]
    )


def _build_insight_row(
    area: str,
    df: DataFrame,
    *,
    value: str,
    shown: str,
    sentence: str,
    subject: str = "NULL",
) -> DataFrame:
    """Return exactly one insight row, even if ``df`` is empty.

    ``sentence`` is a format string that takes the formatted value (``shown``) followed by the subject.
    """
    metric = summarise(
        df,
        area=literal(area),
        subject=f"CAST({subject} AS string)",
        metric_value=f"CAST({value} AS double)",
    )
    text_expr = f"format_string({literal(sentence)}, {shown}, subject)"
    return project(
        metric,
        "*",
        insight=f"if(metric_value IS NULL, 'There is too little data to tell.', {text_expr})",
    )
