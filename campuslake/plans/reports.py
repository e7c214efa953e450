"""Sets of reports that are computed in one run and saved by name."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from campuslake.analytics import breakdowns, kpis, models
from campuslake.analytics.listing import build_measure_listing
from campuslake.errors import DataError
from campuslake.marts.registry import MARTS
from campuslake.operators.tally import COUNT_ALL_ROWS, CounterSpec, compute_counters
from campuslake.plans.gold import build_mart_inventory
from campuslake.profiling.columns import detected_types, exact_profile
from campuslake.profiling.tables import profile_tables, build_raw_inventory
from campuslake.quality import checks, findings, reconciliation
from campuslake.runtime import run_concurrently
from campuslake.sources.lake import Folder
from campuslake.sources.raw import raw_tables
from campuslake.sources.tables import Tables, TableSet

ReportBuilders = Mapping[str, Callable[[], DataFrame]]

_STATUS_MARTS = (
    "academic_performance",
    "invoice_financial",
    "subscription_portfolio",
    "crm_opportunity",
)

# Maps each KPI report to its builder function, followed by its input marts.
KPI_REPORTS = {
    "status_counts": (kpis.status_counts, *_STATUS_MARTS),
    "kpi_academic": (kpis.academic, "academic_performance"),
    "kpi_department_performance": (kpis.department_performance, "academic_performance"),
    "kpi_billing_by_currency": (kpis.billing_by_currency, "invoice_financial"),
    "kpi_top_products": (kpis.top_products, "product_sales"),
    "kpi_subscriptions": (kpis.subscription_overview, "subscription_portfolio"),
    "kpi_subscriptions_by_category": (
        kpis.subscriptions_by_category,
        "subscription_portfolio",
    ),
    "kpi_opportunities": (kpis.opportunity_overview, "crm_opportunity"),
    "kpi_lead_funnel": (kpis.lead_funnel, "crm_lead"),
    "kpi_leads": (kpis.lead_overview, "crm_lead"),
    "kpi_conversion_by_source": (kpis.conversion_by_source, "crm_lead"),
    "kpi_students": (kpis.student_overview, "student_360"),
    "kpi_grade_by_subscription": (kpis.grade_by_subscription, "student_360"),
    "kpi_quality_indicators": (kpis.quality_indicators, *_STATUS_MARTS),
    "kpi_insights": (kpis.insights, *_STATUS_MARTS[:3], "crm_lead", "student_360"),
}

# Maps each dashboard table with fixed inputs to its builder function, followed by its input marts.
DASHBOARD_TABLES = {
    "academic_slicer_cube": (breakdowns.academic_cube, "academic_performance"),
    "grade_by_dimension": (breakdowns.grade_by_dimension, "academic_performance"),
    "department_course_matrix": (
        breakdowns.department_course_matrix,
        "academic_performance",
    ),
    "sales_by_category": (breakdowns.sales_by_category, "product_sales"),
    "open_opportunities_by_stage": (
        breakdowns.open_opportunities_by_stage,
        "crm_opportunity",
    ),
    "billing_by_academic_outcome": (
        breakdowns.billing_by_academic_outcome,
        "student_360",
    ),
    "student_segments": (breakdowns.student_segments, "student_360"),
    "grade_by_subscription_attribute": (
        breakdowns.grade_by_subscription_attribute,
        "student_360",
        "subscription_portfolio",
    ),
}


def save_discovery(raw_root: str, reports: Folder) -> DataFrame:
    """Save the inventory, column profiles and detected types of the raw CSV files, and return the inventory."""
    source_tables = raw_tables(reports.spark, raw_root)
    builders = {
        "source_inventory": lambda: build_raw_inventory(reports.spark, raw_root),
        "discover_raw_files": lambda: exact_profile(source_tables),
        "profile_types": lambda: detected_types(source_tables),
    }
    return _save_reports(builders, reports)["source_inventory"]


def save_kpis(marts: Tables, silver: Tables, reports: Folder) -> DataFrame:
    """Save the fifteen KPI reports from the published marts, and return the shape of each."""
    return _get_report_shapes(
        _save_reports(
            _bind_reports(KPI_REPORTS, _require_current_marts(marts, silver)), reports
        )
    )


def save_dashboard(marts: Tables, silver: Tables, reports: Folder) -> DataFrame:
    """Save the twelve dashboard tables from the published marts, and return the shape of each."""
    published_marts = _require_current_marts(marts, silver)
    enrollments = published_marts["academic_performance"]
    builders = {
        **_bind_reports(DASHBOARD_TABLES, published_marts),
        "dashboard_overview": lambda: breakdowns.build_overview(published_marts),
        "student_filtered_measures": lambda: breakdowns.aggregate_by_country_and_currency(
            published_marts
        ),
        "top_dropout_courses": lambda: breakdowns.get_top_dropout_courses(
            enrollments, silver["courses"]
        ),
        "measures_any_slice": lambda: build_measure_listing(published_marts),
    }
    return _get_report_shapes(_save_reports(builders, reports))


def save_scores(marts: Tables, reports: Folder) -> DataFrame:
    """Train both models on the published marts, save their scores, and return the shape of each table."""
    builders = {
        "lead_conversion_model": lambda: models.predict_lead_conversion(
            marts["crm_lead"]
        ),
        "dropout_risk_model": lambda: models.predict_dropout_risk(
            marts["academic_performance"]
        ),
    }
    return _get_report_shapes(_save_reports(builders, reports))


def save_findings(bronze: TableSet, silver: Tables, reports: Folder) -> DataFrame:
    """Save the twelve source data quality reports, and return the row and finding counts of each."""
    builders = _get_findings_builders(bronze, silver)
    saved_reports = _save_reports(
        {name: builder for name, (builder, _) in builders.items()}, reports
    )

    # Count one collision per shared email address, regardless of how many contacts have it.
    findings_by_report = {
        **saved_reports,
        "contact_email_collisions": saved_reports["contact_email_collisions"]
        .select("email")
        .distinct(),
    }
    specs = [
        CounterSpec(df, (name,), {"row_count": COUNT_ALL_ROWS})
        for name, df in saved_reports.items()
    ]
    specs += [
        CounterSpec(findings_by_report[name], (name,), {"finding_count": counter})
        for name, (_, counter) in builders.items()
    ]
    return compute_counters(specs, "report_name string")


def _get_findings_builders(
    bronze: TableSet, silver: Tables
) -> Mapping[str, tuple[Callable[[], DataFrame], str]]:
    """Map each report name to its builder and the counter expression for the number of findings per row."""
    return {
        "profile_dataset": (lambda: profile_tables(bronze), "has_findings"),
        "check_date_parsing": (lambda: checks.validate_parsing(bronze), "NOT is_valid"),
        "check_primary_keys": (
            lambda: checks.validate_primary_keys(silver),
            "NOT is_valid",
        ),
        "check_foreign_keys": (
            lambda: checks.validate_foreign_keys(silver),
            "NOT is_valid",
        ),
        "check_line_totals": (
            lambda: checks.validate_line_totals(silver),
            "invalid_rows",
        ),
        "check_grade_weights": (
            lambda: checks.validate_grade_weights(silver),
            "invalid_enrollments",
        ),
        "repair_audit": (
            lambda: findings.audit_date_repairs(bronze, silver),
            "quality_flags_false",
        ),
        "invalid_date_rows": (
            lambda: findings.find_invalid_date_rows(bronze),
            COUNT_ALL_ROWS,
        ),
        "contact_email_collisions": (
            lambda: findings.find_email_collisions(silver["contacts"]),
            COUNT_ALL_ROWS,
        ),
        "reconcile_header_lines": (
            lambda: reconciliation.reconcile_invoice_lines(
                silver["invoices"], silver["invoice_items"]
            ),
            "mismatches_over_0_01",
        ),
        "reconcile_payments": (
            lambda: reconciliation.reconcile_invoice_payments(
                silver["invoices"], silver["payments"]
            ),
            "material_outstanding + material_overpayment",
        ),
        "student_customer_overlap": (
            lambda: reconciliation.measure_student_customer_overlap(
                silver["customers"], silver["students"]
            ),
            "students - students_matching_customers",
        ),
    }


def _require_current_marts(marts: Tables, silver: Tables) -> Tables:
    """Return the seven marts, raising if one is missing or stale (its row count differs from its Silver table)."""
    published_marts = {name: marts[name] for name in MARTS}
    if (
        stale_marts := build_mart_inventory(published_marts, silver)
        .filter("NOT is_valid")
        .collect()
    ):
        mismatches = (
            f"{row.table_name} has {row.row_count} rows, not {row.expected_rows}"
            for row in stale_marts
        )
        raise DataError(f"The marts do not match Silver: {'; '.join(mismatches)}")
    return published_marts


def _bind_reports(definitions: Mapping[str, tuple], marts: Tables) -> ReportBuilders:
    """Bind each report builder to its input marts."""
    return {
        name: partial(builder, *(marts[mart] for mart in input_marts))
        for name, (builder, *input_marts) in definitions.items()
    }


def _save_reports(builders: ReportBuilders, reports: Folder) -> dict[str, DataFrame]:
    return run_concurrently(
        reports.spark, lambda name: reports.write(name, builders[name]()), builders
    )


def _get_report_shapes(saved_reports: Tables) -> DataFrame:
    specs = (
        CounterSpec(df, (name, len(df.columns)), {"row_count": COUNT_ALL_ROWS})
        for name, df in saved_reports.items()
    )
    counts = compute_counters(specs, "report_name string, column_count bigint")
    return counts.selectExpr("report_name", "row_count", "column_count")
