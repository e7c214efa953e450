"""Run mart audits and intermediate aggregations on the Parquet extract in ``data_dir``. Nothing is published."""

from pyspark.sql import DataFrame, SparkSession

from campuslake.marts import academic, billing, crm, students, subscriptions
from campuslake.marts.registry import MARTS, build_lookup_key_report
from campuslake.operators.frames import prune_columns
from campuslake.runtime import materialise
from campuslake.sources.extract import read_silver_tables


def grades_per_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted grade and weight sum per enrollment id with grades, including orphaned ids."""
    return academic.summarise_grades(read_silver_tables(spark, data_dir)["grades"])


def lines_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total amount per invoice id with line items, including orphaned ids."""
    return billing.summarise_invoice_lines(
        read_silver_tables(spark, data_dir)["invoice_items"]
    )


def payments_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total and date range per invoice id with payments, including orphaned ids."""
    return billing.summarise_payments(read_silver_tables(spark, data_dir)["payments"])


def activities_per_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts per opportunity id with activities, with one column per activity type."""
    return crm.summarise_activities(read_silver_tables(spark, data_dir)["activities"])


def contacts_per_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct contact count per opportunity id with a contact row."""
    return crm.summarise_contacts(
        read_silver_tables(spark, data_dir)["opportunity_contacts"]
    )


def enrollments_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return course counts, credits and mean grade per enrolled student id, including orphaned ids."""
    return students.summarise_academics(
        academic.build_course_enrollments(read_silver_tables(spark, data_dir))
    )


def invoices_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice counts by status and anomaly per billed student id, including orphaned ids."""
    return students.summarise_billing(
        billing.invoice_financial(read_silver_tables(spark, data_dir))
    )


def subscriptions_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription counts and mean duration per student id with subscriptions, including orphaned ids."""
    return students.summarise_subscriptions(
        subscriptions.subscription_portfolio(read_silver_tables(spark, data_dir))
    )


def check_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every join in the marts has many-to-one or one-to-one cardinality."""
    return build_lookup_key_report(read_silver_tables(spark, data_dir))


def audit_academic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the enrollment mart's grain, lookups and grade ranges."""
    return _audit(spark, data_dir, "academic_performance")


def audit_invoice_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the invoice mart's grain, amount signs and balance calculations, and report source anomalies."""
    return _audit(spark, data_dir, "invoice_financial")


def audit_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the sales mart's grain, lookups and line total calculations."""
    return _audit(spark, data_dir, "product_sales")


def audit_subscription_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the subscription mart's grain, lookups and date cleansing, and report its status distribution."""
    return _audit(spark, data_dir, "subscription_portfolio")


def audit_crm_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the opportunity mart's grain, activity totals, stage flags and date cleansing."""
    return _audit(spark, data_dir, "crm_opportunity")


def audit_crm_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lead mart's grain and score ranges, and check that each lead has exactly one funnel status."""
    return _audit(spark, data_dir, "crm_lead")


def audit_student_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the student mart's grain and flags, and reconcile its totals with independent counts from Silver."""
    return _audit(spark, data_dir, "student_360")


def _audit(spark: SparkSession, data_dir: str, mart_name: str) -> DataFrame:
    """Build and audit a mart, materialising it first so its joins run once for both the metric and key checks."""
    silver = read_silver_tables(spark, data_dir)
    mart = MARTS[mart_name]
    return mart.audit(
        materialise(prune_columns(mart.build(silver), mart.audited_expressions)), silver
    )
