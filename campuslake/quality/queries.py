"""Data quality checks and findings for the Parquet extract in ``data_dir``. Violations are reported, never raised."""

from pyspark.sql import DataFrame, SparkSession

from campuslake.quality import checks, findings, reconciliation
from campuslake.sources.extract import read_silver_tables, read_source_tables
from campuslake.sources.tables import cleanse_tables


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the 18 tables for null and duplicate primary keys."""
    return checks.validate_primary_keys(read_source_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the 17 foreign keys for orphan rows."""
    return checks.validate_foreign_keys(read_source_tables(spark, data_dir))


def check_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the 19 date columns for unparseable values."""
    return checks.validate_parsing(read_source_tables(spark, data_dir))


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for date ranges that are still inverted after repair."""
    return checks.validate_date_order(read_silver_tables(spark, data_dir))


def check_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the 13 bounded columns for null and out-of-range values."""
    return checks.validate_numeric_ranges(read_source_tables(spark, data_dir))


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check statuses, stages and currencies against their allowed values."""
    return checks.validate_allowed_values(read_source_tables(spark, data_dir))


def check_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for invoice lines whose total differs from quantity times unit price by more than a cent."""
    return checks.validate_line_totals(read_source_tables(spark, data_dir))


def check_grade_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for enrollments whose assessment weights do not sum to 1."""
    return checks.validate_grade_weights(read_source_tables(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that are missing from their parent tables."""
    return findings.find_orphan_keys(read_source_tables(spark, data_dir))


def invalid_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source row whose end date precedes its start date."""
    return findings.find_invalid_date_rows(read_source_tables(spark, data_dir))


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inverted date ranges found in the source, repaired, and remaining."""
    bronze = read_source_tables(spark, data_dir)
    return findings.audit_date_repairs(bronze, cleanse_tables(bronze))


def contact_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CRM contacts that share an email address."""
    return findings.find_email_collisions(
        read_source_tables(spark, data_dir)["contacts"]
    )


def contact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CRM contacts that are transitively linked by email or phone, for manual review."""
    return findings.find_duplicate_contacts(
        read_source_tables(spark, data_dir)["contacts"]
    )


def reconcile_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice totals with the sums of their lines."""
    silver = read_silver_tables(spark, data_dir)
    return reconciliation.reconcile_invoice_lines(
        silver["invoices"], silver["invoice_items"]
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice totals with their payments, with and without the one-cent tolerance."""
    silver = read_silver_tables(spark, data_dir)
    return reconciliation.reconcile_invoice_payments(
        silver["invoices"], silver["payments"]
    )


def student_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches between billing customers and students, in both directions."""
    tables = read_source_tables(spark, data_dir)
    return reconciliation.measure_student_customer_overlap(
        tables["customers"], tables["students"]
    )


def identity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map student ids to billing customers, flagging mappings that are not one-to-one."""
    tables = read_source_tables(spark, data_dir)
    return reconciliation.build_identity_bridge(
        tables["customers"], tables["students"], tables["enrollments"], strict=False
    )


def students_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with no billing customer. These cause the student mart audit to fail."""
    silver = read_silver_tables(spark, data_dir)
    return reconciliation.find_students_without_customer(
        silver["students"], silver["customers"]
    )


def unattributed_student_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices billed to a student id that is missing from the students table."""
    silver = read_silver_tables(spark, data_dir)
    return reconciliation.find_unattributed_invoices(
        silver["invoices"], silver["customers"], silver["students"]
    )
