"""Cross-table reconciliation: invoices against their lines and payments, and customers against students."""

from pyspark.sql import DataFrame

from campuslake.errors import DuplicateKeyError
from campuslake.functions.numbers import beyond, total, within
from campuslake.marts import billing
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.joins import attach_summary, semi_join, anti_join
from campuslake.operators.keys import Key, count_duplicate_keys


def reconcile_invoice_lines(invoices: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """Return one row counting the invoices whose total does and does not match the sum of their lines.

    Unlike in the invoice mart, invoices without lines are also compared, using a sum of 0.
    """
    difference = "total - invoice_item_total"
    return summarise(
        attach_summary(
            invoices, billing.summarise_invoice_lines(invoice_items), "invoice_id"
        ),
        invoices="count(*)",
        invoices_without_items="count_if(invoice_item_count = 0)",
        mismatches_over_0_01=f"count_if({beyond(difference)})",
        matches_within_0_01=f"count_if({within(difference)})",
    )


def reconcile_invoice_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row counting settled, underpaid and overpaid invoices, regardless of invoice status."""
    payment_totals = billing.summarise_payments(payments).select(
        "invoice_id", "payment_count", "paid_amount"
    )
    headers = attach_summary(
        billing.select_invoice_headers(invoices), payment_totals, "invoice_id"
    )
    return summarise(
        derive(headers, balance_amount=billing.BALANCE),
        invoices="count(*)",
        without_payments="count_if(payment_count = 0)",
        balanced_within_0_01=f"count_if({billing.IS_BALANCED})",
        material_outstanding=f"count_if({billing.IS_OUTSTANDING})",
        positive_without_tolerance="count_if(balance_amount > 0)",
        material_overpayment=f"count_if({billing.IS_OVERPAID})",
    )


def measure_student_customer_overlap(
    customers: DataFrame, students: DataFrame
) -> DataFrame:
    """Return one row counting the customers that match a student and the students that match a customer."""
    student_refs = union_all(
        [
            project(customers, student_id="string(external_ref)", is_customer="true"),
            project(students, student_id="string(student_id)", is_customer="false"),
        ]
    )
    id_counts = summarise(
        student_refs,
        "student_id",
        claims="count_if(is_customer)",
        records="count_if(NOT is_customer)",
    )
    is_matched = "student_id IS NOT NULL AND claims > 0 AND records > 0"
    return summarise(
        id_counts,
        customers=total("claims"),
        customers_with_external_ref=total("if(student_id IS NOT NULL, claims, 0)"),
        customer_refs_matching_students=total(f"if({is_matched}, claims, 0)"),
        students=total("records"),
        students_matching_customers=total(f"if({is_matched}, records, 0)"),
    )


def build_identity_bridge(
    customers: DataFrame,
    students: DataFrame,
    enrollments: DataFrame,
    *,
    strict: bool = True,
) -> DataFrame:
    """Return one row per student id referenced in billing, with the fan-out an unchecked join would cause.

    In strict mode, raise ``DuplicateKeyError`` if several customers reference the same student id. The three
    tables are unioned and aggregated once instead of being joined.
    """
    if strict and (
        duplicates := count_duplicate_keys(
            {"external_ref": Key.of_join(customers, "external_ref")}
        )
    ):
        raise DuplicateKeyError(
            f"{duplicates['external_ref']} customer(s) repeat another one's external_ref"
        )
    student_refs = union_all(
        [
            project(
                customers, "customer_id", student_id="external_ref", is_customer="true"
            ),
            project(students, "student_id", is_student="true"),
            project(enrollments, "student_id", is_enrollment="true"),
        ]
    )
    id_counts = summarise(
        student_refs.filter("student_id IS NOT NULL"),
        "student_id",
        customer_id="min(customer_id)",
        customer_count="count_if(is_customer)",
        is_known_student="count_if(is_student) > 0",
        is_conflict="count_if(is_customer) > 1",
        enrollment_count="count_if(is_enrollment)",
    )
    return derive(
        id_counts.filter("customer_count > 0"),
        extra_join_rows="enrollment_count * (customer_count - 1)",
    )


def find_students_without_customer(
    students: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the students that no customer references."""
    return anti_join(
        students, project(customers, student_id="external_ref"), "student_id"
    )


def find_unattributed_invoices(
    invoices: DataFrame, customers: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the invoices of customers that reference an unknown student.

    These count as student invoices in billing but match no row in the student mart, so they account exactly for
    the difference between the two totals in the mart's audit.
    """
    student_refs = project(
        customers.filter("external_ref IS NOT NULL"),
        "customer_id",
        student_id="external_ref",
    )
    return semi_join(
        invoices, anti_join(student_refs, students, "student_id"), "customer_id"
    ).select(*invoices.columns)
