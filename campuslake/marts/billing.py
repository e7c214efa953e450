"""The ``invoice_financial`` and ``product_sales`` marts. Amounts stay in their invoice's currency."""

from pyspark.sql import DataFrame

from campuslake.functions.logic import holds, is_one_of
from campuslake.functions.numbers import (
    TOLERANCE,
    positive_part,
    to_cents,
    total_amount,
    cast_wide_decimal,
    within,
)
from campuslake.marts.dimensions import (
    select_product_attributes,
    with_customer,
    with_product,
)
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import attach_summary, bounded_lookup
from campuslake.operators.skew import SALT_COLUMN, is_broadcastable
from campuslake.sources.tables import Tables

# The marts' published columns, in order.
INVOICE_COLUMNS = """
    invoice_id customer_id student_id customer_segment customer_country
    issued_at due_at invoice_status currency invoice_total
    invoice_item_count invoice_item_total invoice_item_difference
    payment_count paid_amount first_payment_at last_payment_at
    balance_amount outstanding_amount overpayment_amount
    has_invoice_items has_payments is_student_customer invoice_items_match_header
    is_balanced is_outstanding is_overpaid payment_status_matches_balance
""".split()

SALES_COLUMNS = """
    invoice_item_id invoice_id customer_id student_id is_student_customer customer_segment customer_country
    product_id sku product_name product_category product_monthly_price product_active
    issued_at invoice_status currency quantity unit_price line_total
""".split()

# Invoice balance and settlement expressions, shared with the incremental and streaming balances.
BALANCE = cast_wide_decimal("invoice_total - paid_amount")
IS_OUTSTANDING = holds(f"balance_amount > {TOLERANCE}")
IS_OVERPAID = holds(f"balance_amount < -{TOLERANCE}")
IS_BALANCED = within("balance_amount")


def summarise_invoice_lines(invoice_items: DataFrame) -> DataFrame:
    """Return the line count and total amount for each invoice with line items."""
    return summarise(
        invoice_items.filter("invoice_id IS NOT NULL"),
        "invoice_id",
        invoice_item_count="count(*)",
        invoice_item_total=total_amount("line_total"),
    )


def summarise_payments(payments: DataFrame) -> DataFrame:
    """Return the payment count, total paid, and first and last payment dates for each invoice with payments."""
    return summarise(
        payments.filter("invoice_id IS NOT NULL"),
        "invoice_id",
        payment_count="count(*)",
        paid_amount=total_amount("amount"),
        first_payment_at="min(paid_at)",
        last_payment_at="max(paid_at)",
    )


def select_invoice_headers(invoices: DataFrame) -> DataFrame:
    """Select the invoice header columns, renamed to match the mart schemas."""
    return project(
        invoices,
        "invoice_id",
        "customer_id",
        "issued_at",
        "due_at",
        "currency",
        invoice_status="status",
        invoice_total="total",
    )


def build_invoice_facts(silver: Tables) -> DataFrame:
    """Reconcile invoices with their lines and payments, without dimension lookups."""
    return _reconcile_invoices(select_invoice_headers(silver["invoices"]), silver)


def invoice_financial(silver: Tables) -> DataFrame:
    """Build the invoice mart, with one row per invoice.

    Customers are joined first, so that both summary joins use the same partitioning.
    """
    headers = with_customer(select_invoice_headers(silver["invoices"]), silver)
    return _reconcile_invoices(headers, silver).selectExpr(*INVOICE_COLUMNS)


def _reconcile_invoices(headers: DataFrame, silver: Tables) -> DataFrame:
    """Add line and payment totals, balances and reconciliation flags to invoice headers.

    Lines and payments are aggregated separately to avoid a join fan-out that would inflate both totals.
    """
    with_lines = attach_summary(
        headers, summarise_invoice_lines(silver["invoice_items"]), "invoice_id"
    )
    with_payments = attach_summary(
        with_lines,
        summarise_payments(silver["payments"]),
        "invoice_id",
        nullable=("first_payment_at", "last_payment_at"),
    )
    with_balances = derive(
        with_payments,
        invoice_item_difference=cast_wide_decimal("invoice_item_total - invoice_total"),
        balance_amount=BALANCE,
        has_invoice_items="invoice_item_count > 0",
        has_payments="payment_count > 0",
    )
    has_unpaid_status = is_one_of("invoice_status", "pending", "overdue")
    has_paid_status = is_one_of("invoice_status", "paid")
    return derive(
        with_balances,
        outstanding_amount=positive_part("balance_amount"),
        overpayment_amount=positive_part("-balance_amount"),
        invoice_items_match_header=f"has_invoice_items AND {within('invoice_item_difference')}",
        is_balanced=IS_BALANCED,
        is_outstanding=IS_OUTSTANDING,
        is_overpaid=IS_OVERPAID,
        payment_status_matches_balance=f"if({IS_OUTSTANDING}, {has_unpaid_status}, {has_paid_status})",
    )


def build_sales_facts(silver: Tables) -> DataFrame:
    """Join invoice lines to their invoice and product, without the customer lookup."""
    return _sales(select_invoice_headers(silver["invoices"]), silver)


def product_sales(silver: Tables) -> DataFrame:
    """Build the sales mart, with one row per invoice line.

    Customers are joined to the invoice headers first, so that the largest table is shuffled only once.
    """
    headers = with_customer(select_invoice_headers(silver["invoices"]), silver)
    sales = derive(
        _sales(headers, silver), is_student_customer=holds("is_student_customer")
    )
    return sales.selectExpr(*SALES_COLUMNS)


def _sales(headers: DataFrame, silver: Tables) -> DataFrame:
    lines = project(
        silver["invoice_items"],
        "invoice_item_id",
        "invoice_id",
        "product_id",
        "quantity",
        "line_total",
        unit_price=to_cents("unit_price"),
    )
    if is_broadcastable(silver["products"]):
        return with_product(bounded_lookup(lines, headers, "invoice_id"), silver)
    # Products are too large to broadcast, so join them first to leave each invoice's lines in the same partition.
    with_products = bounded_lookup(
        lines, select_product_attributes(silver), "product_id"
    ).drop(SALT_COLUMN)
    return bounded_lookup(with_products, headers, "invoice_id", keys_like=lines)
