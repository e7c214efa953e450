"""Definitions of the 18 source tables: domains, primary keys, Silver schemas and accepted values."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

STRING = "string"
BIGINT = "bigint"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(18,2)"
PRICE = "decimal(18,4)"
SCORE = "decimal(9,4)"

# Accepted values for the statuses, stages, types and currencies sent by the source systems.
ENROLLMENT_STATUSES = ("active", "completed", "dropped", "failed")
INVOICE_STATUSES = ("paid", "pending", "overdue")
SUBSCRIPTION_STATUSES = ("active", "cancelled", "paused")
OPPORTUNITY_STAGES = (
    "prospect",
    "qualification",
    "proposal",
    "negotiation",
    "won",
    "lost",
)
LEAD_STATUSES = ("new", "contacted", "qualified", "converted", "lost")
ACTIVITY_TYPES = ("call", "demo", "email", "meeting", "note")
CURRENCIES = ("ARS", "BRL", "CLP", "COP", "EUR", "MXN", "PEN", "USD")


@dataclass(frozen=True)
class DateRepair:
    """A cleansing rule that sets ``end`` to null and ``flag`` to false when ``end`` precedes ``start``."""

    start: str
    end: str
    flag: str


@dataclass(frozen=True)
class Table:
    """A source table definition.

    ``columns`` maps each column to its Silver data type, and ``aliases`` maps alternative source column names to
    their canonical names.
    """

    domain: str
    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    repair: DateRepair | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def date_columns(self) -> list[str]:
        """The timestamp columns, which arrive as date strings."""
        return [name for name, dtype in self.columns.items() if dtype == TIMESTAMP]

    @property
    def delivered_types(self) -> dict[str, str]:
        """The column types in source Parquet files, where numbers are typed and dates are still strings."""
        return {
            name: STRING if dtype == TIMESTAMP else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def silver_types(self) -> dict[str, str]:
        """The column types in Silver, including the quality flag added by the date repair."""
        return {**self.columns, **({self.repair.flag: BOOLEAN} if self.repair else {})}


_PERSON_COLUMNS = {"first_name": STRING, "last_name": STRING}

_UNIVERSITY = (
    Table(
        "university",
        "students",
        ("student_id",),
        dict(
            student_id=STRING,
            **_PERSON_COLUMNS,
            email=STRING,
            birth_date=TIMESTAMP,
            enrolled_at=TIMESTAMP,
            country=STRING,
        ),
    ),
    Table(
        "university",
        "professors",
        ("professor_id",),
        dict(professor_id=BIGINT, **_PERSON_COLUMNS, hired_at=TIMESTAMP),
    ),
    Table(
        "university",
        "courses",
        ("course_id",),
        dict(
            course_id=BIGINT,
            code=STRING,
            name=STRING,
            credits=BIGINT,
            department=STRING,
            professor_id=BIGINT,
        ),
    ),
    Table(
        "university",
        "semesters",
        ("semester_id",),
        dict(
            semester_id=BIGINT,
            code=STRING,
            semester_year=BIGINT,
            semester_half=BIGINT,
            start_date=TIMESTAMP,
            end_date=TIMESTAMP,
        ),
        aliases={"year": "semester_year", "half": "semester_half"},
    ),
    Table(
        "university",
        "enrollments",
        ("enrollment_id",),
        dict(
            enrollment_id=BIGINT,
            student_id=STRING,
            course_id=BIGINT,
            semester_id=BIGINT,
            enrolled_at=TIMESTAMP,
            status=STRING,
        ),
    ),
    Table(
        "university",
        "grades",
        ("grade_id",),
        dict(
            grade_id=BIGINT,
            enrollment_id=BIGINT,
            score=SCORE,
            weight=SCORE,
            graded_at=TIMESTAMP,
        ),
    ),
)

_BILLING = (
    Table(
        "billing",
        "customers",
        ("customer_id",),
        dict(
            customer_id=BIGINT,
            external_ref=STRING,
            **_PERSON_COLUMNS,
            email=STRING,
            country=STRING,
            created_at=TIMESTAMP,
            segment=STRING,
        ),
    ),
    Table(
        "billing",
        "products",
        ("product_id",),
        dict(
            product_id=BIGINT,
            sku=STRING,
            name=STRING,
            category=STRING,
            monthly_price=PRICE,
            active=BOOLEAN,
        ),
    ),
    Table(
        "billing",
        "subscriptions",
        ("subscription_id",),
        dict(
            subscription_id=BIGINT,
            customer_id=BIGINT,
            product_id=BIGINT,
            status=STRING,
            start_date=TIMESTAMP,
            end_date=TIMESTAMP,
        ),
        DateRepair("start_date", "end_date", "end_date_quality_valid"),
    ),
    Table(
        "billing",
        "invoices",
        ("invoice_id",),
        dict(
            invoice_id=BIGINT,
            customer_id=BIGINT,
            issued_at=TIMESTAMP,
            due_at=TIMESTAMP,
            status=STRING,
            currency=STRING,
            total=AMOUNT,
        ),
    ),
    Table(
        "billing",
        "invoice_items",
        ("invoice_item_id",),
        dict(
            invoice_item_id=BIGINT,
            invoice_id=BIGINT,
            product_id=BIGINT,
            quantity=BIGINT,
            unit_price=PRICE,
            line_total=AMOUNT,
        ),
    ),
    Table(
        "billing",
        "payments",
        ("payment_id",),
        dict(payment_id=BIGINT, invoice_id=BIGINT, amount=AMOUNT, paid_at=TIMESTAMP),
    ),
)

_CRM = (
    Table(
        "crm",
        "accounts",
        ("account_id",),
        dict(
            account_id=BIGINT,
            name=STRING,
            industry=STRING,
            country=STRING,
            annual_revenue=AMOUNT,
            employees=BIGINT,
            created_at=TIMESTAMP,
        ),
    ),
    Table(
        "crm",
        "contacts",
        ("contact_id",),
        dict(
            contact_id=BIGINT,
            account_id=BIGINT,
            email=STRING,
            phone=STRING,
            title=STRING,
            created_at=TIMESTAMP,
        ),
    ),
    Table(
        "crm",
        "leads",
        ("lead_id",),
        dict(
            lead_id=BIGINT,
            **_PERSON_COLUMNS,
            email=STRING,
            source=STRING,
            status=STRING,
            score=SCORE,
            created_at=TIMESTAMP,
        ),
    ),
    Table(
        "crm",
        "opportunities",
        ("opportunity_id",),
        dict(
            opportunity_id=BIGINT,
            account_id=BIGINT,
            name=STRING,
            stage=STRING,
            amount=AMOUNT,
            created_at=TIMESTAMP,
            close_date=TIMESTAMP,
        ),
        DateRepair("created_at", "close_date", "close_date_quality_valid"),
    ),
    Table(
        "crm",
        "opportunity_contacts",
        ("opportunity_id", "contact_id"),
        dict(opportunity_id=BIGINT, contact_id=BIGINT),
    ),
    Table(
        "crm",
        "activities",
        ("activity_id",),
        dict(
            activity_id=BIGINT,
            contact_id=BIGINT,
            opportunity_id=BIGINT,
            type=STRING,
            occurred_at=TIMESTAMP,
            subject=STRING,
        ),
    ),
)

TABLES = {table.name: table for table in (*_UNIVERSITY, *_BILLING, *_CRM)}


def with_string_keys(tables: Mapping[str, Table]) -> dict[str, Table]:
    """Return the table definitions with string key columns, for sources with alphanumeric IDs such as INV-0042."""
    keys = {column for table in tables.values() for column in table.key}
    return {
        name: replace(
            table,
            columns={
                **table.columns,
                **dict.fromkeys(keys & table.columns.keys(), STRING),
            },
        )
        for name, table in tables.items()
    }
