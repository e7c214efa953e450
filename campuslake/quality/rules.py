"""Data quality rule types and the default rules for the source tables.

Rules are plain data. To add custom rules, pass ``[*RULES, Condition(...), ...]`` to the quality gate or the refresh.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import ClassVar, Literal, TypeVar

from campuslake.functions.dates import ends_before_start
from campuslake.functions.logic import all_of, holds, is_one_of
from campuslake.functions.numbers import TOLERANCE, beyond
from campuslake.functions.quoting import quoted
from campuslake.model import (
    CURRENCIES,
    ENROLLMENT_STATUSES,
    INVOICE_STATUSES,
    TIMESTAMP,
    OPPORTUNITY_STAGES,
    SUBSCRIPTION_STATUSES,
    TABLES,
    STRING,
    Table,
)
from campuslake.operators.cleansing import strict_cast_expr
from campuslake.sources.tables import Tables

WHOLE_TABLE = "*"


@dataclass(frozen=True)
class Rule:
    """A rule on one table. A blocking violation fails a strict run; a warning is only reported.

    Every rule type has a ``name`` and a ``column`` that identify it in reports.
    """

    table: str
    severity: Literal["blocking", "warning"] = field(default="blocking", kw_only=True)


@dataclass(frozen=True)
class RowRule(Rule, ABC):
    """A rule evaluated independently for each row of the table in ``layer``."""

    layer: ClassVar[Literal["bronze", "silver"]] = "silver"

    column: str

    @property
    @abstractmethod
    def violation(self) -> str:
        """The SQL predicate that is true for rows that violate the rule. Never evaluates to null."""


@dataclass(frozen=True)
class TypeParsing(RowRule):
    """Source strings must parse as the type ``kind``, or Silver would silently null them. Nulls pass."""

    name: ClassVar[str] = "type_parsing"
    layer = "bronze"

    kind: str

    @property
    def violation(self) -> str:
        string_expr = f"CAST({quoted(self.column)} AS string)"
        return f"({string_expr} IS NOT NULL AND {strict_cast_expr(string_expr, self.kind)} IS NULL)"


@dataclass(frozen=True)
class DateParsing(TypeParsing):
    """Source date strings must parse as valid timestamps. Nulls pass."""

    name: ClassVar[str] = "date_parsing"

    kind: str = TIMESTAMP


@dataclass(frozen=True)
class DateOrder(RowRule):
    """The timestamp in ``column`` must not precede the one in ``not_before``. Nulls pass."""

    name: ClassVar[str] = "date_order"

    not_before: str

    @property
    def violation(self) -> str:
        return holds(ends_before_start(quoted(self.not_before), quoted(self.column)))


@dataclass(frozen=True)
class NumericRange(RowRule):
    """The value must be within inclusive bounds, each of which is optional. Nulls fail."""

    name: ClassVar[str] = "numeric_range"

    lower: int | None = None
    upper: int | None = None

    @property
    def violation(self) -> str:
        column = quoted(self.column)
        bounds = {">=": self.lower, "<=": self.upper}
        predicates = [
            f"{column} {op} {bound}"
            for op, bound in bounds.items()
            if bound is not None
        ]
        return f"(NOT {all_of([f'{column} IS NOT NULL', *predicates])})"


@dataclass(frozen=True)
class AllowedValues(RowRule):
    """The string must match one of ``values`` exactly, including case and whitespace. Nulls pass."""

    name: ClassVar[str] = "allowed_values"

    values: tuple[str, ...]

    @property
    def violation(self) -> str:
        column = quoted(self.column)
        return f"({column} IS NOT NULL AND NOT {is_one_of(column, *self.values)})"


@dataclass(frozen=True)
class LineTotal(RowRule):
    """The total in ``column`` must equal quantity times unit price, within a tolerance. Nulls pass."""

    name: ClassVar[str] = "line_total"

    quantity: str
    unit_price: str
    tolerance: Decimal = TOLERANCE

    @property
    def difference(self) -> str:
        """The SQL expression for the stated total minus the computed total."""
        return f"{quoted(self.column)} - {quoted(self.quantity)} * {quoted(self.unit_price)}"

    @property
    def violation(self) -> str:
        return beyond(self.difference, self.tolerance)


@dataclass(frozen=True)
class Condition(RowRule):
    """A custom rule defined by the SQL predicate ``requirement``. Rows where it evaluates to null pass."""

    name: str
    requirement: str

    @property
    def violation(self) -> str:
        return holds(f"NOT ({self.requirement})")


@dataclass(frozen=True)
class RowCount(Rule):
    """Cleansing must preserve the row count."""

    name: ClassVar[str] = "row_count"
    column: ClassVar[str] = WHOLE_TABLE


@dataclass(frozen=True)
class PrimaryKey(Rule):
    """The key must be unique, and no key column may be null."""

    name: ClassVar[str] = "primary_key"
    column: ClassVar[str] = WHOLE_TABLE

    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Each value must exist in the parent table's column of the same name."""

    name: ClassVar[str] = "foreign_key"

    column: str
    parent: str
    allow_nulls: bool = False


@dataclass(frozen=True)
class WeightSum(Rule):
    """The weights in ``column`` must sum to 1 within each non-null ``group``. Null weights count as 0."""

    name: ClassVar[str] = "weight_sum"

    column: str
    group: str
    tolerance: Decimal = TOLERANCE


Kind = TypeVar("Kind", bound=Rule)


def filter_rules_by_type(rule_type: type[Kind], rules: Iterable[Rule]) -> list[Kind]:
    """Return the rules of the given type, preserving their order."""
    return [rule for rule in rules if isinstance(rule, rule_type)]


def index_rules_of_type(
    rule_type: type[Kind], rules: Iterable[Rule]
) -> dict[int, Kind]:
    """Return the rules of the given type, keyed by their index in ``rules``."""
    return {
        index: rule for index, rule in enumerate(rules) if isinstance(rule, rule_type)
    }


LINE_TOTAL = LineTotal(
    "invoice_items", "line_total", quantity="quantity", unit_price="unit_price"
)
GRADE_WEIGHTS = WeightSum("grades", "weight", group="enrollment_id", severity="warning")

RULES: tuple[Rule, ...] = (
    *(
        DateParsing(table.name, column)
        for table in TABLES.values()
        for column in table.date_columns
    ),
    *(RowCount(table.name) for table in TABLES.values()),
    *(PrimaryKey(table.name, table.key) for table in TABLES.values()),
    # University
    ForeignKey("courses", "professor_id", "professors"),
    NumericRange("courses", "credits", lower=1),
    DateOrder("semesters", "end_date", not_before="start_date"),
    ForeignKey("enrollments", "student_id", "students"),
    ForeignKey("enrollments", "course_id", "courses"),
    ForeignKey("enrollments", "semester_id", "semesters"),
    AllowedValues("enrollments", "status", ENROLLMENT_STATUSES),
    ForeignKey("grades", "enrollment_id", "enrollments"),
    NumericRange("grades", "score", lower=0, upper=100),
    NumericRange("grades", "weight", lower=0, upper=1),
    GRADE_WEIGHTS,
    # Billing
    NumericRange("products", "monthly_price", lower=0),
    ForeignKey("subscriptions", "customer_id", "customers"),
    ForeignKey("subscriptions", "product_id", "products"),
    AllowedValues("subscriptions", "status", SUBSCRIPTION_STATUSES),
    DateOrder("subscriptions", "end_date", not_before="start_date"),
    ForeignKey("invoices", "customer_id", "customers"),
    DateOrder("invoices", "due_at", not_before="issued_at"),
    AllowedValues("invoices", "status", INVOICE_STATUSES),
    AllowedValues("invoices", "currency", CURRENCIES),
    NumericRange("invoices", "total", lower=0),
    ForeignKey("invoice_items", "invoice_id", "invoices"),
    ForeignKey("invoice_items", "product_id", "products"),
    NumericRange("invoice_items", "quantity", lower=1),
    NumericRange("invoice_items", "unit_price", lower=0),
    NumericRange("invoice_items", "line_total", lower=0),
    LINE_TOTAL,
    ForeignKey("payments", "invoice_id", "invoices"),
    NumericRange("payments", "amount", lower=0),
    # CRM
    NumericRange("accounts", "annual_revenue", lower=0),
    NumericRange("accounts", "employees", lower=1),
    ForeignKey("contacts", "account_id", "accounts"),
    NumericRange("leads", "score", lower=0, upper=100),
    ForeignKey("opportunities", "account_id", "accounts"),
    AllowedValues("opportunities", "stage", OPPORTUNITY_STAGES),
    NumericRange("opportunities", "amount", lower=0),
    DateOrder("opportunities", "close_date", not_before="created_at"),
    ForeignKey("opportunity_contacts", "opportunity_id", "opportunities"),
    ForeignKey("opportunity_contacts", "contact_id", "contacts"),
    ForeignKey("activities", "contact_id", "contacts", allow_nulls=True),
    ForeignKey("activities", "opportunity_id", "opportunities", allow_nulls=True),
)


def build_type_rules(
    bronze: Tables, table_specs: Mapping[str, Table] = TABLES
) -> list[Rule]:
    """Build a parsing rule for each declared numeric or boolean column ingested as a string, as all CSV columns are."""
    return [
        TypeParsing(name, column, table_specs[name].columns[column])
        for name in bronze
        if name in table_specs
        for column, source_type in bronze[name].dtypes
        if source_type == STRING
        and table_specs[name].columns.get(column, STRING) not in (STRING, TIMESTAMP)
    ]
