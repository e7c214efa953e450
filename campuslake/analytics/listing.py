"""Combine measure query results into one long-format table for import into dashboard tools."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from campuslake.analytics.measures import (
    ENGAGEMENT_MEASURES,
    MEASURES,
    get_measure_names,
)
from campuslake.analytics.slicing import (
    Filters,
    evaluate,
    get_filtered_currency,
    validate,
)
from campuslake.functions.quoting import literal
from campuslake.marts.registry import PARENTS
from campuslake.operators.frames import project, union_all
from campuslake.sources.tables import Tables


@dataclass(frozen=True)
class MeasureQuery:
    """A named set of measures, grouping fields and filters to pass to ``slicing.evaluate``."""

    name: str
    measures: Sequence[str]
    by: Sequence[str] = ()
    filters: Filters = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate(self.measures, self.by, self.filters)


DASHBOARD_QUERIES = (
    MeasureQuery(
        "academic_by_department",
        get_measure_names("academic_performance"),
        by=["academic_performance.department"],
    ),
    MeasureQuery(
        "billing_by_currency",
        get_measure_names("invoice_financial"),
        by=["invoice_financial.currency"],
    ),
    MeasureQuery(
        "sales_by_currency_and_category",
        get_measure_names("product_sales"),
        by=["product_sales.currency", "product_sales.product_category"],
    ),
    MeasureQuery(
        "subscriptions_by_student_country",
        get_measure_names("subscription_portfolio"),
        by=["student_360.student_country"],
    ),
    MeasureQuery(
        "dollar_billing_by_student_segment",
        ["total_invoices", "invoiced_amount", "overdue_invoice_rate", "total_students"],
        by=["student_360.customer_segment"],
        filters={"invoice_financial.currency": ["USD"]},
    ),
    MeasureQuery(
        "opportunities_by_industry",
        get_measure_names("crm_opportunity"),
        by=["crm_opportunity.industry"],
    ),
    MeasureQuery(
        "leads_by_source", get_measure_names("crm_lead"), by=["crm_lead.lead_source"]
    ),
    MeasureQuery(
        "students_by_segment",
        get_measure_names("student_360"),
        by=["student_360.customer_segment"],
    ),
    MeasureQuery("engagement", ENGAGEMENT_MEASURES),
)


def build_measure_listing(
    marts: Tables, queries: Sequence[MeasureQuery] = DASHBOARD_QUERIES
) -> DataFrame:
    """Evaluate the queries and return one row per query, group and measure.

    ``group_values`` is a JSON object of the grouping fields. ``currency`` is set if the query groups by currency
    or filters to a single one. ``measure_value`` is a double; monetary totals are also given in ``exact_amount``.
    """
    return union_all(_build_query_listing(marts, query) for query in queries)


def get_mart_dependencies(queries: Sequence[MeasureQuery]) -> dict[str, list[str]]:
    """Map each mart that the queries read to the formulas, fields and join keys they use from it."""
    dependencies = defaultdict(list)
    for query in queries:
        for name in query.measures:
            dependencies[MEASURES[name].mart].append(MEASURES[name].formula)
        for qualified_column in (*query.by, *query.filters):
            mart, _, column = qualified_column.partition(".")
            dependencies[mart] += column, str(query.filters.get(qualified_column))
    # PARENTS lists children last, so iterating in reverse also picks up intermediate marts needed only for joins.
    for mart, (parent, join_key) in reversed(PARENTS.items()):
        if mart in dependencies and (
            parent in dependencies or PARENTS.get(parent, (None,))[0] in dependencies
        ):
            dependencies[mart].append(join_key)
            dependencies[parent].append(join_key)
    return dependencies


def _build_query_listing(marts: Tables, query: MeasureQuery) -> DataFrame:
    wide_df = evaluate(marts, query.measures, query.by, query.filters)
    group_columns = wide_df.columns[: len(query.by)]
    measure_structs = ", ".join(
        f"struct({literal(name)} AS measure, double({name}) AS measure_value, "
        f"CAST({name if dtype.startswith('decimal') else 'NULL'} AS decimal(38,2)) AS exact_amount)"
        for name, dtype in wide_df.dtypes[len(group_columns) :]
    )
    group_values_expr = (
        f"to_json(struct({', '.join(group_columns)}), map('ignoreNullFields', 'false'))"
    )
    currency_expr = (
        "currency"
        if "currency" in group_columns
        else literal(get_filtered_currency(query.filters))
    )
    return project(
        wide_df,
        f"{literal(query.name)} AS slice_name",
        f"{group_values_expr} AS group_values",
        f"string({currency_expr}) AS currency",
        f"inline(array({measure_structs}))",
    )
