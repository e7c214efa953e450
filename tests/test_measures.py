"""Tests that filters propagate in one direction between marts and amounts are never summed across currencies."""

import json

import pytest
from pyspark.sql.functions import col

from campuslake.analytics import queries
from campuslake.analytics.listing import MeasureQuery, build_measure_listing
from campuslake.analytics.measures import MEASURES, aggregate_measures
from campuslake.analytics.slicing import evaluate
from campuslake.errors import MixedCurrencyError
from campuslake.marts.registry import build_mart_views
from campuslake.runtime import checkpointed
from tests.comparison import assert_same_rows, connect
from tests.helpers import collect_by_key, collect_single_row
from tests.school import make_silver_tables

COUNTRY = "student_360.student_country"
CURRENCY = "invoice_financial.currency"
COUNT_MEASURES = [
    "total_students",
    "total_enrollments",
    "total_invoices",
    "invoice_lines",
    "total_leads",
]


@pytest.fixture(scope="module")
def marts(spark):
    """Build marts with a CL student billed in USD and EUR, a PE student billed in USD, and a non-student customer."""
    silver = make_silver_tables(
        spark,
        students=[{}, {"student_id": "S2", "country": "PE"}],
        customers=[{}, {"external_ref": "S2"}, {"external_ref": None}],
        enrollments=[{}, {"status": "dropped"}],
        invoices=[
            {},
            {"currency": "EUR"},
            {"customer_id": 2, "total": "30"},
            {"customer_id": 3, "total": "7"},
        ],
        invoice_items=[{"invoice_id": invoice_id} for invoice_id in (1, 1, 2, 3, 4, 9)],
    )
    return {name: checkpointed(df) for name, df in build_mart_views(silver).items()}


@pytest.mark.parametrize(
    ("filters", "volumes"),
    [
        ({}, (2, 2, 4, 6, 1)),
        ({COUNTRY: ["PE"]}, (1, 0, 1, 1, 1)),
        ({CURRENCY: ["EUR"]}, (2, 2, 1, 1, 1)),
        ({COUNTRY: "CL", CURRENCY: "USD"}, (1, 2, 1, 2, 1)),
        ({"product_sales.currency": [None]}, (2, 2, 4, 1, 1)),
        ({"academic_performance.enrollment_status": ["failed"]}, (2, 0, 4, 6, 1)),
    ],
)
def test_filters_propagate_to_child_marts_but_not_to_parents_or_crm(
    marts, filters, volumes
):
    assert (
        tuple(collect_single_row(evaluate(marts, COUNT_MEASURES, filters=filters)))
        == volumes
    )


def test_measure_condition_intersects_with_query_filter(marts):
    dropped_filter = {
        "academic_performance.enrollment_status": col("enrollment_status") == "dropped"
    }
    measures = ["completed_enrollments", "dropout_rate", "average_normalized_grade"]
    assert tuple(
        collect_single_row(evaluate(marts, measures, filters=dropped_filter))
    ) == (0, 1, None)


def test_groupings_propagate_without_double_counting_or_dropping_amounts(marts):
    result_df = evaluate(
        marts,
        ["invoiced_amount", "sales_amount", "average_line_value"],
        by=[COUNTRY, CURRENCY],
    )
    assert result_df.columns[:2] == ["student_country", "currency"]
    assert_same_rows(
        result_df.selectExpr(
            "student_country", "currency", "int(invoiced_amount)", "int(sales_amount)"
        ).collect(),
        [
            ("CL", "USD", 100, 200),
            ("CL", "EUR", 100, 100),
            ("PE", "USD", 30, 100),
            (None, "USD", 7, 100),
            (None, None, 0, 100),
        ],
    )


@pytest.mark.parametrize(
    ("measure", "by", "filters"),
    [
        ("paid_amount", [], {}),
        ("collection_rate", [COUNTRY], {}),
        ("sales_amount", [], {CURRENCY: ["USD", "EUR"]}),
        ("invoiced_amount", [], {"product_sales.currency": ["USD"]}),
    ],
)
def test_rejects_mixed_currency_aggregation(measure, by, filters):
    with pytest.raises(MixedCurrencyError, match=measure):
        evaluate({}, [measure], by, filters)


def test_aggregating_mart_with_monetary_measures_requires_currency(marts):
    with pytest.raises(MixedCurrencyError):
        aggregate_measures(marts["product_sales"], "product_sales", "sku")


@pytest.mark.parametrize(
    ("measures", "by", "complaint"),
    [
        (["profit"], [], "Unknown"),
        (["total_leads"], ["source"], "mart.column"),
        (["total_leads"], [COUNTRY], "split"),
    ],
)
def test_invalid_requests_raise_descriptive_errors(measures, by, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate({}, measures, by)


def test_listing_includes_ungrouped_slice_with_exact_amount(marts):
    listing_df = build_measure_listing(
        marts,
        [MeasureQuery("dollars", ["invoiced_amount"], filters={CURRENCY: ["USD"]})],
    )
    assert tuple(collect_single_row(listing_df)) == (
        "dollars",
        "{}",
        "USD",
        "invoiced_amount",
        137,
        137,
    )


def test_dashboard_listing_includes_all_measures_and_matches_kpis(spark, extracts):
    listing = collect_by_key(
        queries.measures_any_slice(spark, extracts["awkward"]),
        "slice_name",
        "group_values",
        "measure",
    )
    assert {measure for _, _, measure in listing} == set(MEASURES)
    for row in queries.kpi_billing_by_currency(spark, extracts["awkward"]).collect():
        group_key = json.dumps(
            {"currency": row.currency}, ensure_ascii=False, separators=(",", ":")
        )
        assert (
            listing["billing_by_currency", group_key, "paid_amount"].exact_amount
            == row.paid_amount
        )
        assert (
            listing["billing_by_currency", group_key, "collection_rate"].measure_value
            == row.collection_rate
        )
