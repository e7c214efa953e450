"""Tests that sales queries scale their partition count with invoice line volume without changing results."""

import re

import pytest

from campuslake.analytics import breakdowns, kpis, measures
from campuslake.marts.billing import build_sales_facts
from campuslake.operators import joins
from campuslake.operators.frames import derive, summarise
from campuslake.runtime import session_settings
from tests.comparison import assert_same_rows
from tests.helpers import get_executed_plan, collect_single_row, values
from tests.school import make_silver_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(
    params=["id % 600 + 1", "if(id < 600, id + 1, 7)"], ids=["even", "hot invoice"]
)
def sales(request, spark, monkeypatch):
    """Yield sales facts for 2,400 lines across 600 invoices, with a target of 100 lines per task."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100, raising=False)
    silver = dict(
        make_silver_tables(spark, products=[{}], invoices=[{}], invoice_items=[{}])
    )
    silver["invoices"] = derive(
        spark.range(600).crossJoin(silver["invoices"].hint("broadcast")),
        invoice_id="id + 1",
    )
    line_items_df = spark.range(2_400).crossJoin(
        silver["invoice_items"].hint("broadcast")
    )
    silver["invoice_items"] = derive(
        line_items_df, invoice_id=request.param, quantity="2L"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        yield build_sales_facts(silver)


def get_join_partition_counts(report):
    return set(
        re.findall(
            r"hashpartitioning\(invoice_id#\w+, (?:_salt#\w+, )?(\d+)\)",
            get_executed_plan(report),
        )
    )


def get_invoice_level_aggregations(report):
    """Return the aggregations in the executed plan whose grouping keys include ``invoice_id``."""
    return re.findall(
        r"Aggregate\(keys?=\[(?:[^\]]*, )?invoice_id#\w+[,\]]",
        get_executed_plan(report),
    )


def test_sales_measures_partition_count_scales_with_line_count(sales):
    report = measures.aggregate_measures(
        sales, "product_sales", "currency", "product_id", "sku"
    )
    assert values(
        collect_single_row(report), "invoice_lines units_sold product_invoice_count"
    ) == (2_400, 4_800, 600)
    assert get_join_partition_counts(report) == {"24"}


def test_top_products_partition_count_scales_with_line_count(sales):
    report = kpis.top_products(sales)
    assert values(collect_single_row(report), "ranking units_sold invoice_count") == (
        1,
        4_800,
        600,
    )
    assert get_join_partition_counts(report) == {"24"}


def test_sales_by_category_partition_count_scales_with_line_count(sales):
    report = breakdowns.sales_by_category(sales)
    assert values(
        collect_single_row(report), "line_count units_sold invoice_count"
    ) == (2_400, 4_800, 600)
    assert get_join_partition_counts(report) == {"24"}


def test_top_products_avoids_invoice_level_aggregation(sales):
    report = kpis.top_products(sales)
    assert collect_single_row(report).invoice_count == 600
    assert not get_invoice_level_aggregations(report)


def test_sales_measures_avoid_invoice_level_aggregation(sales):
    report = measures.aggregate_measures(sales, "product_sales", "currency")
    assert collect_single_row(report).product_invoice_count == 600
    assert not get_invoice_level_aggregations(report)


@pytest.mark.parametrize("hot_key", ["id % 700", "7", "NULL"])
def test_bounded_summarise_is_exact_for_skewed_null_unmatched_and_duplicate_keys(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    key_expr = f"nullif(if(id % 3 = 0, {hot_key}, id % 700), 11)"
    fact_df = spark.range(2_400, numPartitions=6).selectExpr(
        f"{key_expr} AS key", "nullif(id % 8, 0) AS kind"
    )
    dimension_df = spark.range(650).selectExpr("id % 600 AS key", "id % 7 AS region")
    aggregations = {"held": "count(*)", "keys": "count(DISTINCT key)"}
    expected = summarise(
        fact_df.join(dimension_df, "key", "left"), "kind", "region", **aggregations
    ).collect()
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.bounded_lookup(fact_df, dimension_df, "key")
        assert_same_rows(
            joins.bounded_summarise(
                joined_df, "key", "kind", "region", **aggregations
            ).collect(),
            expected,
        )


def test_sales_by_category_avoids_invoice_level_aggregation(sales):
    report = breakdowns.sales_by_category(sales)
    assert collect_single_row(report).invoice_count == 600
    assert not get_invoice_level_aggregations(report)
