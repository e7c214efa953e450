"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from campuslake.analytics import queries as analytics
from campuslake.marts import queries as marts
from campuslake.marts.registry import MARTS
from campuslake.operators import keys, skew
from campuslake.operators.joins import lookup, filter_by_batch_keys
from campuslake.plans.queries import quarantine_blocking_rows
from campuslake.profiling import queries as profiling
from campuslake.quality import queries as quality
from campuslake.runtime import session_settings
from campuslake.sources.extract import read_silver_tables
from tests.comparison import DATASETS, assert_matches_sql, connect
from tests.crosscheck import load_statement
from tests.helpers import get_executed_plan

# To simulate skew, a third of the rows in each dataset are given the same value in these columns.
SKEWED_COLUMNS = {
    "enrollments": ("student_id",),
    "subscriptions": ("customer_id",),
    "invoices": ("customer_id",),
    "invoice_items": ("invoice_id",),
    "crm_records": ("account_id", "email"),
}

# Simulate a large cluster where no table is small enough to broadcast. AQE is disabled so that it cannot
# mask a join that depends on it.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}
FULL_SCAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": 1000}


@pytest.fixture(scope="module")
def hot_extract(data_root, tmp_path_factory):
    extract_dir = tmp_path_factory.mktemp("hot")
    with connect(str(data_root / "sf0.01")) as connection:
        for name in DATASETS:
            connection.sql(f"CREATE OR REPLACE TABLE heated AS FROM {name}")
            for column in SKEWED_COLUMNS.get(name, ()):
                hot_key_sql = f"(SELECT min(nullif({column}::VARCHAR, '')) FROM {name})"
                connection.sql(
                    f"UPDATE heated SET {column} = {hot_key_sql} WHERE rowid % 3 = 0 AND {column} IS NOT NULL"
                )
            dataset_dir = Path(extract_dir, f"{name}.parquet")
            dataset_dir.mkdir()
            for part in range(4):
                connection.sql(
                    f"COPY (FROM heated WHERE rowid % 4 = {part}) TO '{dataset_dir}/{part}.parquet'"
                )
    return str(extract_dir)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of the intermediate results that a query writes to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def make_mart_builder(name):
    return lambda spark, data_dir: MARTS[name].build(
        read_silver_tables(spark, data_dir)
    )


SKEWED_JOINS = {
    "gold_academic_performance": (
        make_mart_builder("academic_performance"),
        {"student_id"},
    ),
    "gold_invoice_financial": (make_mart_builder("invoice_financial"), {"customer_id"}),
    "gold_product_sales": (
        make_mart_builder("product_sales"),
        {"customer_id", "invoice_id"},
    ),
    "gold_subscription_portfolio": (
        make_mart_builder("subscription_portfolio"),
        {"customer_id"},
    ),
    "gold_crm_opportunity": (make_mart_builder("crm_opportunity"), {"account_id"}),
    "gold_student_360": (make_mart_builder("student_360"), {"customer_id"}),
    "audit_student_360": (marts.audit_student_360, {"customer_id"}),
    "contact_email_collisions": (quality.contact_email_collisions, {"email"}),
    "contact_duplicate_groups": (quality.contact_duplicate_groups, {"component"}),
    "unattributed_student_invoices": (
        quality.unattributed_student_invoices,
        {"customer_id"},
    ),
    "sales_by_category": (analytics.sales_by_category, {"invoice_id"}),
    "kpi_top_products": (analytics.kpi_top_products, {"invoice_id"}),
    "student_filtered_measures": (
        analytics.student_filtered_measures,
        {"invoice_id", "customer_id", "student_id"},
    ),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_joins_are_salted_and_match_reference_sql(
    spark, hot_extract, written_plans, name
):
    query, skewed_keys = SKEWED_JOINS[name]
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        result = query(spark, hot_extract)
        plans = "".join([*written_plans, get_executed_plan(result)])
        assert set(re.findall(r"Join \[(\w+)#\w+, _salt#", plans)) >= skewed_keys
        assert_matches_sql(result, load_statement(name), hot_extract)


@pytest.mark.parametrize("query", [profiling.profile_dataset, quarantine_blocking_rows])
def test_large_table_optimizations_preserve_results(spark, extracts, query):
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert_matches_sql(
            query(spark, extracts["awkward"]),
            load_statement(query.__name__),
            extracts["awkward"],
        )


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_distributes_identical_rows_across_partitions(spark, hot_key, key_type):
    fact_df = spark.range(60_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id + 10) AS key"
    )
    dimension_df = spark.range(70_000).selectExpr(
        f"{key_type}(id) AS key", "id * 2 AS value"
    )
    with session_settings(
        spark, {**NO_BROADCAST_NO_AQE_CONF, "spark.sql.shuffle.partitions": 32}
    ):
        joined_df = lookup(fact_df, dimension_df, "key").where("value <=> key * 2")
        partition_sizes = Counter(
            joined_df.selectExpr("spark_partition_id()").collect()
        ).values()
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 3 * 60_000 / 32


@pytest.mark.parametrize(
    "query",
    [
        marts.audit_student_360,
        analytics.kpi_insights,
        analytics.kpi_top_products,
        analytics.dashboard_overview,
        analytics.measures_any_slice,
        analytics.student_filtered_measures,
    ],
)
def test_plans_avoid_python_execution_forced_broadcasts_and_cross_joins(
    spark, extracts, query
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(query(spark, extracts["realistic"]))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|Broadcast", plan)


def get_parquet_scans(df):
    """Return a sorted list of (dataset, columns) pairs, one per Parquet scan in the executed plan."""
    matches = re.findall(
        r"FileScan parquet \[(.*?)\].*?/(\w+)\.parquet\]", get_executed_plan(df)
    )
    return sorted(
        (dataset, re.sub(r"#\d+L?", "", columns)) for columns, dataset in matches
    )


def test_reports_scan_only_required_tables_and_columns(spark, extracts):
    with session_settings(spark, FULL_SCAN_METADATA_CONF):
        assert get_parquet_scans(
            analytics.kpi_billing_by_currency(spark, extracts["realistic"])
        ) == [
            ("invoice_items", "invoice_id,line_total"),
            ("invoices", "invoice_id,status,currency,total"),
            ("payments", "invoice_id,amount"),
        ]
        assert get_parquet_scans(
            analytics.status_counts(spark, extracts["realistic"])
        ) == [
            ("crm_records", "source_table,stage"),
            ("enrollments", "status"),
            ("invoices", "status"),
            ("subscriptions", "status"),
        ]
        assert "EqualTo(source_table,leads)" in get_executed_plan(
            analytics.kpi_leads(spark, extracts["realistic"])
        )


def test_rules_on_the_same_table_share_one_scan(spark, extracts):
    with session_settings(spark, FULL_SCAN_METADATA_CONF):
        scans = get_parquet_scans(
            quality.check_numeric_ranges(spark, extracts["realistic"])
        )
    assert [columns for dataset, columns in scans if dataset == "invoice_items"] == [
        "quantity,unit_price,line_total"
    ]


@pytest.mark.parametrize(
    ("query", "dataset", "most_scans"),
    [
        (analytics.kpi_top_products, "invoice_items", 1),
        (analytics.main_sales_currency, "products", 0),
        (analytics.kpi_insights, "grades", 1),
        (analytics.measures_any_slice, "grades", 1),
        (analytics.student_filtered_measures, "invoices", 1),
        (marts.audit_product_sales, "invoices", 1),
        (marts.audit_invoice_financial, "customers", 1),
    ],
)
def test_mart_is_computed_once_per_query_and_skew_detection_runs_no_joins(
    spark, extracts, written_plans, monkeypatch, query, dataset, most_scans
):
    skew_detection_plans = []
    original_hot_keys = skew.hot_keys

    def hot_keys_spy(df, key, key_type):
        skew_detection_plans.append(get_executed_plan(df.select(key)))
        return original_hot_keys(df, key, key_type)

    monkeypatch.setattr(skew, "hot_keys", hot_keys_spy)
    # Only the fixed-size tables fall under this broadcast threshold.
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": 15_000, **FULL_SCAN_METADATA_CONF},
    ):
        result = query(spark, extracts["realistic"])
        plans = "".join([*written_plans, get_executed_plan(result)])
    assert plans.count(f"/{dataset}.parquet]") <= most_scans
    assert not any("Join" in plan for plan in skew_detection_plans)


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_deleted_parent_triggers_recount_of_its_key_block_only(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "BROADCAST_BLOCK_LIMIT", broadcast_limit)
    child_df = spark.range(30_000).selectExpr("nullif(id % 10000 - 500, 0) AS id")
    reference = keys.Link(
        child_df, "id", spark.range(-500, 9_000).where("id != 4242"), "id"
    )
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        counts = keys.count_unmatched_rows({0: reference})
        assert tuple(counts.first()) == (0, 30_000, 3, 3 * 501)
        assert "4242" not in get_executed_plan(counts)
        assert ("hashpartitioning(block" in get_executed_plan(counts)) == (
            broadcast_limit == 0
        )


def test_outlier_batch_key_does_not_widen_pushed_down_range_filter(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "t"))
    batch_df = spark.range(99_000, 99_005).union(spark.range(7, 8))
    with session_settings(
        spark, {**NO_BROADCAST_NO_AQE_CONF, **FULL_SCAN_METADATA_CONF}
    ):
        filtered_df = filter_by_batch_keys(
            spark.read.parquet(str(tmp_path / "t")), batch_df, "id"
        )
        assert filtered_df.count() == 6
        assert (
            "LessThanOrEqual(id,7)),And(GreaterThanOrEqual(id,99000)"
            in get_executed_plan(filtered_df)
        )
