"""Tests that, in strict mode, a mart becomes visible to readers only after it passes validation."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from campuslake.errors import DataError, MissingTableError, PublishError
from campuslake.marts.registry import MARTS, build_lookup_key_report, build_mart_views
from campuslake.plans.gold import build_gold, build_mart_inventory, publish_mart
from campuslake.plans.queries import gold_crm_lead
from campuslake.plans.reports import save_kpis
from campuslake.sources.lake import Lake, attach
from tests.helpers import collect_single_row, values
from tests.school import make_silver_tables

LEAD_MART = MARTS["crm_lead"]


def test_failed_validation_leaves_table_and_export_unchanged(spark, lake):
    def get_published_row_counts():
        published_df = spark.sql(f"SELECT * FROM {lake.warehouse.namespace}.crm_lead")
        return published_df.count(), lake.exports.read("crm_lead").count()

    for valid_count in (1, 2, 3):
        publish_mart(
            LEAD_MART, make_silver_tables(spark, leads=[{}] * valid_count), lake
        )
        with pytest.raises(PublishError, match="crm_lead.*invalid_scores is 9"):
            publish_mart(
                LEAD_MART, make_silver_tables(spark, leads=[{"score": "250"}] * 9), lake
            )
        assert get_published_row_counts() == (valid_count, valid_count)

    record = json.loads(
        Path(lake.reports.root, "publications", "crm_lead.json").read_text()
    )
    assert (record["problems"], record["published_rows"]) == (
        ["invalid_scores is 9, not 0"],
        None,
    )


def test_non_strict_mode_records_problems_and_still_publishes(spark, lake):
    record = publish_mart(
        LEAD_MART,
        make_silver_tables(spark, leads=[{}, {"lead_id": 1}]),
        lake,
        strict=False,
    )
    assert (record.published_rows, record.distinct_keys, record.exported_rows) == (
        2,
        1,
        2,
    )
    assert not record.load_verified and len(record.problems) == 2


def test_duplicate_lookup_key_fails_before_mart_is_built(spark, lake):
    silver = make_silver_tables(
        spark, accounts=[{}, {"account_id": 7}, {"account_id": 7}]
    )
    with pytest.raises(PublishError, match="accounts.account_id"):
        build_gold(silver, lake, ["crm_opportunity", "crm_lead"])
    assert list(lake.warehouse) == []


def test_errors_name_missing_tables_and_unknown_marts(lake):
    with pytest.raises(MissingTableError, match="leads was not found in .*silver"):
        build_gold(lake.silver.tables(), lake, ["crm_lead"])
    with pytest.raises(ValueError, match="crm_leeds"):
        build_gold({}, lake, ["crm_leeds"])


def test_table_can_be_republished_with_different_schema(spark, lake):
    for columns in (["id"], ["id", "id + 1 AS next"]):
        lake.warehouse.publish(
            lake.warehouse.stage("numbers", spark.range(2).selectExpr(*columns))
        )
    assert sorted(map(tuple, lake.warehouse["numbers"].collect())) == [(0, 1), (1, 2)]
    assert list(lake.warehouse) == ["numbers"]


def test_kpis_are_not_saved_from_missing_or_stale_marts(spark, lake):
    silver = make_silver_tables(spark)
    with pytest.raises(MissingTableError, match="academic_performance"):
        save_kpis(lake.warehouse, silver, lake.reports)
    with pytest.raises(DataError, match="crm_lead has 1 rows, not 2"):
        save_kpis(
            build_mart_views(silver),
            make_silver_tables(spark, leads=[{}, {}]),
            lake.reports,
        )
    assert not Path(lake.reports.root).exists()


def test_new_session_attaches_last_published_version_without_overwriting_it(
    spark, lake
):
    def make_namespace(version):
        return f"{lake.warehouse.namespace}_{version}"

    for version in (1, 2, 3):
        publish_mart(LEAD_MART, make_silver_tables(spark, leads=[{}] * version), lake)
        reopened_lake = Lake.at(spark, lake.root, make_namespace(version))
        with pytest.raises(PublishError):
            publish_mart(
                LEAD_MART,
                make_silver_tables(spark, leads=[{"score": "250"}] * 9),
                reopened_lake,
            )
        for _ in range(2):
            attach(spark, lake.root, make_namespace(version))
            assert (
                spark.sql(
                    f"SELECT count(*) FROM {make_namespace(version)}.crm_lead"
                ).first()[0]
                == version
            )
    with pytest.raises(FileNotFoundError):
        attach(spark, f"{lake.root}/elsewhere")


def test_failed_export_leaves_previous_version_readable(spark, lake):
    lake.exports.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        lake.exports.write(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id) AS id"),
        )
    assert lake.exports.read("numbers").count() == 3


def test_skipped_database_load_is_recorded(spark, lake):
    database = Mock()
    for leads, expected_status in (([{}], "loaded"), ([{}, {"lead_id": 1}], "skipped")):
        publish_mart(
            LEAD_MART,
            make_silver_tables(spark, leads=leads),
            lake,
            strict=False,
            database=database,
        )
        record = json.loads(
            Path(lake.reports.root, "publications", "crm_lead.json").read_text()
        )
        assert (record["database_load"], database.load.call_count) == (
            expected_status,
            1,
        )


def test_duplicate_left_key_in_one_to_one_join_is_reported(spark):
    report = build_lookup_key_report(
        make_silver_tables(spark, enrollments=[{}, {"enrollment_id": 1}])
    )
    assert collect_single_row(report.filter("NOT is_valid"))[:3] == (
        "enrollments",
        "enrollment_id",
        "one_to_one",
    )


def test_job_without_lake_does_not_overwrite_persistent_lake_marts(
    spark, extracts, tmp_path
):
    publish_mart(LEAD_MART, make_silver_tables(spark), Lake.at(spark, str(tmp_path)))
    assert (
        gold_crm_lead(spark, extracts["empty"]).count() == 0
        and spark.table("gold.crm_lead").count() == 1
    )
    for name in list(Lake.at(spark).warehouse):
        spark.sql(f"DROP TABLE gold.{name}")
    for extract in ("awkward", "empty"):
        assert (
            gold_crm_lead(spark, extracts[extract]).count()
            == spark.table("gold.crm_lead").count()
        )
