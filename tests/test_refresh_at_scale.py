"""Tests that large tables are correctly profiled from Parquet metadata and exported by file copy."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from campuslake.plans.gold import build_gold
from campuslake.plans.refresh import profile_layers
from campuslake.runtime import session_settings
from campuslake.sources import files
from campuslake.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.helpers import get_executed_plan, collect_single_row
from tests.school import make_silver_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def read_file_contents(df):
    paths = (Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    return {(path.name, path.read_bytes()) for path in paths}


def test_layers_are_profiled_without_scanning_data(spark, lake):
    df = spark.range(9, numPartitions=3).selectExpr(
        "nullif(id, 4) AS id",
        "if(id < 2, NULL, repeat('x', 9000)) AS `long text`",
        "string(NULL) AS `no.value`",
    )
    lake.bronze.write("crm/notes", df)
    lake.silver.write("crm/notes", df.limit(0))
    for layer in (lake.bronze, lake.silver):
        layer.record_contents({"notes": "crm"})
    lake.warehouse.publish(
        lake.warehouse.stage("crm_lead", df.selectExpr("id", "double('NaN') AS score"))
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        profile_df = profile_layers(lake)
        assert_same_rows(
            profile_df.collect(),
            [
                ("bronze", "notes", 9, 3, 12),
                ("silver", "notes", 0, 3, 0),
                ("gold", "crm_lead", 9, 2, 1),
            ],
        )
    assert "FileScan" not in get_executed_plan(profile_df)
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_profiling_falls_back_to_scan_without_null_count_statistics(spark, lake):
    (table_dir := Path(lake.bronze.root, "crm", "notes")).mkdir(parents=True)
    lake.bronze.record_contents({"notes": "crm"})
    pq.write_table(
        pa.table({"note": ["a", None, None]}),
        table_dir / "notes.parquet",
        write_statistics=False,
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert collect_single_row(profile_layers(lake)) == ("bronze", "notes", 3, 1, 2)


def test_null_array_element_is_not_counted_as_null_cell(spark, lake):
    lake.warehouse.publish(
        lake.warehouse.stage(
            "crm_lead", spark.range(9).selectExpr("array(nullif(id, 4)) AS ids")
        )
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert collect_single_row(profile_layers(lake)) == ("gold", "crm_lead", 9, 1, 0)


def test_export_copies_published_files_and_replaces_previous_export(
    spark, lake, tmp_path
):
    lake = Lake.at(spark, str(tmp_path / "my lake"), lake.warehouse.namespace)
    with session_settings(spark, NO_BROADCAST_CONF):
        for lead_count in (3, 2, 1):
            (record,) = build_gold(
                make_silver_tables(spark, leads=[{}] * lead_count), lake, ["crm_lead"]
            )
            published_df, exported_df = lake.warehouse["crm_lead"], lake.exports.read(
                "crm_lead"
            )
            assert record.exported_rows == lead_count
            assert_same_rows(exported_df.collect(), published_df.collect())
            assert read_file_contents(published_df) <= read_file_contents(exported_df)


def test_copy_falls_back_to_rewrite_on_filesystem_only_spark_can_access(
    spark, tmp_path
):
    source_df = files.write_parquet(spark.range(5), str(tmp_path / "numbers"))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./lake", tmp_path.as_uri()
    )
    assert_same_rows(
        files.copy_parquet(source_df, "viewfs://exports/lake/copy").collect(),
        source_df.collect(),
    )
