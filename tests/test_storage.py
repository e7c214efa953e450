"""Tests for Parquet compression and row group sizing in lake tables."""

from pathlib import Path

import pyarrow.parquet as pq


def read_row_group_metadata(table_path):
    footers = [
        pq.read_metadata(file)
        for file in Path(table_path.removeprefix("file:")).rglob("*.parquet")
    ]
    return [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]


def test_silver_and_exports_compress_to_under_half_of_snappy_size(
    spark, lake, tmp_path
):
    def get_compressed_size(path):
        return sum(
            row_group.column(0).total_compressed_size
            for row_group in read_row_group_metadata(path)
        )

    ids_df = spark.range(50_000, numPartitions=1)
    ids_df.write.parquet(str(tmp_path / "snappy"), compression="snappy")
    for layer in (lake.silver, lake.exports):
        assert layer.write("ids", ids_df).count() == 50_000
        assert (
            0
            < get_compressed_size(layer.root)
            < get_compressed_size(str(tmp_path / "snappy")) / 2
        )


def test_single_partition_write_splits_row_groups_for_parallel_reads(spark, lake):
    lake.bronze.write("billing/ids", spark.range(600_000, numPartitions=1))
    assert [
        row_group.num_rows for row_group in read_row_group_metadata(lake.bronze.root)
    ] == [250_000, 250_000, 100_000]
