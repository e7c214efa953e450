"""Table-level profiles, with one row per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StringType

from campuslake.operators.frames import label_counts, project, summarise, union_all
from campuslake.operators.keys import (
    COPY_COUNT_COLUMN,
    Key,
    count_duplicate_keys,
    deduplicate_with_counts,
)
from campuslake.operators.skew import is_broadcastable
from campuslake.operators.tally import (
    COUNT_ALL_ROWS,
    CounterSpec,
    null_cells,
    compute_counters,
)
from campuslake.sources.raw import file_manifest, raw_tables
from campuslake.sources.tables import TableSet

BYTES_PER_MB = 1_048_576

_SHAPE_COLUMNS = ("domain", "table_name", "row_count", "column_count")


def get_table_shapes(tables: TableSet) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of each table."""
    specs = (
        CounterSpec(
            df,
            (tables.domains[name], name, len(df.columns)),
            {"row_count": COUNT_ALL_ROWS},
        )
        for name, df in tables.items()
    )
    counts = compute_counters(
        specs, "domain string, table_name string, column_count bigint"
    )
    return counts.selectExpr(*_SHAPE_COLUMNS)


def profile_tables(tables: TableSet) -> DataFrame:
    """Profile each table's shape, nulls, duplicate rows and column types, and flag those with nulls or duplicates.

    A unique first column rules out duplicate rows. That check is cheap and avoids the shuffle for most large tables.
    """
    large_table_keys = {
        name: Key(df, df.columns[:1])
        for name, df in tables.items()
        if not is_broadcastable(df)
    }
    duplicate_free_tables = (
        large_table_keys.keys() - count_duplicate_keys(large_table_keys).keys()
    )
    deduplicated_dfs = (
        project(
            deduplicate_with_counts(df, name not in duplicate_free_tables),
            COPY_COUNT_COLUMN,
            position=str(position),
            nulls=null_cells(df),
        )
        for position, (name, df) in enumerate(tables.items())
    )
    counts = summarise(
        union_all(deduplicated_dfs),
        "position",
        row_count=f"sum({COPY_COUNT_COLUMN})",
        null_cells=f"sum(nulls * {COPY_COUNT_COLUMN})",
        duplicate_rows=f"sum({COPY_COUNT_COLUMN} - 1)",
    )
    labels = [
        (
            tables.domains[name],
            name,
            len(df.columns),
            _count_columns_of_type(df, NumericType),
            _count_columns_of_type(df, StringType),
        )
        for name, df in tables.items()
    ]
    schema = "domain string, table_name string, column_count bigint, numeric_columns bigint, text_columns bigint"
    return project(
        label_counts(counts, labels, schema),
        *_SHAPE_COLUMNS,
        "null_cells",
        "duplicate_rows",
        "numeric_columns",
        "text_columns",
        has_findings="null_cells > 0 OR duplicate_rows > 0",
    )


def _count_columns_of_type(df: DataFrame, data_type: type[DataType]) -> int:
    return sum(isinstance(field.dataType, data_type) for field in df.schema)


def build_raw_inventory(spark: SparkSession, raw_root: str) -> DataFrame:
    """List each raw CSV table with its shape and size on disk, alongside totals for the whole batch."""
    sizes = summarise(
        file_manifest(spark, raw_root),
        "table_name",
        file_count="count(*)",
        size_mb=f"sum(size_bytes) / {BYTES_PER_MB}",
    )
    inventory_df = summarise(
        get_table_shapes(raw_tables(spark, raw_root)).join(sizes, "table_name"),
        tables="collect_list(struct(domain, table_name, row_count, column_count, file_count, size_mb))",
        total_domains="CAST(size(collect_set(domain)) AS bigint)",
        total_tables="count(*)",
        total_rows="sum(row_count)",
    )
    return inventory_df.selectExpr(
        "inline(sort_array(tables))", "total_domains", "total_tables", "total_rows"
    )
