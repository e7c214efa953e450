"""Rankings with explicit tie-breakers, so results are deterministic regardless of partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, isnotnull, row_number

from campuslake.functions.quoting import quoted
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.skew import is_broadcastable
from campuslake.runtime import checkpointed


def rank_summary(
    summary_df: DataFrame, *order_by: Column | str, within: tuple[str, ...] = ()
) -> DataFrame:
    """Add a 1-based row number to an aggregated DataFrame as the ``ranking`` column.

    Intended for one row per category, such as per department or status, never for a full table.
    """
    window = Window.partitionBy(*within).orderBy(*order_by)
    return summary_df.withColumn("ranking", row_number().over(window).cast("bigint"))


def rank_distributed(df: DataFrame, *order_by: Column | str, within: str) -> DataFrame:
    """Rank rows like ``rank_summary``, for groups of any size. The ``within`` column must not be null.

    Rows are sorted globally, and each range partition continues the numbering from the preceding partitions. The
    sorted rows are checkpointed because recomputing them could produce different partition boundaries.
    """
    if is_broadcastable(df):
        return rank_summary(df, *order_by, within=(within,))
    sorted_df = df.orderBy(within, *order_by)
    indexed_df = checkpointed(
        derive(
            sorted_df,
            _range="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    partition_stats_df = summarise(
        indexed_df, within, "_range", _first="min(_place)", _rows="count(*)"
    )
    preceding_count_expr = (
        f"sum(_rows) OVER (PARTITION BY {quoted(within)} ORDER BY _range) - _rows"
    )
    offsets_df = project(
        partition_stats_df,
        quoted(within),
        "_range",
        _offset=f"{preceding_count_expr} - _first + 1",
    )
    return project(
        indexed_df.join(offsets_df, [within, "_range"]),
        *map(quoted, df.columns),
        ranking="_place + _offset",
    )


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with ``ranking`` as the first column. Each task keeps only ``k`` rows."""
    return rank_summary(df.orderBy(*order_by).limit(k), *order_by).select(
        "ranking", *df.columns
    )


def get_most_frequent(df: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Return the most frequent non-null value and its ``row_count`` (sum of ``weight``). Ties go to the lowest value."""
    counts_df = summarise(
        df.filter(isnotnull(column)), column, row_count=f"sum({weight})"
    )
    return counts_df.orderBy(desc("row_count"), column).limit(1)
