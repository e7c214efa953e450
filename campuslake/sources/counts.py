"""Exact row and non-null counts, which Spark reads from Parquet footers without decoding the data."""

from collections.abc import Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, VariantType

from campuslake.functions.quoting import quoted
from campuslake.operators.skew import is_broadcastable
from campuslake.runtime import run_concurrently
from campuslake.sources import files

_COUNT_PUSHDOWN = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_MISSING_NULL_COUNT_ERROR = "Number of nulls not set"


class TableCounts(NamedTuple):
    """A table's row count and the non-null count of each column."""

    rows: int
    filled: Mapping[str, int]

    @property
    def null_cells(self) -> int:
        """The total number of nulls across all columns."""
        return sum(
            self.rows - non_null_count for non_null_count in self.filled.values()
        )


def read_footer_counts(
    tables: Mapping[str, DataFrame], folders: Mapping[str, str]
) -> dict[str, TableCounts]:
    """Read counts from Parquet footers. Each table must be the full contents of its folder in ``folders``.

    Tables that are better scanned are omitted: small tables, which do not justify a separate job, tables with nested
    columns, for which Parquet counts nulls per leaf field, and tables whose files have no null count statistics.
    """
    if not (
        eligible := [
            name
            for name in folders
            if _is_flat(tables[name]) and not is_broadcastable(tables[name])
        ]
    ):
        return {}
    spark = tables[eligible[0]].sparkSession
    count_session = _create_count_session(spark)

    def count_table(name: str) -> TableCounts | None:
        return _counts(
            files.read_parquet(count_session, folders[name], tables[name].schema)
        )

    return {
        name: counts
        for name, counts in run_concurrently(spark, count_table, eligible).items()
        if counts
    }


def _is_flat(df: DataFrame) -> bool:
    dtypes = (column.dataType for column in df.schema)
    return all(
        isinstance(dtype, AtomicType) and not isinstance(dtype, VariantType)
        for dtype in dtypes
    )


def _create_count_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for count pushdown, so that concurrent jobs keep their settings."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _COUNT_PUSHDOWN
    ).items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            # A builder can add static, application-wide settings to a running session. These cannot be copied.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    return session


def _counts(df: DataFrame) -> TableCounts | None:
    try:
        (result,) = df.selectExpr(
            "count(*)", *(f"count({quoted(name)})" for name in df.columns)
        ).collect()
    except Py4JJavaError as error:
        if _MISSING_NULL_COUNT_ERROR not in str(error):
            raise
        return None
    # A pushed-down count is null for an empty table.
    row_count, *non_null_counts = (count or 0 for count in result)
    return TableCounts(row_count, dict(zip(df.columns, non_null_counts)))
