"""Projection, aggregation and union helpers built on SQL expression strings."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from campuslake.functions.numbers import total
from campuslake.functions.quoting import LiteralValue, literal, quoted


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns in one projection."""
    if columns.keys().isdisjoint(df.columns):
        return project(df, "*", **columns)
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the positional expressions, followed by the keyword expressions aliased to their names."""
    aliased_exprs = (
        f"{expression} AS {quoted(name)}" for name, expression in columns.items()
    )
    return df.selectExpr(*kept, *aliased_exprs)


def summarise(df: DataFrame, /, *by: str, **aggregates: str) -> DataFrame:
    """Aggregate to one row per ``by`` group, or to exactly one row if no grouping columns are given."""
    return df.groupBy(*by).agg(*to_aliased_columns(**aggregates))


def prune_columns(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Select the first column and those referenced in ``expressions``, to avoid materialising unused columns."""
    required_names = {df.columns[0], *re.findall(r"\w+", " ".join(expressions))}
    return df.select(*(name for name in df.columns if name in required_names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if not (dfs := list(dfs)):
        raise ValueError(
            "There is nothing to stack: name at least one table, rule or column"
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries without a join. Each must have one row per ``by`` group, or a single row if ``by`` is empty."""
    union_df = union_all(dfs)
    aggregates = {
        name: f"any_value({quoted(name)}, true)"
        for name in union_df.columns
        if name not in by
    }
    return summarise(union_df, *by, **aggregates)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small configuration DataFrame, such as one row per rule, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    arrow_table = pa.table(
        [pa.array(values) for values in columns], names=struct_type.names
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def label_counts(
    counts_df: DataFrame, labels: Sequence[Sequence], schema: str
) -> DataFrame:
    """Return one row per label, with the metrics from ``counts_df`` whose ``position`` matches the label's index.

    This lets jobs that cover many tables or rules shuffle a small integer and attach labels at the end. Bigint metrics
    are summed per position. For a label whose table was empty, bigint metrics are 0 and all others are null.
    """
    rows = [(position, *label) for position, label in enumerate(labels)]
    union_df = union_all(
        [
            create_literal_table(
                counts_df.sparkSession, rows, f"position int, {schema}"
            ),
            counts_df,
        ]
    )
    aggregates = {
        name: f"any_value({quoted(name)}, true)" for name in union_df.columns[1:]
    }
    aggregates.update(
        {
            name: total(quoted(name))
            for name, dtype in counts_df.dtypes
            if dtype == "bigint"
        }
    )
    return summarise(union_df, "position", **aggregates).drop("position")


def label_lookup_exprs(
    labels: Sequence[Sequence[LiteralValue]], *names: str
) -> dict[str, str]:
    """Build expressions that look up each row's labels by its ``position`` column, for DataFrames of any size."""
    return {
        name: f"array({', '.join(map(literal, values))})[position]"
        for name, values in zip(names, zip(*labels))
    }
