"""Ingest raw CSV files into Bronze as Parquet, preserving rows, columns and values exactly."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation

from campuslake.errors import DataError, MissingTableError
from campuslake.functions.numbers import row_sum
from campuslake.functions.quoting import quoted
from campuslake.model import TABLES, STRING
from campuslake.operators.frames import to_aliased_columns, project
from campuslake.operators.tally import Counter, CounterSpec, compute_counters
from campuslake.sources.lake import Lake
from campuslake.sources.raw import raw_tables
from campuslake.sources.tables import TableSet, null_counter, row_counter

REPORT_NAME = "bronze_ingest"


def build_bronze(
    raw_root: str,
    lake: Lake,
    *,
    strict: bool = True,
    required: Collection[str] = (),
    single_line: Collection[str] = (),
) -> DataFrame:
    """Ingest all tables under ``raw_root`` and return the saved reconciliation of row and column counts.

    Columns stay strings to avoid data loss from incorrect type inference. Rows are counted during the write,
    so the CSV files are parsed only once. Nothing is written if a ``required`` table is missing.
    """
    raw = raw_tables(lake.spark, raw_root, single_line)
    if missing_tables := [name for name in required if name not in raw]:
        raise MissingTableError(", ".join(missing_tables), raw_root)
    observations = {name: Observation() for name in raw}
    observed_tables = TableSet(
        raw_root,
        raw.domains,
        lambda name: raw[name].observe(
            observations[name], *to_aliased_columns(n="count(*)")
        ),
    )
    bronze = lake.bronze.write_all(observed_tables)

    specs = (
        CounterSpec(
            df,
            (
                raw.domains[name],
                name,
                observations[name].get["n"],
                len(raw[name].columns),
                len(df.columns),
            ),
            {
                "bronze_rows": row_counter(bronze, name),
                "null_cells": null_counter(bronze, name),
                "text_length": _text_length_counter(name, df),
            },
        )
        for name, df in bronze.items()
    )
    reconciliation_df = project(
        compute_counters(
            specs,
            "domain string, table_name string, raw_rows bigint, raw_columns bigint, bronze_columns bigint",
        ),
        "domain",
        "table_name",
        "raw_rows",
        "raw_columns",
        "bronze_rows",
        "bronze_columns",
        "null_cells",
        "text_length",
        is_valid="raw_rows = bronze_rows AND raw_columns = bronze_columns",
    )
    report_df = lake.reports.write(REPORT_NAME, reconciliation_df)
    if strict and (
        mismatched_tables := [
            row.table_name for row in report_df.filter("NOT is_valid").collect()
        ]
    ):
        raise DataError(
            f"These Bronze tables differ in shape from their raw files: {mismatched_tables}"
        )
    return report_df


def _text_length_counter(table_name: str, df: DataFrame) -> Counter:
    """Return a counter for the total string length of all columns not declared as numeric or boolean."""
    declared_types = TABLES[table_name].delivered_types if table_name in TABLES else {}
    string_columns = [
        column for column in df.columns if declared_types.get(column, STRING) == STRING
    ]
    return (
        row_sum(f"coalesce(length({quoted(column)}), 0)" for column in string_columns)
        if string_columns
        else 0
    )
