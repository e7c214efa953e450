"""Test helpers for collecting and inspecting DataFrame results."""

from pyspark.sql import DataFrame, Row


def collect_single_row(df: DataFrame) -> Row:
    """Return the only row of a DataFrame, failing unless there is exactly one."""
    (row,) = df.collect()
    return row


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by one column's value, or by a tuple for composite keys. Keys must be unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def values(row: Row, field_names: str) -> tuple:
    """Return the row's values for the given space-separated field names."""
    return tuple(row[name] for name in field_names.split())


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
