"""Type casting and date repair. Cleansing sets invalid values to null and never drops rows."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from campuslake.functions.dates import Granularity, ends_before_start, parse_timestamp
from campuslake.functions.logic import holds
from campuslake.functions.quoting import quoted
from campuslake.model import BOOLEAN, TIMESTAMP, STRING, BIGINT, DateRepair, Table
from campuslake.operators.frames import derive


def strict_cast_expr(string_expr: str, dtype: str) -> str:
    """Build a SQL expression that casts a string to ``dtype``, returning null unless the entire string is valid.

    Values are not trimmed, rounded or coerced: ``+5``, ``1e3``, ``yes`` and an integer written as ``3.0`` become null.
    """
    if dtype == TIMESTAMP:
        return parse_timestamp(string_expr)
    if scale_match := re.fullmatch(r"decimal\(\d+, ?(\d+)\)", dtype):
        pattern = rf"-?[0-9]+(?:\.(?=[0-9])[0-9]{{0,{scale_match[1]}}}+0*)?"
    else:
        pattern = {BIGINT: "-?[0-9]+", BOOLEAN: "(?i:true|false)"}.get(dtype)
    cast_expr = f"try_cast({string_expr} AS {dtype})"
    return (
        rf"if({string_expr} RLIKE r'\A{pattern}\z', {cast_expr}, NULL)"
        if pattern
        else cast_expr
    )


def apply_types(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the declared columns to their target types. Undeclared columns pass through unchanged."""
    dtypes = dict(df.dtypes)
    if missing := [name for name in target_types if name not in dtypes]:
        raise ValueError(f"Declared columns {missing} are not among {df.columns}")
    cast_exprs = {
        name: (
            strict_cast_expr(quoted(name), dtype)
            if dtypes[name] == STRING
            else f"try_cast({quoted(name)} AS {dtype})"
        )
        for name, dtype in target_types.items()
        if dtypes[name] != dtype
    }
    return derive(df, **cast_exprs)


def repair_date_order(
    df: DataFrame, repair: DateRepair, granularity: Granularity = "day"
) -> DataFrame:
    """Set end dates that precede their start date to null, and record each row's validity in the flag column.

    Calendar days are compared by default: end dates often have no time component, so midnight on the start day
    is not necessarily an error. Rows flagged by an earlier repair keep their flag.
    """
    start = quoted(repair.start)
    end = quoted(repair.end)
    flag = quoted(repair.flag)
    is_valid = f"NOT {holds(ends_before_start(start, end, granularity))}"
    flag_expr = f"{is_valid} AND {flag}" if repair.flag in df.columns else is_valid
    return derive(
        df, **{repair.end: f"if({is_valid}, {end}, NULL)", repair.flag: flag_expr}
    )


def cleanse(df: DataFrame, table: Table) -> DataFrame:
    """Transform a Bronze table or stream to Silver in a single projection, without a shuffle."""
    renamed_df = df.withColumnsRenamed(dict(table.aliases)) if table.aliases else df
    typed_df = apply_types(renamed_df, table.columns)
    return repair_date_order(typed_df, table.repair) if table.repair else typed_df
