"""Quoting and escaping for Spark SQL identifiers and literals."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

LiteralValue = str | int | bool | Decimal | date | None


def quoted(name: str) -> str:
    """Quote an identifier that may contain any character, such as a column name from a file header."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: LiteralValue) -> str:
    """Format a SQL literal. Dollar signs are also escaped, because Spark substitutes ``${...}`` in SQL text."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value:%Y-%m-%d}'"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return str(value)


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
