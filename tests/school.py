"""A minimal school dataset that passes every rule and audit, used as a baseline for injecting defects.

All names, addresses and phone numbers are synthetic.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from campuslake.functions.quoting import to_ddl_schema
from campuslake.model import TABLES
from campuslake.operators.frames import create_literal_table
from campuslake.sources.tables import TableSet, cleanse_tables

# One valid row per table, in schema column order.
_VALID_ROWS = {
    "students": (
        "S1",
        "Ana",
        "Ríos",
        "ana@campus.example",
        "2001-05-02",
        "2023-01-11",
        "CL",
    ),
    "professors": (1, "Bo", "Lind", "2010-08-01"),
    "courses": (1, "ALG-1", "Algebra", 4, "Maths", 1),
    "semesters": (1, "2024-1", 2024, 1, "2024-01-01", "2024-06-30"),
    "enrollments": (1, "S1", 1, 1, "2024-01-05 09:00:00", "completed"),
    "grades": (1, 1, "80", "1", "2024-03-01T10:00:00"),
    "customers": (
        1,
        "S1",
        "Ana",
        "Ríos",
        "ana@inbox.example",
        "CL",
        "2023-01-12",
        "individual",
    ),
    "products": (1, "LAB-1", "Lab pass", "lab access", "50", True),
    "subscriptions": (1, 1, 1, "active", "2024-03-10 15:00:00", "2024-04-10"),
    "invoices": (1, 1, "2024-03-10", "2024-04-09", "paid", "USD", "100"),
    "invoice_items": (1, 1, 1, 2, "50", "100"),
    "payments": (1, 1, "100", "2024-03-20"),
    "accounts": (1, "Norte", "schooling", "CL", "1000", 5, "2020-01-01"),
    "contacts": (
        1,
        1,
        "desk@norte.example",
        "+999 100 0000001",
        "Bursar",
        "2022-02-02",
    ),
    "leads": (
        1,
        "Eli",
        "Paz",
        "eli@post.example",
        "fair",
        "converted",
        "70",
        "2024-02-01",
    ),
    "opportunities": (
        1,
        1,
        "Renewal",
        "won",
        "500",
        "2024-02-01 08:00:00",
        "2024-03-01",
    ),
    "opportunity_contacts": (1, 1),
    "activities": (
        1,
        1,
        1,
        "call",
        "2024-02-02 09:00:00",
        'Asked about "terms",\nwill call back',
    ),
}


def make_rows(name: str, overrides: Sequence[Mapping] = ({},)) -> list[dict]:
    """Build one row per override mapping, based on the table's valid row. Numeric keys increment from 1."""
    table, rows = TABLES[name], []
    for row_number, row_overrides in enumerate(overrides, start=1):
        row = dict(zip(table.columns, _VALID_ROWS[name], strict=True))
        if len(table.key) == 1 and row[table.key[0]] == 1:
            row[table.key[0]] = row_number
        assert row_overrides.keys() <= row.keys()
        row.update(row_overrides)
        decimal_columns = (
            column
            for column, dtype in table.columns.items()
            if dtype.startswith("decimal")
        )
        rows.append(
            {
                **row,
                **{
                    column: Decimal(row[column])
                    for column in decimal_columns
                    if row[column] is not None
                },
            }
        )
    return rows


def make_bronze_table(
    spark: SparkSession, name: str, overrides: Sequence[Mapping] = ({},)
) -> DataFrame:
    """Build a Bronze DataFrame from the output of ``make_rows``."""
    rows = [tuple(row.values()) for row in make_rows(name, overrides)]
    return create_literal_table(
        spark, rows, to_ddl_schema(TABLES[name].delivered_types)
    )


def make_bronze_tables(spark: SparkSession, **overrides: Sequence[Mapping]) -> TableSet:
    """Build all 18 Bronze tables. Tables without overrides contain only their default valid row."""
    domains = {name: table.domain for name, table in TABLES.items()}
    return TableSet(
        "the test school",
        domains,
        lambda name: make_bronze_table(spark, name, overrides.get(name, ({},))),
    )


def make_silver_tables(spark: SparkSession, **overrides: Sequence[Mapping]) -> TableSet:
    """Build the Silver tables by cleansing the output of ``make_bronze_tables``."""
    return cleanse_tables(make_bronze_tables(spark, **overrides))
