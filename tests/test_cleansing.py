"""Tests for type casting and date-order repair."""

from datetime import datetime
from decimal import Decimal

import pytest

from campuslake.errors import MissingTableError
from campuslake.model import TABLES
from campuslake.operators.cleansing import apply_types, cleanse, repair_date_order
from campuslake.operators.frames import create_literal_table
from campuslake.sources.extract import read_source_tables
from campuslake.sources.tables import TableSet, cleanse_tables
from tests.helpers import collect_by_key, values
from tests.school import make_bronze_table

SUBSCRIPTIONS = TABLES["subscriptions"]
END_DATE_OVERRIDES = [
    {"end_date": end}
    for end in ("2024-03-09", "2024-03-10", "2024-03-11", "2024-02-30", None)
]


def test_end_date_before_start_date_is_nulled_and_flagged(spark):
    rows = collect_by_key(
        cleanse(
            make_bronze_table(spark, "subscriptions", END_DATE_OVERRIDES), SUBSCRIPTIONS
        ),
        "subscription_id",
    )
    assert [
        values(rows[key], "end_date end_date_quality_valid") for key in sorted(rows)
    ] == [
        (None, False),
        (datetime(2024, 3, 10), True),
        (datetime(2024, 3, 11), True),
        (None, True),
        (None, True),
    ]


def test_date_repair_supports_timestamp_precision(spark):
    typed_df = apply_types(
        make_bronze_table(spark, "subscriptions", END_DATE_OVERRIDES),
        SUBSCRIPTIONS.columns,
    )
    repaired_df = repair_date_order(typed_df, SUBSCRIPTIONS.repair, "timestamp")
    assert sorted(
        collect_by_key(
            repaired_df.filter("NOT end_date_quality_valid"), "subscription_id"
        )
    ) == [1, 2]


def test_cleansing_is_idempotent(spark):
    cleansed_df = cleanse(
        make_bronze_table(spark, "subscriptions", END_DATE_OVERRIDES), SUBSCRIPTIONS
    )
    assert dict(cleansed_df.dtypes) == SUBSCRIPTIONS.silver_types
    assert cleanse(cleansed_df, SUBSCRIPTIONS).collect() == cleansed_df.collect()


def test_strings_are_cast_and_undeclared_columns_pass_through(spark):
    rows = [
        ("9223372036854775807", "1.50", "TRUE", " x "),
        ("12.0", "1,5", "perhaps", None),
        ("12.5", None, None, ""),
    ]
    raw_df = create_literal_table(
        spark, rows, "id string, price string, active string, note string"
    )
    typed_df = apply_types(
        raw_df, {"id": "bigint", "price": "decimal(18,2)", "active": "boolean"}
    )
    assert list(map(tuple, typed_df.collect())) == [
        (2**63 - 1, Decimal("1.50"), True, " x "),
        (None, None, None, None),
        (None, None, None, ""),
    ]


def test_numeric_and_boolean_casts_are_strict(spark):
    valid_by_type = {
        "bigint": ["-007", "-0"],
        "decimal(9,4)": ["5", "-0099999.250000"],
        "boolean": ["tRUE", "false"],
    }
    invalid = [
        "+5",
        "1e3",
        ".5",
        "5.",
        " 5",
        "5\n",
        "٥",
        "1.00001",
        "9223372036854775808",
        "yes",
        "t",
        " true",
    ]
    for dtype, valid in valid_by_type.items():
        raw_df = create_literal_table(
            spark,
            [(text, text) for text in valid + invalid],
            "text string, value string",
        )
        assert [
            row.text for row in apply_types(raw_df, {"value": dtype}).dropna().collect()
        ] == valid


def test_nan_becomes_null(spark):
    nan_df = spark.range(1).selectExpr("double('NaN') AS price")
    assert apply_types(nan_df, {"price": "decimal(18,2)"}).first().price is None


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="end_date"):
        cleanse(
            make_bronze_table(spark, "subscriptions").drop("end_date"), SUBSCRIPTIONS
        )


def test_undeclared_tables_pass_through(spark):
    rooms_df = spark.range(3)
    assert (
        cleanse_tables(TableSet("here", {"rooms": "university"}, lambda _: rooms_df))[
            "rooms"
        ]
        is rooms_df
    )


def test_missing_table_error_includes_name_and_path(spark, tmp_path):
    with pytest.raises(MissingTableError, match=f"invoices.*{tmp_path}"):
        read_source_tables(spark, str(tmp_path))["invoices"]
