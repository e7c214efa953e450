"""Tests for scalar and aggregate expressions on edge cases where SQL engines tend to differ."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from campuslake.functions import dates, logic, numbers, text
from campuslake.functions.quoting import literal, quoted
from campuslake.operators.frames import create_literal_table, project, summarise
from campuslake.runtime import session_settings
from tests.extracts import EDGE_CASE_TEXTS, INVALID_DATES
from tests.helpers import collect_single_row


def evaluate(spark, *expressions):
    return tuple(collect_single_row(spark.range(1).selectExpr(*expressions)))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_timestamp_accepts_only_complete_valid_dates(spark, zone):
    valid_dates = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T23:59:59": datetime(2024, 3, 10, 23, 59, 59),
        "1582-10-10": datetime(1582, 10, 10),
        "0001-01-01": datetime(1, 1, 1),
    }
    expected = {**valid_dates, **dict.fromkeys([*INVALID_DATES, None])}
    raw_df = create_literal_table(
        spark, [(value,) for value in expected], "text string"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            dict(project(raw_df, "text", dates.parse_timestamp("text")).collect())
            == expected
        )


@pytest.mark.parametrize(
    ("end", "days"),
    [
        ("2024-03-09 12:00:00", 0),
        ("2024-03-10 11:00:00", 0),
        ("2024-03-10 12:00:00", 1),
        ("2024-03-09 11:59:59.5", -1),
        ("2024-03-08 12:00:00", -1),
        ("2024-03-08 11:00:00", -2),
    ],
)
def test_elapsed_days_rounds_down_and_ignores_dst(spark, end, days):
    elapsed_expr = dates.elapsed_days(
        "TIMESTAMP_NTZ '2024-03-09 12:00:00'", f"TIMESTAMP_NTZ '{end}'"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, elapsed_expr) == (days,)


def test_to_cents_rounds_half_to_even(spark):
    rounded = evaluate(
        spark, *map(numbers.to_cents, ["1.005", "1.015", "-1.025", "1.0051"])
    )
    assert rounded == tuple(map(Decimal, ["1.00", "1.02", "-1.02", "1.01"]))


def test_positive_part_preserves_null(spark):
    assert evaluate(
        spark, *map(numbers.positive_part, ["3", "1 - 4", "int(NULL)"])
    ) == (3, 0, None)


def test_tolerance_is_inclusive_and_checks_return_false_for_null(spark):
    differences = ["1.01 - 1", "-0.01", "0.0101", "decimal(NULL)"]
    assert evaluate(spark, *map(numbers.within, differences)) == (
        True,
        True,
        False,
        False,
    )
    assert evaluate(spark, *map(numbers.beyond, differences)) == (
        False,
        False,
        True,
        False,
    )


def test_division_by_zero_returns_null_quotient_and_zero_rate(spark):
    divisions = (
        numbers.safe_divide("1", "0"),
        numbers.rate("1", "0"),
        numbers.rate("1", "4"),
    )
    assert evaluate(spark, *divisions) == (None, 0, 0.25)


def test_means_are_exact(spark):
    amounts_df = create_literal_table(
        spark, [(Decimal("0.01"),), (Decimal("0.04"),), (None,)], "amount decimal(18,2)"
    )
    aggregations = {
        func.__name__: func("amount")
        for func in (numbers.mean, numbers.rounded_mean, numbers.total)
    }
    assert tuple(collect_single_row(summarise(amounts_df, **aggregations))) == (
        0.025,
        0.02,
        Decimal("0.05"),
    )
    assert tuple(
        collect_single_row(
            summarise(amounts_df.filter("amount IS NULL"), **aggregations)
        )
    ) == (None, None, 0)


def test_conditions_are_never_null(spark):
    null_expr = "boolean(NULL)"
    conditions = [
        logic.is_one_of("string(NULL)", "a"),
        logic.any_of([null_expr]),
        logic.all_of([null_expr, "true"]),
    ]
    assert evaluate(spark, *conditions, logic.any_of([null_expr, "true"])) == (
        False,
        False,
        False,
        True,
    )


def test_row_sum_and_case_when(spark):
    case_expr = logic.case_when({"first": "1 > 2", "second": "true", "third": "true"})
    assert evaluate(spark, case_expr, logic.case_when({})) == ("second", None)
    assert evaluate(spark, numbers.row_sum(["true", "false", "5"])) == (6,)


def test_formats_names_and_numbers_for_display(spark):
    name_exprs = text.full_name("'Ana '", "'Ríos'"), text.full_name("'Ana'", "NULL")
    number_exprs = (
        text.format_decimal("71.5D"),
        text.format_count("1234567D"),
        text.format_percentage("1 / 8"),
    )
    assert evaluate(spark, *name_exprs, *number_exprs) == (
        "Ana  Ríos",
        None,
        "71.50",
        "1,234,567",
        "12.50%",
    )


def test_quoting_preserves_literals_and_identifiers(spark):
    constants = (
        *EDGE_CASE_TEXTS,
        "it's",
        7,
        Decimal("0.10"),
        True,
        date(2024, 2, 29),
        None,
    )
    assert evaluate(spark, *map(literal, constants)) == constants
    assert spark.range(1).selectExpr(f"1 AS {quoted('a.b `c`')}").columns == ["a.b `c`"]
