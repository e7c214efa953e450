"""Tests that compare profiles with hand-computed values and approximate quantiles with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from campuslake.profiling import queries
from campuslake.profiling.amounts import estimate_amount_quantiles
from campuslake.profiling.tables import build_raw_inventory
from tests.comparison import connect
from tests.helpers import collect_by_key, collect_single_row, values
from tests.school import make_silver_tables

SORTED_AMOUNTS_SQL = """
    SELECT amount_name, currency, list(amount ORDER BY amount)
    FROM (
        SELECT 'invoice_total' AS amount_name, currency, total AS amount FROM invoices
        UNION ALL SELECT 'line_total', currency, line_total FROM invoice_items JOIN invoices USING (invoice_id)
        UNION ALL SELECT 'payment_amount', currency, amount FROM payments JOIN invoices USING (invoice_id)
    )
    WHERE currency IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, extracts):
    return extracts.get(request.param) or str(data_root / "sf0.1")


def test_raw_inventory_counts_records_files_and_bytes(spark, tmp_path):
    csv_files = {
        "crm/notes/1.csv": 'a,b\n1,"x\ny"\n',
        "crm/notes/2.csv": "a,b\n2,z\n2,z\n",
        "billing/rates.csv": "a\n",
    }
    for path, content in csv_files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    assert sorted(map(tuple, build_raw_inventory(spark, str(tmp_path)).collect())) == [
        ("billing", "rates", 0, 1, 1, 2 / 2**20, 2, 2, 3),
        ("crm", "notes", 3, 2, 2, 24 / 2**20, 2, 2, 3),
    ]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    estimates = collect_by_key(
        queries.approx_amount_quantiles(spark, data_dir), "amount_name", "currency"
    )
    with connect(data_dir) as connection:
        groups = connection.sql(SORTED_AMOUNTS_SQL).fetchall()
    assert len(groups) == len(estimates)
    for name, currency, amounts in groups:
        row = estimates[name, currency]
        size = len(amounts)
        assert values(row, "value_count minimum maximum") == (
            size,
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), values(row, "p50 p90 p99")):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_approx_quantiles_preserve_18_digit_decimal_precision(spark):
    amounts = [
        Decimal("1234567890123456.01") + Decimal("0.03") * step for step in range(1_000)
    ]
    silver = make_silver_tables(
        spark,
        invoices=[{"total": amount} for amount in amounts],
        invoice_items=[],
        payments=[],
    )
    row = collect_single_row(estimate_amount_quantiles(silver))
    assert [
        amounts.index(value) + 1 for value in values(row, "p50 p90 p99")
    ] == pytest.approx([500, 900, 990], abs=3)
