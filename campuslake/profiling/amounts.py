"""Distribution of billing amounts by currency."""

from pyspark.sql import DataFrame

from campuslake.model import AMOUNT
from campuslake.operators.frames import project, summarise, union_all
from campuslake.operators.joins import lookup
from campuslake.sources.tables import Tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error of about 0.04% and uses roughly 200 kB.
SKETCH_SIZE = 8_192


def estimate_amount_quantiles(silver: Tables) -> DataFrame:
    """Return the exact count, min and max, and approximate quantiles, of invoice, line and payment amounts.

    Each task emits one bounded sketch per group, so a skewed currency needs no sort. The sketches store
    integer cents, so every estimate is an actual amount from the group, with no loss of precision.
    """
    invoices = silver["invoices"].filter("currency IS NOT NULL")
    details = union_all(
        [
            project(
                silver["invoice_items"],
                "invoice_id",
                amount="line_total",
                is_line="true",
            ),
            project(silver["payments"], "invoice_id", "amount", is_line="false"),
        ]
    )
    details = lookup(details, invoices, "invoice_id", "inner")
    amounts = union_all(
        [
            project(
                invoices, "currency", amount="total", amount_name="'invoice_total'"
            ),
            project(
                details,
                "currency",
                "amount",
                amount_name="if(is_line, 'line_total', 'payment_amount')",
            ),
        ]
    )
    stats_df = summarise(
        amounts.filter("amount IS NOT NULL"),
        "amount_name",
        "currency",
        value_count="count(*)",
        minimum="min(amount)",
        maximum="max(amount)",
        sketch=f"kll_sketch_agg_bigint(bigint(amount * 100), {SKETCH_SIZE})",
    )
    quantile_exprs = {
        name: f"CAST(kll_sketch_get_quantile_bigint(sketch, {probability}D) * 0.01 AS {AMOUNT})"
        for name, probability in QUANTILES.items()
    }
    return project(
        stats_df,
        "amount_name",
        "currency",
        "value_count",
        "minimum",
        **quantile_exprs,
        maximum="maximum",
    )
