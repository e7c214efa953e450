"""Invoice balances, updated incrementally with each load instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession

from campuslake.functions.logic import case_when
from campuslake.functions.numbers import total, total_amount
from campuslake.marts.billing import BALANCE, IS_OUTSTANDING
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.joins import filter_by_batch_keys
from campuslake.sources.batches import AppendTable, UpsertTable

_LEDGER_SCHEMA = "payment_id bigint, invoice_id bigint, amount decimal(18,2)"
_BALANCE_SCHEMA = (
    "invoice_id bigint, currency string, invoice_total decimal(18,2), "
    "payment_count bigint, paid_amount decimal(38,2), issued_in_load bigint"
)


class InvoiceBalances:
    """The invoice balance table and its ledger of processed payments, stored under ``root``.

    A payment may arrive before its invoice. It is then applied to a placeholder row without invoice details,
    which is hidden from readers until the invoice arrives.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._ledger = AppendTable(spark, f"{root}/payments", _LEDGER_SCHEMA)
        self._accounts = UpsertTable(
            spark, f"{root}/balances", _BALANCE_SCHEMA, key=["invoice_id"]
        )

    def merge(
        self, load_id: int, invoices_df: DataFrame, payments_df: DataFrame
    ) -> None:
        """Merge a load of Silver invoices and payments. Load ids must be in ascending order.

        Only invoices affected by the load are upserted. Payments are deduplicated within and across loads.
        The ledger and balance updates both start from the state before this load, so the merge is
        idempotent: an interrupted or completed merge can be rerun safely.
        """
        merged_loads = self._accounts.batches()
        if load_id in merged_loads:
            return
        if incomplete_loads := set(self._ledger.batches()) - {*merged_loads, load_id}:
            raise ValueError(
                f"Load {min(incomplete_loads)} was stopped halfway; merge it again before load {load_id}"
            )
        deduplicated_df = payments_df.select(
            "payment_id", "invoice_id", "amount"
        ).dropDuplicates(["payment_id"])
        existing_payments_df = filter_by_batch_keys(
            self._ledger.read(before=load_id), payments_df, "payment_id"
        )
        self._ledger.commit(
            load_id,
            deduplicated_df.join(existing_payments_df, "payment_id", "left_anti"),
        )

        new_payments_df = self._ledger.read_batch(load_id).filter(
            "invoice_id IS NOT NULL"
        )
        changes_df = union_all(
            [
                project(
                    invoices_df,
                    "invoice_id",
                    "currency",
                    invoice_total="total",
                    issued_in_load=f"{load_id}L",
                ),
                project(
                    new_payments_df,
                    "invoice_id",
                    payment_count="1L",
                    paid_amount="amount",
                ),
            ]
        )
        existing_balances_df = filter_by_batch_keys(
            self._accounts.read(before=load_id), changes_df, "invoice_id"
        )
        merged_df = summarise(
            union_all([existing_balances_df, changes_df]),
            "invoice_id",
            currency="max_by(currency, issued_in_load)",
            invoice_total="max_by(invoice_total, issued_in_load)",
            payment_count=total("payment_count"),
            paid_amount=total_amount("paid_amount"),
            issued_in_load="min(issued_in_load)",
        )
        self._accounts.commit(load_id, merged_df)

    def read(self) -> DataFrame:
        """Return one row per invoice, with its change type from the latest load in ``last_change``."""
        latest_load_id = max(self._accounts.batches(), default=0)
        invoices_df = derive(
            self._accounts.read().filter("issued_in_load IS NOT NULL"),
            balance_amount=BALANCE,
        )
        change_conditions = {
            "inserted": f"issued_in_load = {latest_load_id}",
            "updated": f"batch = {latest_load_id}",
        }
        flagged_df = derive(
            invoices_df,
            is_outstanding=IS_OUTSTANDING,
            last_change=case_when(change_conditions, "unchanged"),
        )
        return flagged_df.drop("issued_in_load", "batch")
