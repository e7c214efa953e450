"""The four streaming jobs. They use the same cleansing, rules and formulas as the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from campuslake.functions.dates import parse_timestamp
from campuslake.functions.logic import case_when
from campuslake.functions.numbers import total
from campuslake.functions.quoting import to_ddl_schema
from campuslake.marts import billing
from campuslake.model import TABLES
from campuslake.operators.cleansing import cleanse
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.joins import lookup, filter_by_batch_keys
from campuslake.quality.rules import RULES, NumericRange, filter_rules_by_type
from campuslake.sources import files
from campuslake.sources.batches import AppendTable, UpsertTable
from campuslake.sources.lake import Lake
from campuslake.sources.tables import Tables
from campuslake.streaming.base import (
    StreamJob,
    select_new_rows,
    with_first_seen_markers,
)


class SilverStream(StreamJob):
    """Stateless job that cleanses incoming rows of one source table and appends them to its Silver table.

    Load a Silver table with either this job or the batch refresh, not both: the refresh would overwrite it.
    """

    def __init__(self, lake: Lake, table: str) -> None:
        super().__init__(lake, f"silver_{table}", lake.declared[table])
        self._path = f"{lake.silver.root}/{self.source.domain}/{table}"

    def read(self) -> DataFrame:
        """Read the Silver table. Spark's file sink lists only files from committed batches."""
        return files.read_parquet(
            self.spark, self._path, to_ddl_schema(self.source.silver_types)
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            cleanse(stream_df, self.source)
            .writeStream.format("parquet")
            .option("path", self._path)
        )


class _EnrichmentJob(StreamJob):
    """Base class for jobs that join a stream with static Silver tables."""

    def __init__(self, lake: Lake, name: str, source: str, silver: Tables) -> None:
        super().__init__(lake, name, TABLES[source])
        self.silver = silver

    def _landed(self, batch_df: DataFrame) -> DataFrame:
        """Materialise a micro-batch as Parquet and read it back in the job's own session.

        This runs the stateful operators only once and gives downstream joins accurate size statistics and adaptive
        query execution (AQE), which is disabled in a stateful query's session.
        """
        path = f"{self.root}/landing"
        batch_df.write.parquet(path, mode="overwrite")
        return files.read_parquet(self.spark, path, batch_df.schema)


class ProductSalesStream(_EnrichmentJob):
    """Append each incoming invoice line exactly once, enriched with invoice and product attributes."""

    _SCHEMA = (
        "invoice_item_id bigint, invoice_id bigint, customer_id bigint, product_id bigint, sku string, "
        "product_category string, issued_at timestamp_ntz, currency string, quantity bigint, "
        "line_total decimal(18,2)"
    )

    def __init__(self, lake: Lake, silver: Tables) -> None:
        super().__init__(lake, "product_sales", "invoice_items", silver)
        self._sales = AppendTable(self.spark, f"{self.root}/table", self._SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per distinct invoice line."""
        return self._sales.read().drop("batch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = with_first_seen_markers(stream_df, "invoice_item_id")
        return lines_df.writeStream.outputMode("update").foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = self._landed(select_new_rows(batch_df, "invoice_item_id"))
        invoices_df = filter_by_batch_keys(
            self.silver["invoices"], lines_df, "invoice_id"
        )
        products_df = self.silver["products"].withColumnRenamed(
            "category", "product_category"
        )
        self._sales.commit(
            batch_id,
            lookup(
                lookup(lines_df, invoices_df, "invoice_id"), products_df, "product_id"
            ),
        )


class InvoiceBalanceStream(_EnrichmentJob):
    """Maintain each invoice's paid amount and balance from a deduplicated stream of payments.

    Each micro-batch adds its new payments to the existing totals and upserts only the affected invoices.
    Payments for unknown invoices are also aggregated, but ``read`` filters those rows out.
    """

    _SCHEMA = (
        "invoice_id bigint, currency string, invoice_total decimal(18,2), payment_count bigint, "
        "paid_amount decimal(38,2), first_payment_at timestamp_ntz, last_payment_at timestamp_ntz, "
        "balance_amount decimal(38,2), balance_state string, is_known boolean"
    )
    _STATES = {
        "outstanding": billing.IS_OUTSTANDING,
        "overpaid": billing.IS_OVERPAID,
        "balanced": billing.IS_BALANCED,
    }

    def __init__(self, lake: Lake, silver: Tables) -> None:
        super().__init__(lake, "invoice_balances", "payments", silver)
        self._balances = UpsertTable(
            self.spark, f"{self.root}/table", self._SCHEMA, key=["invoice_id"]
        )

    def read(self) -> DataFrame:
        """Return one row per known invoice with at least one payment."""
        return self._balances.read().filter("is_known").drop("is_known", "batch")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        payments_df = with_first_seen_markers(
            cleanse(stream_df, self.source), "payment_id"
        )
        return payments_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = self._landed(
            billing.summarise_payments(select_new_rows(batch_df, "payment_id"))
        )
        existing_df = filter_by_batch_keys(
            self._balances.read(before=batch_id), increments_df, "invoice_id"
        )
        totals_df = summarise(
            union_all([increments_df, existing_df]),
            "invoice_id",
            payment_count="sum(payment_count)",
            paid_amount="sum(paid_amount)",
            first_payment_at="min(first_payment_at)",
            last_payment_at="max(last_payment_at)",
        )
        headers_df = filter_by_batch_keys(
            billing.select_invoice_headers(self.silver["invoices"]),
            increments_df,
            "invoice_id",
        )
        joined_df = totals_df.join(
            derive(headers_df, is_known="true"), "invoice_id", "left"
        )
        balances_df = derive(joined_df, balance_amount=billing.BALANCE)
        self._balances.commit(
            batch_id, derive(balances_df, balance_state=case_when(self._STATES))
        )


class GradeQualityMonitor(_EnrichmentJob):
    """Count rule violations in incoming grades per grading day. Late rows count towards their event date."""

    _COUNTERS = (
        "row_count",
        "duplicated_rows",
        "invalid_scores",
        "invalid_weights",
        "orphan_rows",
    )

    def __init__(self, lake: Lake, silver: Tables) -> None:
        super().__init__(lake, "grade_quality", "grades", silver)
        schema = ", ".join(
            ["graded_day string", *(f"{name} bigint" for name in self._COUNTERS)]
        )
        self._days = UpsertTable(
            self.spark, f"{self.root}/table", schema, key=["graded_day"]
        )

    def read(self) -> DataFrame:
        """Return one row per day (or "missing"/"unreadable" date), with ``alert`` set if it fails the quality gate."""
        violations_expr = " + ".join(self._COUNTERS[1:])
        return derive(
            self._days.read().drop("batch"),
            alert=f"{violations_expr} > 0 OR graded_day = 'unreadable'",
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        range_violations = {
            rule.column: rule.violation
            for rule in filter_rules_by_type(NumericRange, RULES)
            if rule.table == "grades"
        }
        day_expr = f"string(CAST({parse_timestamp('graded_at')} AS date))"
        flagged_df = project(
            stream_df,
            "grade_id",
            "enrollment_id",
            graded_day=f"coalesce({day_expr}, if(graded_at IS NULL, 'missing', 'unreadable'))",
            bad_score=range_violations["score"],
            bad_weight=range_violations["weight"],
        )
        # The duplicate count is input rows minus first-seen markers, so only the markers need state.
        events_df = with_first_seen_markers(flagged_df, "grade_id", "graded_day")
        return (
            events_df.drop("grade_id")
            .writeStream.outputMode("update")
            .foreachBatch(self._update)
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = self._landed(
            summarise(
                batch_df,
                "graded_day",
                "enrollment_id",
                row_count="count_if(is_arrival)",
                duplicated_rows="count_if(is_arrival) - count_if(NOT is_arrival)",
                invalid_scores="count_if(bad_score)",
                invalid_weights="count_if(bad_weight)",
            )
        )
        enrollments_df = filter_by_batch_keys(
            self.silver["enrollments"], counts_df, "enrollment_id"
        )
        joined_df = lookup(
            counts_df,
            project(enrollments_df, "enrollment_id", is_known="true"),
            "enrollment_id",
        )
        increments_df = derive(joined_df, orphan_rows="if(is_known, 0, row_count)")
        existing_df = self._days.read(before=batch_id)
        daily_totals_df = summarise(
            union_all([increments_df, existing_df]),
            "graded_day",
            **{name: total(name) for name in self._COUNTERS},
            is_touched="bool_or(batch IS NULL)",
        )
        self._days.commit(batch_id, daily_totals_df.filter("is_touched"))
