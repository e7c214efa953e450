"""Customer subscription history, stored as a Type 2 slowly changing dimension (SCD2)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from campuslake.functions.quoting import literal
from campuslake.model import TABLES
from campuslake.operators.cleansing import apply_types
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import attach_summary
from campuslake.sources.batches import UpsertTable
from campuslake.sources.tables import Tables

_HISTORY_SCHEMA = (
    "version_key bigint, customer_id bigint, segment string, running_subscriptions bigint, "
    "valid_from date, valid_to date"
)


def build_customer_snapshot(bronze: Tables, snapshot_date: date) -> DataFrame:
    """Return customers and their active subscription counts as of the start of ``snapshot_date``.

    Uses the Bronze end dates: after Silver cleansing, a subscription with an invalid end date would appear
    open-ended and stay active indefinitely.
    """
    customers_df, subscriptions_df = (
        apply_types(bronze[name], TABLES[name].columns)
        for name in ("customers", "subscriptions")
    )
    as_of_expr = f"CAST({literal(snapshot_date)} AS timestamp_ntz)"
    active_df = subscriptions_df.filter(
        f"start_date < {as_of_expr} AND coalesce(end_date >= {as_of_expr}, true)"
    )
    return attach_summary(
        customers_df.filter(f"created_at < {as_of_expr}").select(
            "customer_id", "segment"
        ),
        summarise(active_df, "customer_id", running_subscriptions="count(*)"),
        "customer_id",
    )


class CustomerHistory:
    """The SCD2 table stored under ``root``, with one row per customer version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = UpsertTable(spark, root, _HISTORY_SCHEMA, key=["version_key"])

    def merge(self, snapshot_df: DataFrame, snapshot_date: date) -> None:
        """Merge a full daily snapshot. Dates must be in ascending order, and merging a date again is a no-op.

        Inserts a version for each new or changed customer, and closes the current version of customers that changed
        or are missing from the snapshot. No other rows are written, and surrogate keys never change.
        """
        batch_id = int(f"{snapshot_date:%Y%m%d}")
        if batch_id in self._versions.batches():
            return
        history_df = self._versions.read(before=batch_id)
        (max_version_key,) = summarise(
            history_df, last_key="coalesce(max(version_key), 0)"
        ).first()

        joined_df = project(
            history_df.filter("valid_to IS NULL").drop("batch"),
            "customer_id",
            old="struct(*)",
        ).join(
            project(
                snapshot_df, "customer_id", new="struct(segment, running_subscriptions)"
            ),
            "customer_id",
            "full",
        )
        changed_df = joined_df.filter(
            "old IS NULL OR NOT new <=> struct(old.segment, old.running_subscriptions)"
        )
        # Sort so that surrogate key assignment is deterministic across task retries.
        keyed_df = derive(
            changed_df.sortWithinPartitions("customer_id"),
            new_key=f"{max_version_key + 1}L + monotonically_increasing_id()",
        )
        closed_version_sql = f"old.version_key, old.segment, old.running_subscriptions, old.valid_from, {literal(snapshot_date)}"
        new_version_sql = f"if(new IS NULL, NULL, new_key), new.segment, new.running_subscriptions, {literal(snapshot_date)}, NULL"
        versions_df = keyed_df.selectExpr(
            "customer_id",
            f"stack(2, {closed_version_sql}, {new_version_sql}) AS (version_key, segment, running_subscriptions, valid_from, valid_to)",
        )
        self._versions.commit(batch_id, versions_df.filter("version_key IS NOT NULL"))

    def read(self) -> DataFrame:
        """Return all versions, flagging those without a ``valid_to`` date as ``is_current``."""
        return derive(
            self._versions.read().drop("batch"), is_current="valid_to IS NULL"
        )
