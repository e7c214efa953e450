"""Row-level data quality findings for source system owners. Findings never modify data or fail a run."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from campuslake.functions.dates import elapsed_days, ends_before_start
from campuslake.functions.quoting import literal, quoted
from campuslake.model import TIMESTAMP, TABLES
from campuslake.operators.cleansing import apply_types
from campuslake.operators.components import group_linked_records
from campuslake.operators.frames import (
    label_lookup_exprs,
    project,
    summarise,
    union_all,
)
from campuslake.operators.joins import lookup
from campuslake.operators.keys import count_references
from campuslake.operators.tally import CounterSpec, compute_counters
from campuslake.quality.checks import links
from campuslake.quality.rules import (
    RULES,
    DateOrder,
    ForeignKey,
    Rule,
    filter_rules_by_type,
)
from campuslake.sources.tables import Tables


def find_orphan_keys(silver: Tables, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Return each non-null foreign key value that is missing from its parent table, with its orphan row count."""
    foreign_keys = filter_rules_by_type(ForeignKey, rules)
    orphans = count_references(links(silver, foreign_keys)).filter(
        "NOT is_null AND NOT has_parent"
    )
    labels = [(rule.table, rule.column, rule.parent) for rule in foreign_keys]
    return project(
        orphans,
        **label_lookup_exprs(labels, "child_table", "child_column", "parent_table"),
        missing_key="value",
        orphan_rows="child_rows",
    )


def find_inverted_ranges(
    df: DataFrame, start: str, end: str, *select_exprs: str
) -> DataFrame:
    """Return the rows whose end precedes their start, with ``select_exprs`` and the difference in days."""
    start, end = quoted(start), quoted(end)
    inverted_df = df.filter(ends_before_start(start, end))
    return project(
        inverted_df,
        *select_exprs,
        start_at=start,
        end_at=end,
        difference_days=elapsed_days(start, end),
    )


def find_invalid_date_rows(bronze: Tables, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Return every source row that violates a date-order rule, before any repair."""
    return union_all(
        find_inverted_ranges(
            _parse_bronze_dates(bronze, rule.table),
            rule.not_before,
            rule.column,
            f"{literal(rule.table)} AS table_name",
            f"{TABLES[rule.table].key[0]} AS record_id",
        )
        for rule in filter_rules_by_type(DateOrder, rules)
    )


def audit_date_repairs(bronze: Tables, silver: Tables) -> DataFrame:
    """For each repaired table, count the inverted date ranges in the source, those left in Silver and those flagged."""
    specs = []
    for name, table in TABLES.items():
        if repair := table.repair:
            is_inverted = ends_before_start(repair.start, repair.end)
            silver_counters = {
                "silver_invalid_rows": is_inverted,
                "quality_flags_false": f"NOT {repair.flag}",
            }
            specs.append(
                CounterSpec(
                    _parse_bronze_dates(bronze, name),
                    (name,),
                    {"source_invalid_rows": is_inverted},
                )
            )
            specs.append(CounterSpec(silver[name], (name,), silver_counters))
    return compute_counters(specs, "table_name string")


def find_email_collisions(contacts: DataFrame) -> DataFrame:
    """Return every contact that shares its email with another contact.

    Emails are counted and joined back rather than windowed to avoid skew: any number of contacts can share a
    placeholder address, and a window would send them all to one task.
    """
    with_email_df = contacts.filter("email IS NOT NULL")
    email_counts = summarise(with_email_df, "email", contacts_with_email="count(*)")
    collisions_df = lookup(
        with_email_df, email_counts.filter("contacts_with_email > 1"), "email", "inner"
    )
    return collisions_df.selectExpr(
        "contact_id", "email", "account_id", "phone", "title", "contacts_with_email"
    )


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Assign each contact to a group of contacts linked, directly or transitively, by a shared email or phone."""
    return group_linked_records(contacts, "contact_id", ("email", "phone"))


def _parse_bronze_dates(bronze: Tables, name: str) -> DataFrame:
    """Parse the date columns of a Bronze table without repairing them."""
    return apply_types(
        bronze[name], dict.fromkeys(TABLES[name].date_columns, TIMESTAMP)
    )
