"""An alternative to failing at the quality gate: quarantine the bad rows and let the valid rows through."""

from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from campuslake.functions.logic import any_of, case_when
from campuslake.functions.quoting import quoted
from campuslake.model import Table
from campuslake.operators.cleansing import cleanse
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import lookup
from campuslake.operators.keys import (
    COPY_COUNT_COLUMN,
    Key,
    count_duplicate_keys,
    deduplicate_with_counts,
)
from campuslake.operators.tally import COUNT_ALL_ROWS, CounterSpec, compute_counters
from campuslake.quality.rules import (
    RULES,
    ForeignKey,
    PrimaryKey,
    RowRule,
    Rule,
    filter_rules_by_type,
    build_type_rules,
)
from campuslake.runtime import checkpointed, run_concurrently
from campuslake.sources.lake import Lake
from campuslake.sources.tables import Tables, TableSet, cleanse_tables

REJECTION_STAGES = ("repeat", "invalid", "orphan")

# Maximum number of copies of a single row to explode in one chunk.
COPIES_PER_CHUNK = 100_000

_HAS_QUARANTINED_COPY = f"_stage IS NOT NULL OR {COPY_COUNT_COLUMN} > 1"


def quarantine(
    bronze: TableSet, lake: Lake, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the rows that pass every blocking rule to Silver and all others to the quarantine.

    A row is rejected at the first stage that applies: ``repeat`` (an exact duplicate), ``invalid`` (it violates a
    row or primary key rule) or ``orphan`` (its parent is missing or quarantined). It keeps its source values and
    gains ``quarantine_stage`` and ``quarantine_reason``. Parent tables are validated before their children, so
    rejections cascade to any depth in one pass. Returns the row counts of each table by stage.
    """
    blocking_rules = [
        *build_type_rules(bronze, lake.declared),
        *(rule for rule in rules if rule.severity == "blocking"),
    ]
    primary_keys = {
        rule.table: rule.columns
        for rule in filter_rules_by_type(PrimaryKey, blocking_rules)
    }
    cleansed_tables = cleanse_tables(bronze, lake.declared)
    duplicate_counts = count_duplicate_keys(
        {name: Key(cleansed_tables[name], key) for name, key in primary_keys.items()}
    )
    flagged_tables: dict[str, DataFrame] = {}
    valid_tables: dict[str, DataFrame] = {}

    def flag_rejected_rows(name: str) -> DataFrame:
        table_rules = [rule for rule in blocking_rules if rule.table == name]
        df = deduplicate_with_counts(
            bronze[name],
            may_repeat=name in duplicate_counts or name not in primary_keys,
        )
        df = _flag_orphan_rows(
            df,
            lake.declared.get(name),
            cleansed_tables[name],
            filter_rules_by_type(ForeignKey, table_rules),
            valid_tables,
        )
        return _with_rejection_reasons(
            _flag_invalid_rows(df, lake.declared.get(name), table_rules),
            cleansed_tables[name],
        )

    def checkpoint_and_write(name: str, rows: DataFrame) -> None:
        flagged_tables[name] = checkpointed(
            derive(rows, _delivered=f"if({_HAS_QUARANTINED_COPY}, _delivered, NULL)")
        )
        valid_tables[name] = lake.silver.write(
            f"{bronze.domains[name]}/{name}", _get_valid_rows(flagged_tables[name])
        )

    for names in _group_by_dependency_level(bronze, blocking_rules):
        run_concurrently(
            lake.spark,
            lambda name: checkpoint_and_write(name, flag_rejected_rows(name)),
            names,
        )
        for name in count_duplicate_keys(
            {
                name: Key(valid_tables[name], primary_keys[name])
                for name in names
                if name in duplicate_counts
            }
        ):
            checkpoint_and_write(
                name,
                _reject_key_conflicts(flag_rejected_rows(name), primary_keys[name]),
            )
    lake.silver.record_contents(bronze.domains)
    quarantined_tables = lake.quarantine.write_all(
        TableSet(
            bronze.place,
            bronze.domains,
            lambda name: _get_quarantined_rows(flagged_tables[name]),
        )
    )

    stage_counters = {
        f"{stage}_rows": f"quarantine_stage = '{stage}'" for stage in REJECTION_STAGES
    }
    layer_counters = (
        (bronze, {"source_rows": COUNT_ALL_ROWS}),
        (quarantined_tables, stage_counters),
        (valid_tables, {"kept_rows": COUNT_ALL_ROWS}),
    )
    specs = (
        CounterSpec(tables[name], (name,), counters)
        for name in bronze
        for tables, counters in layer_counters
    )
    return compute_counters(specs, "table_name string")


def _group_by_dependency_level(
    tables: Tables, rules: Sequence[Rule]
) -> list[tuple[str, ...]]:
    """Group table names in topological order, so each level references only tables in earlier levels."""
    sorter = TopologicalSorter(dict.fromkeys(tables, ()))
    for rule in filter_rules_by_type(ForeignKey, rules):
        sorter.add(rule.table, rule.parent)
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append(ready)
        sorter.done(*ready)
    return levels


def _flag_invalid_rows(
    deduplicated_df: DataFrame, table: Table | None, rules: Sequence[Rule]
) -> DataFrame:
    """Cleanse the rows, storing their source values in ``_delivered`` and the first violated rule in ``_invalid``."""
    violations = {"bronze": {}, "silver": {}}
    for rule in filter_rules_by_type(PrimaryKey, rules):
        violations["silver"][f"{rule.name}: null"] = any_of(
            f"{quoted(key_column)} IS NULL" for key_column in rule.columns
        )
    for rule in filter_rules_by_type(RowRule, rules):
        violations[rule.layer][f"{rule.name}: {rule.column}"] = rule.violation

    source_columns = ", ".join(
        quoted(column)
        for column in deduplicated_df.columns
        if column not in (COPY_COUNT_COLUMN, "_orphaned")
    )
    df = derive(
        deduplicated_df,
        _delivered=f"struct({source_columns})",
        _invalid=case_when(violations["bronze"]),
    )
    df = cleanse(df, table) if table else df
    return derive(df, _invalid=f"coalesce(_invalid, {case_when(violations['silver'])})")


def _flag_orphan_rows(
    deduplicated_df: DataFrame,
    table: Table | None,
    silver: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    kept: Tables,
) -> DataFrame:
    """Return the source rows with the first violated foreign key in ``_orphaned``.

    The foreign keys are the only typed columns that pass through the joins, so no other value is shuffled twice.
    """
    df = derive(deduplicated_df, _row="struct(*)")
    df = cleanse(df, table) if table else df
    orphan_conditions = {}
    for index, rule in enumerate(foreign_keys):
        column = quoted(rule.column)
        match_flag = f"_found_{index}"
        df = lookup(
            df,
            project(kept[rule.parent], column, **{match_flag: "true"}),
            rule.column,
            keys_like=silver,
        )
        is_allowed_null = f"{column} IS NULL" if rule.allow_nulls else "false"
        orphan_conditions[f"{rule.name}: {rule.column}"] = (
            f"{match_flag} IS NULL AND NOT {is_allowed_null}"
        )
    return project(df, "_row.*", _orphaned=case_when(orphan_conditions))


def _with_rejection_reasons(rows: DataFrame, silver: DataFrame) -> DataFrame:
    """Add the rejection ``_stage`` and ``_reason``; both are null for valid rows."""
    return project(
        derive(rows, _reason="coalesce(_invalid, _orphaned)"),
        *map(quoted, silver.columns),
        "_delivered",
        COPY_COUNT_COLUMN,
        "_reason",
        _stage=case_when(
            {"invalid": "_invalid IS NOT NULL", "orphan": "_reason IS NOT NULL"}
        ),
    )


def _reject_key_conflicts(flagged_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reject all otherwise valid rows that differ but share a key, since there is no way to tell which is correct."""
    keyed_df = derive(
        flagged_df,
        _key=f"if(_stage IS NULL, struct({', '.join(map(quoted, key))}), NULL)",
    )
    conflicts_df = summarise(
        keyed_df.filter("_key IS NOT NULL"), "_key", _rivals="count(*)"
    ).filter("_rivals > 1")
    return derive(
        lookup(keyed_df, conflicts_df, "_key"),
        _stage="if(_rivals > 1, 'invalid', _stage)",
        _reason=f"if(_rivals > 1, '{PrimaryKey.name}: conflict', _reason)",
    ).drop("_key", "_rivals")


def _get_valid_rows(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("_stage IS NULL").drop(
        COPY_COUNT_COLUMN, "_reason", "_stage", "_delivered"
    )


def _get_quarantined_rows(flagged_df: DataFrame) -> DataFrame:
    """Return every rejected copy of each row. Large copy counts are exploded in chunks across tasks to avoid skew."""
    rejected_df = flagged_df.filter(_HAS_QUARANTINED_COPY).select(
        "_delivered", COPY_COUNT_COLUMN, "_stage", "_reason"
    )
    first_chunks_df = derive(rejected_df, _chunk="0L")
    remaining_chunks_df = derive(
        rejected_df.filter(f"{COPY_COUNT_COLUMN} > {COPIES_PER_CHUNK}"),
        _chunk=f"explode(sequence(1L, ({COPY_COUNT_COLUMN} - 1) div {COPIES_PER_CHUNK}))",
    ).repartition(
        flagged_df.sparkSession.sparkContext.defaultParallelism, "_chunk", "_delivered"
    )

    offset = f"_chunk * {COPIES_PER_CHUNK}"
    exploded_df = derive(
        first_chunks_df.unionByName(remaining_chunks_df),
        _copy=f"explode(sequence({offset} + 1, least({offset} + {COPIES_PER_CHUNK}, {COPY_COUNT_COLUMN})))",
    )
    return project(
        exploded_df.filter("_copy > 1 OR _stage IS NOT NULL"),
        "_delivered.*",
        quarantine_stage="if(_copy = 1, _stage, 'repeat')",
        quarantine_reason="if(_copy = 1, _reason, 'copy of another row')",
    )
