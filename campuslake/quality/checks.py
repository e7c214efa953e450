"""One detailed validation report per rule type.

Each function selects the ``rules`` of its type and evaluates them in a single plan, returning one row per rule.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame

from campuslake.functions.logic import any_of
from campuslake.functions.numbers import beyond, total
from campuslake.functions.quoting import quoted
from campuslake.operators.frames import (
    derive,
    label_counts,
    project,
    summarise,
    union_all,
)
from campuslake.operators.keys import (
    Key,
    Link,
    count_key_violations,
    count_unmatched_rows,
)
from campuslake.operators.tally import (
    COUNT_ALL_ROWS,
    CounterSpec,
    negate_counter,
    compute_counters,
)
from campuslake.quality.rules import (
    GRADE_WEIGHTS,
    LINE_TOTAL,
    RULES,
    AllowedValues,
    DateOrder,
    ForeignKey,
    LineTotal,
    NumericRange,
    PrimaryKey,
    RowCount,
    Rule,
    TypeParsing,
    WeightSum,
    filter_rules_by_type,
    index_rules_of_type,
    build_type_rules,
)
from campuslake.sources.tables import Tables, value_counter

_NO_INVALID_ROWS = "invalid_rows = 0"


def validate_parsing(bronze: Tables, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Count the non-null values per Bronze column, and how many cannot be parsed as the column's type."""
    return validate_parsing_from_silver(bronze, {}, rules, converted=())


def build_parse_failure_specs(
    bronze: Tables, silver: Tables, rule: TypeParsing, labels: tuple, counter_name: str
) -> list[CounterSpec]:
    """Build specs that count a column's parse failures as Bronze minus Silver non-null values, to avoid reparsing."""
    return [
        CounterSpec(
            bronze[rule.table],
            labels,
            {counter_name: value_counter(bronze, rule.table, rule.column)},
        ),
        CounterSpec(
            silver[rule.table],
            labels,
            {
                counter_name: negate_counter(
                    value_counter(silver, rule.table, rule.column)
                )
            },
        ),
    ]


def validate_parsing_from_silver(
    bronze: Tables,
    silver: Tables,
    rules: Iterable[Rule],
    converted: Collection[TypeParsing],
) -> DataFrame:
    """Like ``validate_parsing``, but reuse the parsed columns written to ``silver`` for the ``converted`` rules."""
    specs = []
    for rule in filter_rules_by_type(TypeParsing, rules):
        df = bronze[rule.table]
        labels = (rule.table, rule.column)
        specs.append(
            CounterSpec(
                df,
                labels,
                {"filled_rows": value_counter(bronze, rule.table, rule.column)},
            )
        )
        if rule in converted:
            specs += build_parse_failure_specs(
                bronze, silver, rule, labels, "invalid_rows"
            )
        else:
            specs.append(CounterSpec(df, labels, {"invalid_rows": rule.violation}))
    return derive(
        compute_counters(specs, "table_name string, column_name string"),
        is_valid=_NO_INVALID_ROWS,
    )


def validate_type_parsing(source_tables: Tables) -> DataFrame:
    """Run ``validate_parsing`` on every declared numeric and boolean column of string-typed source tables."""
    return validate_parsing(source_tables, build_type_rules(source_tables))


def validate_row_counts(
    bronze: Tables, silver: Tables, rules: Iterable[Rule] = RULES
) -> DataFrame:
    """Compare each table's row count before and after cleansing."""
    specs = (
        CounterSpec(layer[rule.table], (rule.table,), {counter_name: COUNT_ALL_ROWS})
        for rule in filter_rules_by_type(RowCount, rules)
        for counter_name, layer in (("bronze_rows", bronze), ("silver_rows", silver))
    )
    return derive(
        compute_counters(specs, "table_name string"),
        is_valid="bronze_rows = silver_rows",
    )


def validate_date_order(silver: Tables, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Count the rows per date range whose end precedes their start, even within the same day."""
    specs = (
        CounterSpec(
            silver[rule.table],
            (rule.table, rule.not_before, rule.column),
            {"invalid_rows": rule.violation},
        )
        for rule in filter_rules_by_type(DateOrder, rules)
    )
    counts = compute_counters(
        specs, "table_name string, start_column string, end_column string"
    )
    return derive(counts, is_valid=_NO_INVALID_ROWS)


def validate_numeric_ranges(silver: Tables, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Count the null or out-of-range rows per bounded column, and how many of those are null."""
    specs = (
        CounterSpec(
            silver[rule.table],
            (rule.table, rule.column, rule.lower, rule.upper),
            {
                "invalid_rows": rule.violation,
                "null_rows": f"{quoted(rule.column)} IS NULL",
            },
        )
        for rule in filter_rules_by_type(NumericRange, rules)
    )
    counts = compute_counters(
        specs,
        "table_name string, column_name string, lower_bound bigint, upper_bound bigint",
    )
    return derive(counts, is_valid=_NO_INVALID_ROWS)


def validate_allowed_values(silver: Tables, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Count the rows per column with a value outside the allowed set, and list those distinct values, sorted."""
    value_rules = filter_rules_by_type(AllowedValues, rules)
    invalid_df = union_all(
        project(
            silver[rule.table].filter(rule.violation),
            position=str(position),
            value=quoted(rule.column),
        )
        for position, rule in enumerate(value_rules)
    )
    violations_by_rule = summarise(
        summarise(invalid_df, "position", "value", held="count(*)"),
        "position",
        invalid_rows="sum(held)",
        invalid_values="sort_array(collect_list(value))",
    )
    labels = [(rule.table, rule.column) for rule in value_rules]
    return derive(
        label_counts(
            violations_by_rule, labels, "table_name string, column_name string"
        ),
        invalid_values="coalesce(invalid_values, array())",
        is_valid=_NO_INVALID_ROWS,
    )


def validate_primary_keys(silver: Tables, rules: Iterable[Rule] = RULES) -> DataFrame:
    """For each primary key, count rows with a null key column and duplicates beyond each key's first row."""
    primary_keys = filter_rules_by_type(PrimaryKey, rules)
    labels = [(rule.table, ", ".join(rule.columns)) for rule in primary_keys]
    counts = label_counts(
        count_keys(silver, primary_keys),
        labels,
        "table_name string, key_columns string",
    )
    return derive(counts, is_valid="null_rows = 0 AND duplicated_rows = 0")


def validate_foreign_keys(silver: Tables, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Count the orphan rows per foreign key. Null keys count as orphans unless the rule allows nulls."""
    foreign_keys = filter_rules_by_type(ForeignKey, rules)
    counts = label_counts(
        count_orphans(silver, foreign_keys),
        [
            (rule.table, rule.column, rule.parent, rule.allow_nulls)
            for rule in foreign_keys
        ],
        "child_table string, child_column string, parent_table string, allow_nulls boolean",
    )
    return derive(counts, is_valid="orphan_rows = 0")


def validate_line_totals(silver: Tables, rule: LineTotal = LINE_TOTAL) -> DataFrame:
    """Return one row with the number of mismatched line totals and the largest difference."""
    counts = summarise(
        silver[rule.table],
        rows_checked="count(*)",
        invalid_rows=f"count_if({rule.violation})",
        maximum_difference=f"CAST(max(abs({rule.difference})) AS decimal(38,4))",
    )
    return derive(counts, is_valid=_NO_INVALID_ROWS)


def validate_weight_sums(silver: Tables, rule: WeightSum) -> DataFrame:
    """Return one row with the number of groups whose weights do not sum to 1, and the min and max sums."""
    group_column = quoted(rule.group)
    weight_sums = summarise(
        silver[rule.table].filter(f"{group_column} IS NOT NULL"),
        group_column,
        weights=total(quoted(rule.column)),
    )
    counts = summarise(
        weight_sums,
        groups_checked="count(*)",
        invalid_groups=f"count_if({beyond('weights - 1', rule.tolerance)})",
        minimum_weight_sum="CAST(min(weights) AS decimal(38,4))",
        maximum_weight_sum="CAST(max(weights) AS decimal(38,4))",
    )
    return derive(counts, is_valid="invalid_groups = 0")


def validate_grade_weights(silver: Tables) -> DataFrame:
    """Run ``validate_weight_sums`` on the assessments of each enrollment."""
    column_renames = {
        "groups_checked": "enrollments_checked",
        "invalid_groups": "invalid_enrollments",
    }
    return validate_weight_sums(silver, GRADE_WEIGHTS).withColumnsRenamed(
        column_renames
    )


def count_keys(silver: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return ``row_count``, ``null_rows`` and ``duplicated_rows`` per primary key, by ``position`` in ``rules``."""
    return count_key_violations(
        {
            position: Key(silver[rule.table], rule.columns)
            for position, rule in index_rules_of_type(PrimaryKey, rules).items()
        }
    )


def count_orphans(silver: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return ``child_rows``, ``null_rows`` and ``orphan_rows`` per foreign key, by ``position`` in ``rules``."""
    nulls_allowed = any_of(
        f"position = {position}"
        for position, rule in index_rules_of_type(ForeignKey, rules).items()
        if rule.allow_nulls
    )
    orphan_rows = f"unmatched_rows + if({nulls_allowed}, 0, null_rows)"
    return derive(
        count_unmatched_rows(links(silver, rules)), orphan_rows=orphan_rows
    ).drop("unmatched_rows")


def links(silver: Tables, rules: Sequence[Rule]) -> dict[int, Link]:
    """Return the child and parent columns of each foreign key, by position in ``rules``."""
    foreign_keys = index_rules_of_type(ForeignKey, rules).items()
    return {
        position: Link(
            silver[rule.table], rule.column, silver[rule.parent], rule.column
        )
        for position, rule in foreign_keys
    }
