"""Compute multiple row counters across multiple tables with one scan per table and two small shuffles."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from campuslake.functions.numbers import row_sum
from campuslake.functions.quoting import literal, quoted
from campuslake.operators.frames import (
    label_counts,
    create_literal_table,
    project,
    summarise,
    union_all,
)

Counter = str | int

COUNT_ALL_ROWS = "1"


class CounterSpec(NamedTuple):
    """Counters to compute over ``frame`` for the report row identified by ``labels``.

    A counter is a SQL expression: either a predicate, whose matching rows are counted, or an integer expression,
    which is summed. It may also be an ``int``, a precomputed total that requires no scan.
    """

    frame: DataFrame
    labels: tuple
    counters: Mapping[str, Counter]


class _CounterSlot(NamedTuple):
    """An expression to sum over a DataFrame, with its target report row and column."""

    expression: str
    position: int
    counter: str


def null_cells(df: DataFrame) -> str:
    """Return a counter expression for the null values across all columns."""
    return row_sum(f"{quoted(name)} IS NULL" for name in df.columns)


def negate_counter(counter: Counter) -> Counter:
    """Negate a counter so that it subtracts from the total."""
    return -counter if isinstance(counter, int) else f"-CAST({counter} AS bigint)"


def compute_counters(specs: Iterable[CounterSpec], label_schema: str) -> DataFrame:
    """Return one row per distinct ``labels`` tuple, typed by ``label_schema``, with a column per counter name.

    Specs for the same DataFrame share a scan, and specs with the same labels share an output row. Counters are
    never null, even for empty tables.
    """
    positions: dict[tuple, int] = {}
    slots_by_df: dict[DataFrame, list[_CounterSlot]] = {}
    precomputed: list[tuple[int, str, int]] = []
    column_exprs: dict[str, str] = {}
    for spec in specs:
        position = positions.setdefault(spec.labels, len(positions))
        for counter, expression in spec.counters.items():
            if isinstance(expression, int):
                precomputed.append((position, counter, expression))
            else:
                slots_by_df.setdefault(spec.frame, []).append(
                    _CounterSlot(expression, position, counter)
                )
            column_exprs[counter] = f"if(counter = {literal(counter)}, amount, 0)"
    total_dfs = [_sum_slots(slots_by_df)] if slots_by_df else []
    if precomputed:
        total_dfs.append(
            create_literal_table(
                spec.frame.sparkSession,
                precomputed,
                "position int, counter string, amount bigint",
            )
        )
    return label_counts(
        project(union_all(total_dfs), "position", **column_exprs),
        list(positions),
        label_schema,
    )


def _sum_slots(slots_by_df: Mapping[DataFrame, list[_CounterSlot]]) -> DataFrame:
    """Return the ``position``, ``counter`` and summed ``amount`` for each slot.

    The DataFrames are unioned first so that a single aggregation covers all of them.
    """
    projected_dfs, targets = [], []
    for scan_id, (df, slots) in enumerate(slots_by_df.items()):
        slot_exprs = {
            f"slot_{index}": f"CAST({slot.expression} AS bigint)"
            for index, slot in enumerate(slots)
        }
        projected_dfs.append(project(df, scan=str(scan_id), **slot_exprs))
        targets.append(
            [
                f"({slot.position} AS position, {literal(slot.counter)} AS counter)"
                for slot in slots
            ]
        )

    sums_sql = ", ".join(
        f"sum(slot_{index})" for index in range(max(map(len, targets)))
    )
    per_scan_df = summarise(union_all(projected_dfs), "scan", sums=f"array({sums_sql})")
    targets_sql = ", ".join(
        f"array({', '.join(scan_targets)})" for scan_targets in targets
    )
    per_slot_df = per_scan_df.selectExpr(
        "sums", f"posexplode(array({targets_sql})[scan]) AS (place, target)"
    )
    return project(per_slot_df, "target.*", amount="sums[place]")
