"""Exact counts of duplicate keys and orphaned foreign keys.

Both use aggregations rather than joins or windows: each task partially aggregates its own rows, so even a key that
accounts for a third of a table shuffles only one row per task. Keys of the same type share a shuffle, and results
are identified by the ``position`` the caller assigned to them.

Integer keys are encoded as bitmaps, with one block per 64 consecutive values and one bit per value. Sequential ids
shrink up to 64-fold before the shuffle, and sparse ids produce no more rows than they would without the encoding.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campuslake.functions.logic import any_of
from campuslake.functions.quoting import quoted
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.skew import is_broadcastable
from campuslake.runtime import materialise

COPY_COUNT_COLUMN = "_copies"

# Limits the broadcast hash table to about 10 MB per reference.
BROADCAST_BLOCK_LIMIT = 200_000

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


class Key(NamedTuple):
    """The columns expected to uniquely identify each row of a DataFrame."""

    frame: DataFrame
    columns: Sequence[str]

    @classmethod
    def of_join(cls, df: DataFrame, column: str) -> "Key":
        """Create a join key. Nulls never match in a join, so they are excluded and do not count as duplicates."""
        return cls(df.filter(f"{quoted(column)} IS NOT NULL"), [column])


class Link(NamedTuple):
    """A foreign key from a column of ``child`` to a column of ``parent``."""

    child: DataFrame
    child_column: str
    parent: DataFrame
    parent_column: str

    @property
    def kind(self) -> str:
        """The data type used to compare the two columns: their shared type, or string if they differ."""
        child_type = dict(self.child.dtypes)[self.child_column]
        return (
            child_type
            if child_type == dict(self.parent.dtypes)[self.parent_column]
            else "string"
        )

    @property
    def sides(self) -> list[tuple[DataFrame, str, bool]]:
        """A ``(df, quoted_column, is_child)`` tuple for each side, child first."""
        return [
            (self.child, quoted(self.child_column), True),
            (self.parent, quoted(self.parent_column), False),
        ]


def count_key_violations(keys: Mapping[int, Key]) -> DataFrame:
    """Return ``row_count``, ``null_rows`` and ``duplicated_rows`` by ``position``. Empty DataFrames yield no row.

    A row counts as null if any key column is null. Every row after the first for a key counts as a duplicate,
    with nulls treated as equal.
    """
    dfs_by_type = defaultdict(list)
    for position, (df, columns) in keys.items():
        key_types = tuple(dict(df.dtypes)[column] for column in columns)
        key_parts, bit_mask = [quoted(column) for column in columns], "1L"
        if key_types[-1] in _INTEGRAL_TYPES:
            key_parts[-1], bit_mask = _block_index_expr(key_parts[-1]), _bit_mask_expr(
                key_parts[-1]
            )
        aliased_parts = {f"part_{index}": part for index, part in enumerate(key_parts)}
        dfs_by_type[key_types].append(
            project(df, position=str(position), bit=bit_mask, **aliased_parts)
        )

    block_dfs = []
    for key_types, dfs in dfs_by_type.items():
        key_parts = [f"part_{index}" for index in range(len(key_types))]
        grouped_df = summarise(
            union_all(dfs), "position", *key_parts, held="count(*)", bits="bit_or(bit)"
        )
        has_null = any_of(f"{part} IS NULL" for part in key_parts)
        block_dfs.append(
            project(grouped_df, "position", "held", "bits", has_null=has_null)
        )
    return summarise(
        union_all(block_dfs),
        "position",
        row_count="sum(held)",
        null_rows="sum(if(has_null, held, 0))",
        duplicated_rows="sum(held - bit_count(bits))",
    )


def count_duplicate_keys(keys: Mapping[str, Key]) -> dict[str, int]:
    """Return the duplicate row count of each non-unique key by name, in one job. Nulls are treated as equal."""
    if not keys:
        return {}
    names = list(keys)
    violations = (
        count_key_violations(dict(enumerate(keys.values())))
        .filter("duplicated_rows > 0")
        .collect()
    )
    return {names[row.position]: row.duplicated_rows for row in sorted(violations)}


def deduplicate_with_counts(df: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Return distinct rows with their counts in ``COPY_COUNT_COLUMN``. Rows known to be unique are not shuffled."""
    if may_repeat:
        return summarise(
            df, *map(quoted, df.columns), **{COPY_COUNT_COLUMN: "count(*)"}
        )
    return derive(df, **{COPY_COUNT_COLUMN: "1L"})


def count_references(references: Mapping[int, Link]) -> DataFrame:
    """Return one row per ``position`` and foreign key value, including null.

    ``value`` is the key cast to string, ``child_rows`` is its frequency, and ``has_parent`` indicates whether it
    exists in the parent table. Null is flagged by ``is_null`` and never has a parent.
    """
    refs_by_type = defaultdict(dict)
    for position, ref in references.items():
        refs_by_type[ref.kind][position] = ref

    count_dfs = []
    for key_type, same_type_refs in refs_by_type.items():
        grouped_df = summarise(
            _stack_reference_values(same_type_refs, key_type),
            "position",
            "value",
            child_rows="count_if(is_child)",
            has_parent="value IS NOT NULL AND bool_or(NOT is_child)",
        )
        count_dfs.append(
            derive(grouped_df, is_null="value IS NULL", value="string(value)")
        )
    return union_all(count_dfs).filter("child_rows > 0")


def count_unmatched_rows(references: Mapping[int, Link]) -> DataFrame:
    """Return ``child_rows``, ``null_rows`` and ``unmatched_rows`` (non-null orphans) by ``position``.

    Integer foreign keys in large child tables are compared by bitmap block, and all others by value.
    """
    bitmap_refs = {
        pos: ref
        for pos, ref in references.items()
        if ref.kind in _INTEGRAL_TYPES and not is_broadcastable(ref.child)
    }
    value_refs = {
        position: ref
        for position, ref in references.items()
        if position not in bitmap_refs
    }
    count_dfs = (
        [_aggregate_reference_counts(count_references(value_refs))]
        if value_refs
        else []
    )
    if bitmap_refs:
        count_dfs.append(_count_unmatched_by_block(bitmap_refs))
    return union_all(count_dfs)


def _count_unmatched_by_block(references: Mapping[int, Link]) -> DataFrame:
    """Count unmatched rows using bitmap blocks. Only rows in partially matched blocks need to be recounted."""
    encoded_df = derive(
        _stack_reference_values(references, "bigint"),
        block=_block_index_expr("value"),
        bit=_bit_mask_expr("value"),
    )
    child_bitmap = "bit_or(if(is_child, bit, 0))"
    parent_bitmap = "bit_or(if(is_child, 0, bit))"
    blocks_df = summarise(
        encoded_df,
        "position",
        "block",
        child_rows="count_if(is_child)",
        is_null="block IS NULL",
        has_parent=f"({child_bitmap} & {parent_bitmap}) != 0",
        missing=f"{child_bitmap} & ~{parent_bitmap}",
    )
    # Fully matched and fully unmatched blocks get a null block index, so they aggregate to one row per reference.
    classified_df = derive(
        blocks_df, block="if(has_parent AND missing != 0, block, NULL)"
    )
    totals_df = materialise(
        _aggregate_reference_counts(classified_df, "block", missing="max(missing)")
    )
    partial_blocks_df = totals_df.filter("block IS NOT NULL").select(
        "position", "block", "missing"
    )

    count_dfs = [totals_df]
    for position, n_blocks in summarise(
        partial_blocks_df, "position", n="count(*)"
    ).collect():
        child_df, column, _ = references[position].sides[0]
        masks_df = partial_blocks_df.filter(f"position = {position}")
        child_bits_df = project(
            child_df,
            block=_block_index_expr(column),
            bit=_bit_mask_expr(column),
            unmatched_rows="1L",
        )
        if n_blocks <= BROADCAST_BLOCK_LIMIT:
            masks_df = broadcast(masks_df)
        else:
            child_bits_df = summarise(
                child_bits_df, "block", "bit", unmatched_rows="count(*)"
            )
        count_dfs.append(
            child_bits_df.join(masks_df, "block")
            .filter("bit & missing != 0")
            .select("position", "unmatched_rows")
        )
    sum_exprs = {
        name: f"sum({name})" for name in ("child_rows", "null_rows", "unmatched_rows")
    }
    return summarise(union_all(count_dfs), "position", **sum_exprs)


def _stack_reference_values(references: Mapping[int, Link], kind: str) -> DataFrame:
    """Unpivot all child and parent keys into ``value``, scanning each table once across all references."""
    stack_args_by_df = defaultdict(list)
    for position, ref in references.items():
        for df, column, is_child in ref.sides:
            stack_args_by_df[df].append(
                f"{position}, CAST({column} AS {kind}), {is_child}"
            )
    return union_all(
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, value, is_child)"
        )
        for df, stack_args in stack_args_by_df.items()
    )


def _aggregate_reference_counts(
    counts_df: DataFrame, *by: str, **extra_aggs: str
) -> DataFrame:
    return summarise(
        counts_df,
        "position",
        *by,
        child_rows="sum(child_rows)",
        null_rows="sum(if(is_null, child_rows, 0))",
        unmatched_rows="sum(if(is_null OR has_parent, 0, child_rows))",
        **extra_aggs,
    )


def _block_index_expr(key_expr: str) -> str:
    return f"shiftright(CAST({key_expr} AS bigint), 6)"


def _bit_mask_expr(key_expr: str) -> str:
    return f"shiftleft(1L, CAST(coalesce({key_expr}, 0) & 63 AS int))"
