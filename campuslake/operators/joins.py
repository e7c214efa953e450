"""Skew-resistant joins that preserve the grain of their left side.

Two patterns cover every mart. For one-to-many joins, child rows are aggregated by parent key before ``attach_summary``
joins them, so partial aggregation reduces hot keys within each task. For many-to-one joins, ``lookup`` salts hot keys.
"""

from itertools import pairwise
from math import ceil
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from campuslake.errors import DuplicateKeyError
from campuslake.functions.quoting import literal, quoted
from campuslake.operators import skew
from campuslake.operators.frames import derive, summarise
from campuslake.operators.keys import Key, count_duplicate_keys

Cardinality = Literal["many_to_one", "one_to_one"]
JoinType = Literal["left", "inner", "left_semi", "left_anti"]

# Limits the broadcast hash table to about 100 MB for 64-bit IDs.
BROADCAST_KEY_LIMIT = 2_000_000

# The number of equal-width buckets for a batch's keys, and the maximum number of range filters derived from them.
KEY_BUCKETS = 4_096
MAX_KEY_RANGES = 16

# The target row count per task in a bounded lookup, and the multiple of it that a key may reach before it is salted.
ROWS_PER_TASK = 400_000
SPLITS_PER_KEY = 4


def lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: JoinType = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to a dimension. By default, null or unmatched keys get null dimension columns.

    If either side is broadcastable, this is a plain join and broadcasting is left to Spark. Otherwise a quick scan of
    the key column first detects hot keys, which are salted to spread their rows across the cluster. If ``rows`` is
    expensive to compute, pass a cheaper DataFrame with the same hot keys as ``keys_like``.
    """
    if not skew.is_broadcastable(dim_df) and not skew.is_broadcastable(rows):
        if hot_keys := skew.hot_keys(
            rows if keys_like is None else keys_like,
            key,
            skew.get_join_key_type(rows, dim_df, key),
        ):
            rows, dim_df = skew.add_salt(rows, dim_df, key, hot_keys)
            return rows.join(dim_df, [key, skew.SALT_COLUMN], how).drop(
                skew.SALT_COLUMN
            )
    return rows.join(dim_df, key, how)


def bounded_lookup(
    rows: DataFrame, dim_df: DataFrame, key: str, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Run a left ``lookup`` that bounds partition size by scaling the partition count with the row count.

    Use it when the join task also keeps per-row state, such as for a distinct count of the key. Adaptive query
    execution cannot account for that: it uses compressed shuffle size and only coalesces the session's partitions.

    Sizing triggers a count of ``keys_like`` if given, otherwise of ``rows``. If the inputs are repartitioned, the
    result includes ``skew.SALT_COLUMN``, which lets ``bounded_summarise`` reuse the partitioning.
    """
    probe_df = rows if keys_like is None else keys_like
    num_tasks = (
        0
        if skew.is_broadcastable(dim_df) or skew.is_broadcastable(rows)
        else ceil(probe_df.count() / ROWS_PER_TASK)
    )
    if num_tasks <= min(
        rows.sparkSession.sparkContext.defaultParallelism,
        skew.get_shuffle_partitions(rows),
    ):
        return lookup(rows, dim_df, key, keys_like=keys_like)
    join_keys = [key]
    if hot_keys := skew.hot_keys(
        probe_df,
        key,
        skew.get_join_key_type(rows, dim_df, key),
        num_tasks // SPLITS_PER_KEY,
    ):
        rows, dim_df = skew.add_salt(rows, dim_df, key, hot_keys, num_tasks)
        join_keys.append(skew.SALT_COLUMN)
    rows, dim_df = (
        df.repartition(num_tasks, *map(quoted, join_keys)) for df in (rows, dim_df)
    )
    joined_df = rows.join(dim_df, join_keys, "left")
    return (
        joined_df
        if hot_keys
        else derive(joined_df, **{skew.SALT_COLUMN: str(skew.UNSALTED)})
    )


def bounded_summarise(
    rows: DataFrame, key: str, /, *by: str, **aggregates: str
) -> DataFrame:
    """Aggregate like ``summarise``, computing ``count(DISTINCT <key>)`` without a shuffle or hash table of all keys.

    After a ``bounded_lookup`` on the key, each task sorts its partition and counts the first row per key and group.
    Only the few hot keys, which span many partitions, are shuffled again. Input without a salt column falls back to
    ``summarise``.
    """
    if skew.SALT_COLUMN not in rows.columns:
        return summarise(rows, *by, **aggregates)
    key_col = quoted(key)
    is_hot = f"{skew.SALT_COLUMN} != {skew.UNSALTED}"
    partition_cols = ", ".join(map(quoted, (key, skew.SALT_COLUMN, *by)))
    ranked_df = derive(
        rows,
        _place=f"row_number() OVER (PARTITION BY {partition_cols} ORDER BY {key_col})",
    )
    count_expr = f"(count(if(_place > 1 OR {is_hot}, NULL, {key_col})) + count(DISTINCT if({is_hot}, {key_col}, NULL)))"
    rewritten_exprs = {
        name: expr.replace(f"count(DISTINCT {key})", count_expr)
        for name, expr in aggregates.items()
    }
    return summarise(ranked_df, *by, **rewritten_exprs)


def checked_lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    key: str,
    cardinality: Cardinality = "many_to_one",
) -> DataFrame:
    """Run a ``lookup``, first raising if duplicate join keys violate ``cardinality``, even if they are unmatched."""
    unique_keys = {"right": Key.of_join(dim_df, key)}
    if cardinality == "one_to_one":
        unique_keys["left"] = Key.of_join(rows, key)
    if duplicate_counts := count_duplicate_keys(unique_keys):
        details = ", ".join(
            f"{count} surplus row(s) on the {side}"
            for side, count in duplicate_counts.items()
        )
        raise DuplicateKeyError(f"The join on {key} is not {cardinality}: {details}")
    return lookup(rows, dim_df, key)


def attach_summary(
    parents: DataFrame,
    summary_df: DataFrame,
    key: str,
    *,
    nullable: tuple[str, ...] = (),
) -> DataFrame:
    """Left join a one-row-per-key summary of child rows. Null aggregates become 0 unless listed in ``nullable``."""
    defaults = {
        name: f"coalesce({quoted(name)}, 0)"
        for name in summary_df.columns
        if name not in (key, *nullable)
    }
    return derive(parents.join(summary_df, key, "left"), **defaults)


def semi_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key has a match in ``others``."""
    return lookup(rows, others.select(key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or has no match in ``others``."""
    return lookup(rows, others.select(key).distinct(), key, "left_anti")


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table, unique by key, to the keys present in a batch of changes.

    Key statistics are collected from the batch first. Range filters let the scan skip files outside the batch's key
    ranges, including those between the newest IDs and a late-arriving or outlier ID. The keys of a small batch are
    broadcast to avoid shuffling the table.
    """
    keys = batch.select(key).dropna()
    key_count, min_key, max_key = keys.agg(F.count(key), F.min(key), F.max(key)).first()
    ranges = [(min_key, max_key)]
    if isinstance(min_key, int) and not skew.is_broadcastable(table):
        ranges = _find_covering_ranges(
            keys, quoted(key), (max_key - min_key) // KEY_BUCKETS + 1
        )
    predicates = (
        f"{quoted(key)} BETWEEN {literal(low)} AND {literal(high)}"
        for low, high in ranges
    )
    filtered_df = table.filter(" OR ".join(predicates))
    return filtered_df.join(
        broadcast(keys) if key_count <= BROADCAST_KEY_LIMIT else keys.distinct(),
        key,
        "left_semi",
    )


def _find_covering_ranges(
    keys: DataFrame, key: str, bucket_width: int
) -> list[tuple[int, int]]:
    """Return up to ``MAX_KEY_RANGES`` ranges that cover all keys, excluding the widest gaps between them."""
    bucketed_df = derive(keys, _stretch=f"{key} div {bucket_width}L")
    ranges = sorted(
        row[1:]
        for row in summarise(
            bucketed_df, "_stretch", low=f"min({key})", high=f"max({key})"
        ).collect()
    )
    gaps = [
        (prev_range[1], next_range[0]) for prev_range, next_range in pairwise(ranges)
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_KEY_RANGES - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
