"""Tests for key counts, joins, counters and rankings against expected results computed in plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from campuslake.errors import DuplicateKeyError
from campuslake.operators import joins
from campuslake.operators.frames import create_literal_table, merge_summaries
from campuslake.operators.keys import (
    Key,
    Link,
    count_key_violations,
    count_references,
    count_unmatched_rows,
)
from campuslake.operators.ranking import get_most_frequent, rank_distributed, top_k
from campuslake.operators.tally import COUNT_ALL_ROWS, CounterSpec, compute_counters
from campuslake.runtime import session_settings
from tests.helpers import collect_by_key, get_executed_plan, collect_single_row, values


def ids(spark, *id_values):
    return create_literal_table(spark, [(value,) for value in id_values], "id bigint")


def test_key_violation_counts_match_brute_force(spark):
    rng = random.Random(5)
    numbers = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    rows = [
        (rng.choice(numbers), rng.choice([None, "a", "A", ""]), rng.randrange(3))
        for _ in range(900)
    ]
    df = create_literal_table(
        spark, rows, "n bigint, word string, small int"
    ).repartition(4)
    keys = [["n"], ["word"], ["small"], ["word", "n"], ["n", "word"], ["n", "small"]]

    counts = collect_by_key(
        count_key_violations(
            {position: Key(df, key) for position, key in enumerate(keys)}
        ),
        "position",
    )
    for position, key in enumerate(keys):
        key_values = [
            tuple(row[df.columns.index(column)] for column in key) for row in rows
        ]
        expected = (
            len(rows),
            sum(None in value for value in key_values),
            len(key_values) - len(set(key_values)),
        )
        assert (
            values(counts[position], "row_count null_rows duplicated_rows") == expected
        )


def test_foreign_keys_with_mismatched_types_are_compared_as_strings(spark):
    parent_df = create_literal_table(spark, [("1",), (None,)], "id string")
    matches = count_references(
        {0: Link(ids(spark, 1, 9, 9, None), "id", parent_df, "id")}
    ).collect()
    assert {row.value: (row.child_rows, row.has_parent) for row in matches} == {
        "1": (1, True),
        "9": (2, False),
        None: (1, False),
    }


@pytest.mark.parametrize("small_up_to", ["10m", -1])
def test_unmatched_row_counts_are_exact_by_block_and_by_value(spark, small_up_to):
    parent_ids = [None, -(2**63), -1, 0, 1, 63, 64]
    child_id_lists = [
        [0, 0, 63, 64, -1, -(2**63), None],
        [1, 128, 128, 191, -65, None, None],
        [1, 2, 2, 64, 5_000],
        [-2, -1, 2**63 - 1],
    ]
    references = {
        position: Link(ids(spark, *child_ids), "id", ids(spark, *parent_ids), "id")
        for position, child_ids in enumerate(child_id_lists)
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": small_up_to}):
        counts = sorted(map(tuple, count_unmatched_rows(references).collect()))
    assert counts == [
        (
            position,
            len(child_ids),
            child_ids.count(None),
            sum(value not in parent_ids for value in child_ids),
        )
        for position, child_ids in enumerate(child_id_lists)
    ]


def test_checked_lookup_rejects_duplicate_keys_even_if_unmatched(spark):
    assert (
        joins.checked_lookup(
            ids(spark, 1, 1, None), ids(spark, 1, None, None), "id"
        ).count()
        == 3
    )
    with pytest.raises(DuplicateKeyError, match="right"):
        joins.checked_lookup(ids(spark, 1), ids(spark, 1, 2, 2), "id")
    with pytest.raises(DuplicateKeyError, match="left"):
        joins.checked_lookup(ids(spark, 1, 1), ids(spark, 1), "id", "one_to_one")


def test_semi_and_anti_joins_are_complementary(spark):
    left_df = ids(spark, 1, 1, 2, None)
    right_df = ids(spark, 1, 1, None)
    assert [row.id for row in joins.semi_join(left_df, right_df, "id").collect()] == [
        1,
        1,
    ]
    assert {row.id for row in joins.anti_join(left_df, right_df, "id").collect()} == {
        2,
        None,
    }


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_batch_keys_are_broadcast_only_up_to_the_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_KEY_LIMIT", limit)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = joins.filter_by_batch_keys(
            spark.range(10), ids(spark, 4, 4, 7), "id"
        )
        assert sorted(row.id for row in filtered_df.collect()) == [4, 7]
    assert ("Broadcast" in get_executed_plan(filtered_df)) == is_broadcast


def test_counters_share_scans_merge_by_label_and_report_empty_tables(spark):
    range_df, empty_df = spark.range(10), ids(spark)
    specs = [
        CounterSpec(range_df, ("a",), {"rows": COUNT_ALL_ROWS, "other": "id > 6"}),
        CounterSpec(range_df, ("b",), {"other": "nullif(id, 9)"}),
        CounterSpec(ids(spark, 1), ("b",), {"rows": COUNT_ALL_ROWS}),
        CounterSpec(empty_df, ("c",), {"rows": COUNT_ALL_ROWS}),
    ]
    report = compute_counters(specs, "name string")
    assert get_executed_plan(report).count("Range (") == 1
    assert sorted(map(tuple, report.collect())) == [
        ("a", 10, 3),
        ("b", 1, 36),
        ("c", 0, 0),
    ]


def test_single_row_summaries_merge_without_a_join(spark):
    merged_df = merge_summaries(
        [
            spark.range(3).selectExpr("count(*) AS a"),
            ids(spark).selectExpr("max(id) AS b"),
        ]
    )
    assert tuple(collect_single_row(merged_df)) == (3, None)
    assert "Join" not in get_executed_plan(merged_df)


def test_distributed_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "least(id % 9, 2) AS part", "hash(id) AS value", "id"
    )
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, multi_partition_conf):
        ranked_rows = rank_distributed(df, desc("value"), "id", within="part").collect()
    group_counts = Counter()
    assert len(ranked_rows) == 3_000
    for row in sorted(ranked_rows, key=lambda row: (-row.value, row.id)):
        group_counts[row.part] += 1
        assert row.ranking == group_counts[row.part]


def test_ties_are_broken_explicitly(spark):
    assert tuple(
        collect_single_row(
            get_most_frequent(ids(spark, 5, 5, 3, 3, 1, None, None, None), "id")
        )
    ) == (3, 2)
    assert list(
        map(tuple, top_k(ids(spark, 2, None, 7, 5), 2, desc("id")).collect())
    ) == [(1, 7), (2, 5)]
