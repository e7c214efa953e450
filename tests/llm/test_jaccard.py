"""Tests for near-duplicate clustering against a brute-force comparison of all pairs."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from campuslake.llm import jaccard, pigeonhole, queries
from campuslake.llm.pigeonhole import JaccardThreshold
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    generate_words,
    read_dataset_columns,
    table,
    with_edge_case_rows,
)


def brute_force_similar_pairs(rows, similarity):
    """Return each row's shingle set, the minimum id with that set, and all similar pairs with their Jaccard scores."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - similarity.width + 1)) if words else ()
        shingle_sets.append(
            frozenset(
                b" ".join(words[start : start + similarity.width]) for start in starts
            )
        )
    pairs = []
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            union_size := len(left) + len(right) - overlap
        ):
            pairs.append((i, j, overlap / union_size))
    return (
        shingle_sets,
        get_min_id_per_group(
            rows, [shingles or index for index, shingles in enumerate(shingle_sets)]
        ),
        pairs,
    )


def get_min_id_per_group(rows, groups):
    ids_by_group = defaultdict(set)
    for (doc_id, _), group in zip(rows, groups):
        ids_by_group[group] |= {doc_id} - {None}
    return [min(ids_by_group[group], default=None) for group in groups]


def brute_force_clusters(rows, similarity=JaccardThreshold()):
    shingle_sets, canonical_ids, pairs = brute_force_similar_pairs(rows, similarity)
    groups = list(range(len(rows)))
    for i, j, _ in pairs:
        groups = [groups[j] if group == groups[i] else group for group in groups]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            get_min_id_per_group(rows, groups),
            canonical_ids,
        )
    )


def assert_all_pairs(spark, rows, similarity):
    _, canonical_ids, pairs = brute_force_similar_pairs(rows, similarity)
    expected = {
        (*sorted((canonical_ids[i], canonical_ids[j])), score)
        for i, j, score in pairs
        if score < 1
    }
    assert_same_rows(
        jaccard.find_similar_pairs(
            table(spark, rows), similarity, block_shingles=900
        ).collect(),
        expected,
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def generate_near_duplicate_texts(rng):
    """Generate near duplicates spanning the threshold and size bands, a sliding-window chain, and templated texts."""
    texts = []
    for length in (8, 20, 35, 68, 130, 400):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(25)
        ]
    chain_words = generate_words(rng, 300)
    template = generate_words(rng, 60)
    texts += [chain_words[start : start + 74] for start in range(0, 200, 10)]
    texts += [template + generate_words(rng, rng.randint(4, 30)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_clusters_match_brute_force_across_many_blocks(spark, draw, large_tables):
    rows = with_edge_case_rows(generate_near_duplicate_texts(draw))
    assert_same_rows(
        jaccard.find_connected_components(
            table(spark, rows), block_shingles=500
        ).collect(),
        brute_force_clusters(rows),
    )


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_finds_all_similar_pairs_when_every_token_is_frequent(spark, draw, percent):
    vocabulary = generate_words(draw, 14 if percent > 50 else 90)
    rows = list(
        enumerate(
            " ".join(draw.sample(vocabulary, draw.randint(1, 11))) for _ in range(300)
        )
    )
    similarity = JaccardThreshold(percent, width=1)
    assert_same_rows(
        jaccard.find_connected_components(table(spark, rows), similarity).collect(),
        brute_force_clusters(rows, similarity),
    )
    assert_all_pairs(spark, rows, similarity)


def test_returns_each_similar_pair_of_distinct_shingle_sets_once(spark, draw):
    assert_all_pairs(
        spark,
        with_edge_case_rows(generate_near_duplicate_texts(draw)),
        JaccardThreshold(),
    )


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    spark, draw
):
    long_doc = generate_words(draw, 60_000)
    texts = [
        "a b c d e f g",
        "A\tB c\n\nd e f g h",
        "é",
        "É",
        "x y",
        "x y",
        " ".join(long_doc),
        " ".join(long_doc[9000:]),
    ]
    actual = (
        jaccard.find_connected_components(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 5, 6, 6]


def test_allocates_credits_to_lowest_cost_posting_lists():
    credits = pigeonhole.allocate_credits(
        np.array([900, 0, 3, 1]), np.array([0, 2, 50, 1]), 5
    )
    assert credits.tolist() == [0, 2, 1, 2]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark, draw):
    words = generate_words(draw, 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[1:])
    docs_df = table(
        spark,
        [
            (5, text),
            (3, near_duplicate),
            (3, near_duplicate),
            (None, text),
            (8, None),
            (9, ""),
            (7, "other"),
        ],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (doc_id, expected_text, "extra")
        for doc_id, expected_text in [
            (3, near_duplicate),
            (7, "other"),
            (8, None),
            (9, ""),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_connected_components(table(spark, [])).collect() == []


def test_query_matches_brute_force_clusters(spark, extract):
    expected = brute_force_clusters(
        read_dataset_columns(extract, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(extract)).collect(), expected
    )
