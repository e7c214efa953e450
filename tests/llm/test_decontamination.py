"""Tests for benchmark overlap detection against a brute-force comparison of all alignments."""

import re
from collections import defaultdict
from itertools import combinations

import pytest

from campuslake.llm import decontamination, queries
from campuslake.llm.decontamination import SpacedSeeds
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    generate_words,
    read_dataset_columns,
    table,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenise(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(docs, items):
    for doc_id, text in set(docs):
        for item_id, item_words in (
            (item_id, tokenise(item_text)) for item_id, item_text in set(items)
        ):
            diagonals = defaultdict(list)
            for doc_pos, word in enumerate(tokenise(text)):
                for item_pos in (
                    pos for pos, item_word in enumerate(item_words) if item_word == word
                ):
                    diagonals[doc_pos - item_pos].append(doc_pos)
            windows = [
                [pos for pos in diagonal if start <= pos < start + 13]
                for diagonal in diagonals.values()
                for start in diagonal
            ]
            if len(item_words) >= 8 and (
                hits := [
                    window
                    for window in windows
                    if len(window) >= min(11, len(item_words))
                ]
            ):
                yield doc_id, item_id, min(map(min, hits)), max(map(max, hits)), max(
                    map(len, hits)
                )


def test_detects_overlaps_with_up_to_two_substitutions_but_not_three(spark, draw):
    item_words = generate_words(draw, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if pos in positions else word for pos, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    overlaps_df = decontamination.find_overlaps(
        table(spark, enumerate(texts)),
        table(spark, [(1, " ".join(item_words))], ITEM_SCHEMA),
    )
    expected = {
        doc_id: 13 - len(positions)
        for doc_id, positions in enumerate(substitutions)
        if len(positions) <= 2
    }
    assert {row.doc_id: row.matching_words for row in overlaps_df.collect()} == expected


def test_overlaps_match_brute_force_across_benchmark_blocks(spark, draw):
    passages = [generate_words(draw, length) for length in (7, 8, 10, 12, 30, 150)]
    texts = [
        " ".join(generate_words(draw, 20_000) + passages[4]),
        ", ".join(passages[1]).upper(),
    ]
    for _ in range(200):
        passage = draw.choice(passages)
        excerpt = passage[draw.randrange(max(1, len(passage) - 10)) :][
            : draw.randint(8, 25)
        ]
        mutated = ["other" if draw.random() < 0.1 else word for word in excerpt]
        texts.append(
            " ".join(
                generate_words(draw, draw.randint(0, 3))
                + mutated
                + generate_words(draw, draw.randint(0, 3))
            )
        )
    docs = with_edge_case_rows(texts)
    items = with_edge_case_rows([" ".join(passage) for passage in passages])
    overlaps_df = decontamination.find_overlaps(
        table(spark, docs), table(spark, items, ITEM_SCHEMA), block_words=100
    )
    assert_same_rows(overlaps_df.collect(), brute_force_overlaps(docs, items))


def test_rejects_seed_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("11111",))


def test_preserves_clean_rows_and_columns_and_handles_empty_inputs(spark, draw):
    item_text = " ".join(generate_words(draw, 20))
    docs_df = table(
        spark,
        [
            (1, f"See: {item_text}!"),
            (None, item_text),
            (2, "clean"),
            (2, "clean"),
            (None, "clean"),
            (3, None),
        ],
    )
    benchmark_df = table(spark, [(1, item_text)], ITEM_SCHEMA)
    empty_benchmark_df = table(spark, [], ITEM_SCHEMA)
    clean_df = docs_df.filter("text IS NULL OR text = 'clean'")
    assert_same_rows(
        decontamination.decontaminate(docs_df, benchmark_df).collect(),
        clean_df.collect(),
    )
    assert_same_rows(
        decontamination.decontaminate(docs_df, empty_benchmark_df).collect(),
        docs_df.collect(),
    )
    assert decontamination.find_overlaps(table(spark, []), benchmark_df).collect() == []


def test_query_finds_documents_containing_benchmark_items(spark, extract):
    actual = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_overlaps(spark, str(extract)).collect()
    }
    items = read_dataset_columns(extract, "benchmark", "item_id", "text")
    docs = read_dataset_columns(extract, "documents", "doc_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in items
        if item_text in text
    }
    flagged_docs = [doc for doc in docs if doc[0] in dict(actual)]
    assert exact_matches and exact_matches <= actual == {
        row[:2] for row in brute_force_overlaps(flagged_docs, items)
    }
