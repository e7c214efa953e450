"""Tests for repeated passage removal against a brute-force count of all sliding windows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campuslake.llm import queries, repeats, suffixes
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    generate_words,
    read_dataset_columns,
    table,
    with_edge_case_rows,
)


def brute_force_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                repeat_mask[pos : pos + window] = b"x" * window
        retained = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], retained


def assert_repeats_match_reference(spark, rows, window, **options):
    results = repeats.remove_repeats(table(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    ]
    assert_same_rows(actual, brute_force_repeats(rows, window))


def brute_force_passages(rows, ngram_size):
    tokenized_texts = [tuple((text or "").encode().lower().split()) for _, text in rows]
    ngram_counts = Counter(
        words[pos : pos + ngram_size]
        for words in tokenized_texts
        for pos in range(len(words) - ngram_size + 1)
    )
    for words in tokenized_texts:
        repeat_mask = bytearray(len(words))
        for pos in range(len(words) - ngram_size + 1):
            if ngram_counts[words[pos : pos + ngram_size]] > 1:
                repeat_mask[pos : pos + ngram_size] = b"x" * ngram_size
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def assert_repeats_and_passages_match_reference(
    spark, rows, window, ngram_size, **options
):
    results = repeats.remove_repeats(
        table(spark, rows), window, passage_words=ngram_size, **options
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            list(map(tuple, row.removed)),
            bytes(row.kept),
            list(map(tuple, row.passages)),
        )
        for row in results
    ]
    expected = zip(
        brute_force_repeats(rows, window), brute_force_passages(rows, ngram_size)
    )
    assert_same_rows(
        actual, [(*repeat_row, passages) for repeat_row, passages in expected]
    )


@settings(deadline=None, database=None)
@given(st.text("ab\x00", max_size=80), st.integers(1, 20))
def test_tied_suffixes_at_full_depth_match_repeated_windows(text, depth):
    data = text.encode()
    starts = np.arange(max(0, len(text) - depth + 1))
    window_counts = Counter(data[pos : pos + depth] for pos in starts)
    tied_starts = suffixes.find_tied_suffixes(
        data, starts, np.zeros_like(starts), depth
    )
    assert sorted(tied_starts) == [
        pos for pos in starts if window_counts[data[pos : pos + depth]] > 1
    ]


def test_identical_windows_share_anchor_offset_across_chunks(draw, monkeypatch):
    monkeypatch.setattr(suffixes, "WINDOWS_AT_ONCE", 97)
    text = bytes(draw.choices(b"ab", k=5000))
    offsets = {}
    visited = []
    for start, num_windows, anchor in suffixes.find_anchored_runs(text, 13):
        for pos in range(start, start + num_windows):
            assert (
                offsets.setdefault(text[pos : pos + 13], anchor - pos) == anchor - pos
            )
            visited.append(pos)
    assert visited == list(range(len(text) - 12))


def test_removes_repeated_passages_of_at_least_400_bytes(spark, draw):
    def generate_unique_text(num_words):
        return " ".join(generate_words(draw, num_words))

    passages = [
        "".join(draw.choices("abcdefgh ", k=length)) for length in (399, 400, 401, 1500)
    ]
    texts = [
        f"{generate_unique_text(60)}{delimiter}{passage}{delimiter}{generate_unique_text(60)}"
        for passage in passages
        for delimiter in "123"
    ]
    text_to_split = "".join(draw.choices("xyz", k=600))
    texts += [
        text_to_split,
        text_to_split[:300],
        text_to_split[300:],
        "a" * 400,
        "b" * 401,
        "period " * 3000,
        generate_unique_text(30_000) + passages[3],
    ]
    assert_repeats_match_reference(
        spark,
        with_edge_case_rows(
            [generate_unique_text(90), generate_unique_text(90), *texts]
        ),
        400,
    )


@pytest.mark.parametrize("window", [1, 9, 24])
def test_splitting_skewed_buckets_preserves_results(spark, draw, large_tables, window):
    def generate_noise():
        return "".join(draw.choices("ab", k=draw.randint(0, 30)))

    texts = [
        generate_noise() + "a hot passage here" + generate_noise() for _ in range(150)
    ]
    assert_repeats_match_reference(
        spark, with_edge_case_rows(texts), window, bucket_runs=3
    )


def test_empty_input_returns_no_rows(spark):
    assert_repeats_match_reference(spark, [], 400)


def test_reports_repeated_passages_of_at_least_50_words_regardless_of_byte_length(
    spark, draw
):
    passages = [
        [word[:3] for word in generate_words(draw, length)]
        for length in (49, 50, 51, 200)
    ]
    texts = [
        sep.join([*generate_words(draw, 30), *words, *generate_words(draw, 30)])
        for words in passages
        for sep in (" ", "\r\n")
    ]
    words_to_split = generate_words(draw, 80)
    texts += [
        " ".join(words_to_split),
        " ".join(words_to_split[:40]),
        " ".join(words_to_split[40:]),
        "a " * 50,
        "b B " * 26,
        "c" * 401,
    ]
    assert_repeats_and_passages_match_reference(
        spark,
        with_edge_case_rows([" ".join(generate_words(draw, 90)), "short", *texts]),
        400,
        50,
    )


def test_splitting_skewed_word_buckets_preserves_passages(spark, draw, large_tables):
    def generate_noise():
        return " ".join(draw.choices(["a", "bé"], k=draw.randint(0, 30)))

    texts = [
        f"{generate_noise()} a hot passage of seven words here {generate_noise()}"
        for _ in range(150)
    ]
    assert_repeats_and_passages_match_reference(
        spark, with_edge_case_rows(texts), 400, 17, bucket_runs=3
    )


def test_empty_input_returns_no_passages(spark):
    assert_repeats_and_passages_match_reference(spark, [], 400, 50)


def test_query_hashes_retained_text(spark, data_root):
    extract_dir = data_root / "sf0.001"
    rows = read_dataset_columns(extract_dir, "documents", "doc_id", "text")
    passage_word_counts = (
        sum(end - start for start, end in passages)
        for passages in brute_force_passages(rows, 50)
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            word_count,
        )
        for (doc_id, n_bytes, spans, retained), word_count in zip(
            brute_force_repeats(rows, 400), passage_word_counts
        )
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(extract_dir)).collect(), expected
    )
