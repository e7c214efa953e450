"""Tests for BPE encoding and decoding against the tokenizers library and a naive merge implementation."""

import hashlib
import os
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from campuslake.llm import queries, tokenization
from campuslake.llm.bpe import PrefixEncoder
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    generate_words,
    read_dataset_columns,
    table,
    with_edge_case_rows,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = (
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "İ",
    "ΑΣ",
    "é",
    "aaa",
    "½²",
    "!!",
)


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def pair(name):
    return tokenization.Codec(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    ), Tokenizer.from_file(get_tokenizer_path(name))


def round_trip_with_library(name, text):
    reference_tokenizer = pair(name)[1]
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_library(name, texts):
    codec = pair(name)[0]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        round_trip_with_library(name, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(10))
def test_prefix_encoder_matches_naive_bpe_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 40:
        if (
            len(merged := "".join(merge := tuple(rng.choices(tokens, k=2)))) < 7
            and merged not in tokens
        ):
            tokens.append(merged)
            merges.append(merge)
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for _ in range(300):
        symbols = rng.choices("aabc", k=rng.randint(0, 25))
        word = "".join(symbols)
        while candidates := [
            (merges.index(bigram), pos)
            for pos, bigram in enumerate(pairwise(symbols))
            if bigram in merges
        ]:
            pos = min(candidates)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        assert [tokens[token_id] for token_id in encoder.encode([word])[0]] == symbols


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.text(max_size=6) | st.sampled_from(EDGE_CASE_STRINGS), max_size=10
        ).map("".join),
        max_size=5,
    )
)
def test_matches_library_on_arbitrary_text(name, texts):
    assert_matches_library(name, texts)


def test_matches_library_on_latin_characters():
    assert_matches_library(
        WORD_BPE, [f"{c} a{c}b 1{c}! {c}{c}'s" for c in map(chr, range(0x300))]
    )


def test_encodes_edge_case_rows_and_long_word_without_truncation(spark, draw):
    rows = with_edge_case_rows(
        [
            "Don't stop<|startoftext|>now",
            "ab" * 100_000,
            " ".join(generate_words(draw, 20_000)),
        ]
    )
    actual = tokenization.round_trip(table(spark, rows)).collect()
    assert_same_rows(
        actual,
        [(doc_id, *round_trip_with_library(WORD_BPE, text)) for doc_id, text in rows],
    )


def test_byte_level_round_trip_is_lossless(spark):
    rows = with_edge_case_rows(["Two  spaces\r\nand 😀", "<|endoftext|> x"])
    decoded_df = tokenization.decode(
        tokenization.encode(table(spark, rows), get_tokenizer_path(BYTE_BPE)),
        get_tokenizer_path(BYTE_BPE),
    )
    assert_same_rows(
        decoded_df.collect(), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(256, NULL, -4, 999999, 257)) AS t(doc_id, ids)"
    )
    assert_same_rows(
        tokenization.decode(encoded_df).collect(), [(1, ""), (2, '!</w> "</w>')]
    )


def test_empty_input_returns_no_rows(spark):
    assert tokenization.round_trip(table(spark, [])).collect() == []


def test_query_hashes_token_ids_and_decoded_text(spark, extract):
    expected = []
    for doc_id, text in read_dataset_columns(extract, "documents", "doc_id", "text"):
        ids, decoded = round_trip_with_library(WORD_BPE, text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, str(extract)).collect(), expected)
