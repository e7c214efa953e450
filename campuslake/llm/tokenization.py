"""Encode and decode corpora with a byte-level BPE tokenizer in the ``tokenizer.json`` format.

Results match the ``tokenizers`` library without added special tokens, truncation or padding. That library is used
only for Unicode normalisation and pre-tokenization; ``bpe`` computes the ids, once per distinct word in a batch.
No shuffle is required, and the tokenizer file only needs to exist on the machine that submits the job.
"""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from campuslake.llm.bpe import PrefixEncoder
from campuslake.llm.execution import (
    Batches,
    to_list_array,
    iter_run_bounds,
    split_batches_by_size,
    map_batches,
)
from campuslake.operators.frames import project

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Larger slices reduce repeated encoding of the same words. Decoding does not benefit from large slices.
SLICE_BYTES = 10 << 20
SLICE_TOKENS = 1 << 18
STRINGS_PER_CHUNK = 1 << 11

# Byte-level alphabet: printable bytes map to themselves, and the rest map to code points starting at 256.
_UNPRINTABLE_BYTES = (*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_SYMBOL = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}

# Settings of tokenizers that lowercase and discard whitespace, which makes it safe to split text at any space.
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN.pattern},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Visible Latin characters: already in NFC, with the same case and category in every Unicode version in use.
_LATIN_PATTERN = re.compile(r"[!-~\xA1-ſ]+")


class Codec:
    """Encode and decode Arrow arrays with a byte-level BPE tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        decoder_type = (config["decoder"] or {}).get("type")
        is_byte_level = "ByteLevel" in json.dumps(
            config["pre_tokenizer"]
        ) and decoder_type in (None, "ByteLevel")
        if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._splitter = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._drops_space = (
            (config["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(
                _LATIN_PATTERN.fullmatch(token["content"]) for token in added_tokens
            )
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._decodes_bytes = decoder_type is not None
        id_to_bytes = {
            token_id: self._piece(token) for token, token_id in model["vocab"].items()
        }
        id_to_bytes.update(
            (token_id, token.encode()) for token, token_id in self._special_ids.items()
        )
        self._pieces = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct chunk is processed once in Python; the rest runs in Arrow."""
        chunks, chunks_per_text = self._chunks(texts)
        words, words_per_chunk = self._words_of_chunks(chunks.dictionary)
        pa.default_memory_pool().release_unused()
        ids_per_chunk = _concat_lists(
            self._encode_words(words.dictionary).take(words.indices), words_per_chunk
        )
        return _concat_lists(ids_per_chunk.take(chunks.indices), chunks_per_text)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Tokens are joined with spaces if the tokenizer has no decoder."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._pieces))
        counts = ids.value_lengths().to_numpy()
        if not in_vocab.all():
            counts = np.bincount(
                np.repeat(np.arange(len(ids)), counts)[in_vocab], minlength=len(ids)
            )
        pieces = to_list_array(self._pieces.take(flat_ids[in_vocab]), counts)
        if not self._decodes_bytes:
            return pc.binary_join(pieces, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(pieces, b"").to_pylist()
            ],
            pa.utf8(),
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        chunks = (
            pc.ascii_split_whitespace(texts)
            if self._drops_space
            else to_list_array(texts, np.ones(len(texts), int))
        )
        return chunks.flatten().dictionary_encode(), chunks.value_lengths().to_numpy()

    def _words_of_chunks(
        self, chunks: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        def pre_tokenize(chunk_batch: np.ndarray) -> pa.ListArray:
            return pa.array(list(map(self._words, chunk_batch)), pa.list_(pa.string()))

        words = _convert_in_chunks(chunks, pre_tokenize)
        return words.flatten().dictionary_encode(), words.value_lengths().to_numpy()

    def _words(self, chunk: str) -> list[str]:
        """Split a chunk into byte-level words. The alphabet has no space, so a leading space marks a special token."""
        if not self._special.search(chunk):
            return self._plain_words(chunk)
        parts = enumerate(self._special.split(chunk))
        return list(
            chain.from_iterable(
                [f" {part}"] if i % 2 else self._plain_words(part) for i, part in parts
            )
        )

    def _plain_words(self, text: str) -> list[str]:
        if self._drops_space and _LATIN_PATTERN.fullmatch(text):
            text = text.lower()
            words = [text] if text.isalpha() else _WORD_PATTERN.findall(text)
            if text.isascii():
                return words
            return [
                word.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)
                for word in words
            ]
        if normalizer := self._splitter.normalizer:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        def encode_sorted(sorted_words: np.ndarray) -> pa.ListArray:
            special_ids = [
                self._special_ids[word[1:]]
                for word in sorted_words[: np.searchsorted(sorted_words, "!")]
            ]
            ids, counts = self._encoder.encode(sorted_words[len(special_ids) :])
            return to_list_array(
                np.array(special_ids + ids, np.int32),
                np.array([1] * len(special_ids) + counts, int),
            )

        order = pc.sort_indices(words).to_numpy()
        return _convert_in_chunks(words.take(order), encode_sorted).take(
            np.argsort(order)
        )

    def _piece(self, token: str) -> bytes:
        return (
            token.translate(_SYMBOL_TO_BYTE).encode("latin-1")
            if self._decodes_bytes
            else token.encode()
        )


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and the token ``ids``.

    The tokenizer defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory. Special token strings in the
    text are encoded as those tokens. Null or empty text produces no ids, and runtime is linear in word length.
    Duplicate rows and rows with a null ``doc_id`` are preserved, and empty input produces an empty result.
    """
    return _apply_codec(
        project(docs, "doc_id", text="coalesce(text, '')"),
        tokenizer_path,
        ids="array<int>",
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` text, including special tokens.

    Null and unknown token ids are skipped, and a null or empty list decodes to an empty string.
    """
    df = project(encoded, "doc_id", ids="coalesce(ids, array())")
    return _apply_codec(df, tokenizer_path, decoded="string")


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and then decode in a single pass, returning both the ``ids`` and the ``decoded`` text."""
    df = project(docs, "doc_id", text="coalesce(text, '')")
    return _apply_codec(df, tokenizer_path, ids="array<int>", decoded="string")


def _apply_codec(
    df: DataFrame, tokenizer_path: str | None, **output_types: str
) -> DataFrame:
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    has_text = "text" in df.columns

    def convert_batches(batches: Batches) -> Batches:
        codec = _get_codec(tokenizer_broadcast.value)
        for batch in (
            split_batches_by_size(batches, "text", SLICE_BYTES) if has_text else batches
        ):
            ids = codec.encode(batch["text"]) if has_text else batch["ids"]
            for start, stop in iter_run_bounds(
                ids.offsets.to_numpy()[1:] // SLICE_TOKENS
            ):
                ids_slice = ids[start:stop]
                columns = {
                    name: ids_slice if name == "ids" else codec.decode(ids_slice)
                    for name in output_types
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], **columns}
                )

    return map_batches(
        df,
        convert_batches,
        ", ".join(["doc_id {doc_id}", *map(" ".join, output_types.items())]),
    )


@lru_cache(maxsize=1)
def _get_codec(tokenizer_json: str) -> Codec:
    """Return a cached codec, built once per Python worker."""
    return Codec(tokenizer_json)


def _convert_in_chunks(
    strings: pa.Array, convert: Callable[[np.ndarray], pa.Array]
) -> pa.Array:
    """Convert strings in small chunks, since they use five times as much memory as Python objects."""
    chunks = (
        strings[start : start + STRINGS_PER_CHUNK]
        for start in range(0, len(strings) or 1, STRINGS_PER_CHUNK)
    )
    return pa.concat_arrays(
        [convert(chunk.to_numpy(zero_copy_only=False)) for chunk in chunks]
    )


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(np.append(0, np.cumsum(counts, dtype=np.int64))),
        lists.values,
    )
