"""Convert texts to sets of word shingles.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width produces one shingle, and a text with no words produces none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from campuslake.llm.execution import run_start_mask

# Bytes of text to convert per call. Intermediate arrays use roughly twenty times as much memory.
SLICE_BYTES = 1 << 22

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_hashed_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    vocab, word_ids, bounds = _words(texts, width)
    word_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, (b" ", *word_bytes)), np.uint64)[
        word_ids
    ]
    shingles = word_hashes[width - 1 :].copy()
    for offset in range(width - 1):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + len(shingles)]
    return _deduplicate_shingles(shingles, bounds)


def build_exact_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted, compact, collision-free ids, comparable only within one call."""
    vocab, word_ids, bounds = _words(texts, width)
    shingles = word_ids[width - 1 :]
    for offset in range(width - 1):
        pair_keys = (
            shingles.astype(np.int64) * (len(vocab) + 1)
            + word_ids[offset : offset + len(shingles)]
        )
        shingles = pc.dictionary_encode(pair_keys).indices.to_numpy()
    return _deduplicate_shingles(shingles, bounds)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's words, in order, as 64-bit hashes that are stable across tasks."""
    vocab, word_ids, bounds = _words(texts, 1)
    word_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), "<u8")[word_ids - 1]
    return [hashes[start:stop] for start, stop in bounds]


def get_set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the number of shingles in each set."""
    return np.fromiter(map(len, sets), np.int64)


def _words(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, list[tuple[int, int]]]:
    """Return the vocabulary, the flattened one-based word ids, and each text's range of shingle start positions.

    Short texts are zero-padded to the width of one shingle.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    encoded = word_lists.flatten().dictionary_encode()
    counts = word_lists.value_lengths().to_numpy()
    padded_counts = np.maximum(counts, width)
    word_ids = np.insert(
        encoded.indices.to_numpy() + 1,
        np.repeat(np.cumsum(counts), padded_counts - counts),
        0,
    )
    starts = np.cumsum(padded_counts) - padded_counts
    stops = starts + (padded_counts - width + 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    return encoded.dictionary, word_ids, list(zip(starts.tolist(), stops.tolist()))


def _deduplicate_shingles(
    shingles: np.ndarray, bounds: list[tuple[int, int]]
) -> list[np.ndarray]:
    sorted_shingles = (np.sort(shingles[start:stop]) for start, stop in bounds)
    return [values[run_start_mask(values)] for values in sorted_shingles]
