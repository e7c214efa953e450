"""Task-local routines for ``repeats``: select window anchors and radix-sort suffixes within buckets."""

import numpy as np

from campuslake.llm.execution import run_start_mask

DIGIT_BYTES = 8

# Anchors are computed for this many windows at a time, so a position and its hash can be packed into one integer.
WINDOWS_AT_ONCE = 1 << 20
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_length(window: int) -> int:
    """Return an anchor length long enough to be selective but short enough for many consecutive windows to share."""
    return max(1, window // 6)


def find_anchored_runs(
    text: bytes, window: int, unit: int = 1
) -> list[tuple[int, int, int]]:
    """Group consecutive windows that share an anchor into runs of (first window, window count, anchor position).

    A window's anchor is its minimizer: the substring whose leading bytes have the lowest hash, leftmost on a tie.
    It depends only on the window's content, so equal windows have the same anchor at the same offset. Lengths and
    positions are measured in symbols of ``unit`` bytes.
    """
    n_candidates = window - anchor_length(window) + 1
    runs = []
    for chunk_start in range(0, len(text) // unit - window + 1, WINDOWS_AT_ONCE):
        digits = _compute_radix_digits(
            text[
                chunk_start * unit : (chunk_start + WINDOWS_AT_ONCE + window - 1) * unit
            ]
        )[::unit]
        prefixes = digits[: len(digits) - window + n_candidates] >> _unused_bits(
            anchor_length(window) * unit
        )
        minimizers = (prefixes * _HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
            len(prefixes), dtype=np.uint64
        )
        n_covered = 1
        while step := min(n_covered, n_candidates - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        starts = np.flatnonzero(run_start_mask(minimizers)).tolist()
        anchors = (minimizers[starts] & _POSITION_MASK).tolist()
        stops = [*starts[1:], len(minimizers)]
        runs += [
            (chunk_start + start, stop - start, chunk_start + anchor)
            for start, stop, anchor in zip(starts, stops, anchors)
        ]
    return runs


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Radix-sort each bucket and return the suffixes that share their first ``depth`` bytes with another in it.

    Each pass reads the next digit of the remaining tied suffixes, sorts the groups whose digits differ, and
    prunes singleton groups.
    """
    digits = _compute_radix_digits(data)
    order = np.argsort(buckets, kind="stable")
    suffixes, is_group_start = _filter_tied(
        suffixes[order], run_start_mask(buckets[order])
    )
    for offset in range(0, depth, DIGIT_BYTES):
        current_digits = digits[offset:][suffixes] >> _unused_bits(depth - offset)
        is_split_point = run_start_mask(current_digits) & ~is_group_start
        if not is_split_point.any():
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, dtype=bool)
        needs_sort[group_ids[is_split_point]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        sorted_indices = indices[
            np.lexsort((current_digits[indices], group_ids[indices]))
        ]
        suffixes[indices] = suffixes[sorted_indices]
        is_group_start[indices] |= run_start_mask(current_digits[sorted_indices])
        suffixes, is_group_start = _filter_tied(suffixes, is_group_start)
    return suffixes


def _filter_tied(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~is_group_start
    is_tied[:-1] |= ~is_group_start[1:]
    return suffixes[is_tied], is_group_start[is_tied]


def _compute_radix_digits(data: bytes) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, preserving lexicographic order."""
    return np.ndarray(
        len(data), dtype=">u8", buffer=data + bytes(DIGIT_BYTES), strides=1
    )


def _unused_bits(n_bytes: int) -> np.uint64:
    return np.uint64(8 * max(0, DIGIT_BYTES - n_bytes))
