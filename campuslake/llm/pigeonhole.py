"""Partition-based filter for set similarity joins (Deng, Li, Wen and Feng, VLDB 2015).

Sets in the same size band hash their tokens into the same segments. Two similar sets differ in at most H tokens.
If each segment is allocated 0, 1 or 2 credits, H + 1 in total, then by the pigeonhole principle some segment
differs in fewer tokens than it has credits. One credit probes for an identical segment; two also probe for segments
that differ by one token, using one-deletion neighbourhoods. Every allocation gives exact results, so each set
allocates its credits to the segments with the shortest posting lists.
"""

from dataclasses import dataclass

import numpy as np

_SEGMENT_SALT = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity, in ``percent``, for two sets of ``width``-word shingles to match."""

    percent: int = 75
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "The percentage must be from 1 to 100, and shingles need at least one word"
            )

    def links(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def segments(self, band: int) -> int:
        """Return the number of segments for a size band, at least 4.

        This is one more than the maximum number of tokens by which the band's largest set can differ from a match.
        """
        return max(
            4, _max_size_in_band(band) * (100 - self.percent) // self.percent + 1
        )

    def credits(self, size: int, max_match_size: int) -> dict[int, int]:
        """Return the credits required in each band that a set probes for matches no larger than itself."""
        min_match_size = -(-size * self.percent // 100)
        return {
            band: (size + min(max_match_size, _max_size_in_band(band)))
            * (100 - self.percent)
            // (100 + self.percent)
            + 1
            for band in range(
                get_size_band(min_match_size), get_size_band(max_match_size) + 1
            )
        }


def get_size_band(size: int) -> int:
    """Return the band for a set size. Each band covers the sizes between consecutive powers of two."""
    return size.bit_length()


def compute_signatures(
    tokens: np.ndarray, band: int, n_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures (whole segments first, then one-token deletions) and the segment id of each.

    A signature is the sum of the token hashes, so each deletion takes a single subtraction.
    """
    segment_ids = ((tokens >> np.uint64(16)) % np.uint64(n_segments)).astype(np.int32)
    segment_signatures = (
        np.arange(n_segments, dtype=np.uint64) + np.uint64(band << 40)
    ) * _SEGMENT_SALT
    np.add.at(segment_signatures, segment_ids, tokens)
    signatures = np.concatenate(
        [segment_signatures, segment_signatures[segment_ids] - tokens]
    ).view(np.int64)
    return signatures, np.concatenate(
        [np.arange(n_segments, dtype=np.int32), segment_ids]
    )


def allocate_credits(
    first_costs: np.ndarray, second_costs: np.ndarray, n_credits: int
) -> np.ndarray:
    """Greedily allocate credits to segments, cheapest first. A segment's second credit requires its first."""
    marginal_costs = np.concatenate(
        [first_costs, np.maximum(first_costs, second_costs)]
    )
    selected_indices = np.argsort(marginal_costs, kind="stable")[:n_credits]
    return np.bincount(selected_indices % len(first_costs), minlength=len(first_costs))


def _max_size_in_band(band: int) -> int:
    return (1 << band) - 1
