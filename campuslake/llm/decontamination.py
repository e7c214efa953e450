"""Finding benchmark passages in training documents, even with some words replaced, by spaced-seed hashing.

A seed hashes the words at the 1s of a mask and ignores those at its 0s. The seeds of every document position are
joined with those of the benchmark, and the words around each hit are compared. Only built-in functions are used.
The corpus is never shuffled: the benchmark is broadcast in blocks of counted size, one corpus scan per block.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campuslake.llm.execution import staged
from campuslake.llm.expressions import (
    with_columns_evaluated_once,
    skew_join_findings,
    select_keyed_texts,
    regex_matches,
    pack_documents,
    index_range,
)
from campuslake.operators.frames import derive, project, summarise, union_all

# Words are lower-cased runs of letters and digits, so case, punctuation and layout hide nothing.
_WORD_HASHES_EXPR = "transform({}, word -> xxhash64(word))".format(
    regex_matches("lower(text)", r"[\p{L}\p{M}\p{N}]+")
)

# Items are cut into overlapping pieces that start this many words apart, so that no row is large.
PIECE_WORDS = 64

# With two masks, a block's seeds and words take about 130 MB as hash tables.
WORDS_PER_BLOCK = 1_000_000


def _get_mask_offsets(mask: str) -> list[int]:
    return [place for place, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and the masks that find it.

    A document overlaps an item if ``window`` consecutive words agree in all but ``substitutions`` places; places
    beyond the end of either text disagree. An item too short for that must occur whole, and one of fewer than
    ``shortest_item`` words is no evidence of a leak. The masks are checked to miss no such overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "A window has at most 32 words, and more words than substitutions"
            )
        if not self.masks or any(
            mask.strip("01") or not mask[:1] == mask[-1:] == "1" for mask in self.masks
        ):
            raise ValueError("Masks consist of 0s and 1s, and start and end with a 1")
        placed = [
            {shift + place for place in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in placed):
                raise ValueError(
                    f"The masks miss a window whose words {replaced} are replaced"
                )
        if self.span > self.shortest_item:
            raise ValueError("No mask fits into the shortest item")

    @property
    def span(self) -> int:
        """The length of the shortest mask."""
        return min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_words: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """One row per document and benchmark item that overlap; clean documents have none.

    The columns are ``doc_id``, ``item_id``, the ``first_word`` and ``last_word`` of the document that take part
    (from 0), and the ``matching_words`` of the best window. Null and empty texts overlap nothing, and an empty
    table on either side gives no rows. Repeated rows count once, and null ids are reported as they are.
    """
    found = summarise(
        _find_matching_windows(docs, benchmark, seeds, block_words),
        "key",
        "item_id",
        first_word="bigint(min(first_word))",
        last_word="bigint(max(last_word))",
        matching_words="bigint(max(matching_words))",
    )
    return found.selectExpr("key.id AS doc_id", *found.columns[1:])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_words: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """The rows without ``overlaps``, with all their columns. Clean repeats and rows without text stay."""
    leaked = staged(
        _find_matching_windows(docs, benchmark, seeds, block_words)
        .select("key")
        .distinct()
    )
    return skew_join_findings(pack_documents(docs), leaked, "left_anti").select(
        "document.*"
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, block_words: int
) -> DataFrame:
    pieces = staged(_pieces(benchmark, seeds))
    n_blocks = max(
        1,
        math.ceil(
            summarise(pieces, words="coalesce(sum(size(item)), 0)").first().words
            / block_words
        ),
    )
    positions = _explode_seeds(
        with_columns_evaluated_once(
            select_keyed_texts(docs), words=_WORD_HASHES_EXPR
        ).drop("text"),
        "words",
        "at",
        seeds,
    )
    found = []
    for number in range(n_blocks):
        block = pieces.filter(f"pmod(piece, {n_blocks}) = {number}")
        index = _explode_seeds(block, "item", "item_at", seeds).select(
            "seed", "piece", "item_at"
        )
        hits = positions.join(broadcast(index), "seed").join(broadcast(block), "piece")
        # Written block by block, so that only one block is broadcast at a time.
        found.append(staged(_verify_hits(hits, seeds)))
    return union_all(found)


def _pieces(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Pieces that together hold every window of each item, with the number of words that must match."""
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), words=_WORD_HASHES_EXPR
    )
    starts = derive(
        items.filter(f"size(words) >= {seeds.shortest_item}"),
        start=f"explode(sequence(1, size(words), {PIECE_WORDS}))",
    )
    pieces = project(
        starts,
        "item_id",
        item=f"slice(words, start, {PIECE_WORDS + seeds.window - 1})",
        needed=f"least(size(words), {seeds.window - seeds.substitutions})",
    )
    return derive(pieces.distinct(), piece="xxhash64(item_id, item, needed)")


def _explode_seeds(
    texts: DataFrame, words: str, position: str, seeds: SpacedSeeds
) -> DataFrame:
    """One row per position and mask. Generated code passes the word array on without copying it."""
    hashes = (
        f"xxhash64({number}, {', '.join(f'get({words}, {position} + {place})' for place in _get_mask_offsets(mask))})"
        for number, mask in enumerate(seeds.masks)
    )
    placed = derive(
        texts,
        **{position: f"explode({index_range(f'size({words}) - {seeds.span - 1}')})"},
    )
    return derive(placed, seed=f"explode(array({', '.join(hashes)}))")


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare the words around each hit, one bit per place, and keep the windows with enough bits set."""
    reach = seeds.window - seeds.span
    agreement = " + ".join(
        f"if(get(words, at + {step}) = get(item, item_at + {step}), {1 << step + reach}L, 0L)"
        for step in range(-reach, seeds.window)
    )
    compared = project(hits, "key", "item_id", "needed", "at", agreement=agreement)
    windows = derive(compared, shift=f"explode(sequence(0, {reach}))")
    windows = derive(
        windows,
        start=f"at - {reach} + shift",
        bits=f"shiftright(agreement, shift) & {(1 << seeds.window) - 1}L",
    )
    return summarise(
        windows.filter("bit_count(bits) >= needed"),
        "key",
        "item_id",
        first_word="min(start + bit_count((bits & -bits) - 1))",
        last_word="max(start + length(bin(bits)) - 1)",
        matching_words="max(bit_count(bits))",
    )
