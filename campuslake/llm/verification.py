"""Verify Jaccard join candidates against their exact word shingles, without materialising the pairs as rows.

Sets assigned to the same centre form a cohort. Two cohorts are paired if one probes a posting list that contains
the other, and cohort pairs are partitioned into tiles of two size-bounded blocks. Candidates are looked up and
verified within the task that processes the tile.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from campuslake.llm.execution import (
    Batches,
    iter_run_bounds,
    split_batches_by_size,
    rebatch_by_group,
    map_batches,
    concat_ranges,
    staged,
)
from campuslake.llm.pigeonhole import JaccardThreshold
from campuslake.llm.shingles import SLICE_BYTES, build_exact_shingle_sets, get_set_sizes
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import lookup

# Target number of shingles in each of a tile's two blocks.
SHINGLES_PER_BLOCK = 100_000


def assign_cohorts(
    sets: DataFrame, plans: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Assign each set a ``cohort`` (its centre and whether it matches) and a ``label`` shared only by connected sets."""
    planned_sets = sets.join(plans, "set_id")
    centres = project(sets, centre="set_id", centre_text="text")
    centre_pairs = lookup(
        planned_sets, centres, "centre", "inner", keys_like=plans
    ).select(*planned_sets.columns, "centre_text")
    schema = (
        ", ".join(f"{name} {{{name}}}" for name in planned_sets.columns)
        + ", linked boolean"
    )
    verified = map_batches(
        centre_pairs, partial(_verify_centres, similarity=similarity), schema
    )
    return derive(
        verified, cohort="2 * centre + int(linked)", label="if(linked, centre, set_id)"
    )


def links(
    members: DataFrame,
    similarity: JaccardThreshold,
    shingles_per_block: int,
    *,
    spanning: bool,
) -> DataFrame:
    """Return edges between matching sets as labels ``a`` and ``b`` with their ``similarity``. Edges may be duplicated.

    With ``spanning``, each tile skips candidates that it has already connected, so it emits fewer edges than it
    has sets.
    """
    verify = partial(_verify_tiles, similarity=similarity, spanning=spanning)
    return map_batches(
        _build_tiles(members, shingles_per_block),
        verify,
        "a long, b long, similarity double",
    )


def _find_candidate_cohort_pairs(members: DataFrame) -> DataFrame:
    """Join probes to postings to find cohort pairs with unverified candidates. The larger cohort is the ``host``."""
    probes = project(
        members, "cohort", "linked", "largest_partner", list="explode(probes)"
    )
    probes = summarise(
        probes, "list", "cohort", "linked", largest="max(largest_partner)"
    )
    postings = project(members, "size", other="cohort", list="explode(postings)")
    postings = summarise(postings, "list", "other", smallest="min(size)")
    hits = probes.join(postings, "list").filter(
        "smallest <= largest AND NOT (linked AND cohort = other)"
    )

    # Account for byte length: repetitive text has few distinct shingles but still takes up space in a block.
    load_expr = "sum(greatest(size, octet_length(text) div 8))"
    cohort_sizes = summarise(
        members,
        "cohort",
        own=f"struct({load_expr} AS shingles, count(*) AS sets, cohort)",
    )
    pairs = hits.select("cohort", "other").distinct().join(cohort_sizes, "cohort")
    pairs = pairs.join(project(cohort_sizes, other="cohort", others="own"), "other")
    return project(
        pairs, host="greatest(own, others)", guest="least(own, others)"
    ).distinct()


def _build_tiles(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Build one tile per (host block, guest block) pair. All guest cohorts paired with a host share the same blocks."""

    def block_count_expr(shingle_count: str, set_count: str) -> str:
        return f"least(ceil({shingle_count} / {shingles_per_block}), {set_count})"

    cohort_pairs = staged(_find_candidate_cohort_pairs(members))
    block_counts = summarise(
        cohort_pairs,
        "host",
        host_blocks=block_count_expr("host.shingles", "host.sets"),
        guest_blocks=block_count_expr("sum(guest.shingles)", "sum(guest.sets)"),
    )
    hosts = project(
        block_counts,
        "host",
        cohort="host.cohort",
        is_host="true",
        own="host_blocks",
        facing="guest_blocks",
    )
    guests = cohort_pairs.join(block_counts, "host")
    guests = project(
        guests,
        "host",
        cohort="guest.cohort",
        is_host="false",
        own="guest_blocks",
        facing="host_blocks",
    )
    replicated_members = derive(
        lookup(members, hosts.unionByName(guests), "cohort", "inner"),
        block="pmod(xxhash64(set_id), own)",
        opposite="explode(sequence(0, facing - 1))",
    )
    tiles = project(
        replicated_members,
        *("label", "text", "probes", "postings", "largest_partner", "is_host"),
        tile="xxhash64(host.cohort, if(is_host, array(block, opposite), array(opposite, block)))",
    )
    return tiles.repartition("tile").sortWithinPartitions("tile")


def _verify_centres(batches: Batches, similarity: JaccardThreshold) -> Batches:
    for batch in split_batches_by_size(batches, "text", SLICE_BYTES // 4):
        is_linked = batch["set_id"].to_numpy() == batch["centre"].to_numpy()
        pairs = batch.select(["text", "centre_text"]).filter(~is_linked)
        sets = build_exact_shingle_sets(
            pa.concat_arrays(pairs.columns), similarity.width
        )
        is_linked[~is_linked] = [
            similarity.links(
                len(np.intersect1d(member, centre, assume_unique=True)),
                len(member) + len(centre),
            )
            for member, centre in zip(sets, sets[len(pairs) :])
        ]
        yield batch.drop_columns("centre_text").append_column(
            "linked", pa.array(is_linked)
        )


def _verify_tiles(
    batches: Batches, similarity: JaccardThreshold, spanning: bool
) -> Batches:
    for batch in rebatch_by_group(batches, "tile"):
        for start, stop in iter_run_bounds(batch["tile"].to_numpy()):
            if edges := list(_find_tile_links(batch[start:stop], similarity, spanning)):
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*edges))),
                    names=["a", "b", "similarity"],
                )


def _find_tile_links(
    tile: pa.RecordBatch, similarity: JaccardThreshold, spanning: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Look up each set's probes in the other block's postings and verify candidates that have a different label."""
    is_host, max_partner_sizes = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("is_host", "largest_partner")
    )
    labels = tile["label"].to_numpy().copy()
    sets = build_exact_shingle_sets(tile["text"], similarity.width)
    sizes = get_set_sizes(sets)
    in_current_set = np.zeros(
        max(shingle_ids[-1] for shingle_ids in sets) + 1, dtype=bool
    )
    posting_keys = tile["postings"].flatten().to_numpy()
    order = np.argsort(posting_keys)
    posting_keys = posting_keys[order]
    posting_rows = pc.list_parent_indices(tile["postings"]).to_numpy()[order]

    for row, probes in enumerate(tile["probes"].to_numpy(zero_copy_only=False)):
        starts = np.searchsorted(posting_keys, probes)
        is_hit = np.zeros(len(tile), dtype=bool)
        is_hit[
            posting_rows[
                concat_ranges(
                    starts, np.searchsorted(posting_keys, probes, "right") - starts
                )
            ]
        ] = True
        candidates = np.flatnonzero(
            is_hit
            & (is_host != is_host[row])
            & (labels != labels[row])
            & (sizes <= max_partner_sizes[row])
        )
        if not len(candidates):
            continue
        in_current_set[sets[row]] = True
        is_shared = in_current_set.take(
            np.concatenate([sets[candidate] for candidate in candidates.tolist()])
        )
        in_current_set[sets[row]] = False
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
        )
        total_sizes = sizes[row] + sizes[candidates]
        is_linked = similarity.links(overlap, total_sizes)
        matched_labels, first_indices = np.unique(
            labels[candidates[is_linked]], return_index=True
        )
        yield np.full(len(matched_labels), labels[row]), matched_labels, (
            overlap / (total_sizes - overlap)
        )[is_linked][first_indices]
        if spanning:
            labels[np.isin(labels, matched_labels)] = labels[row]
