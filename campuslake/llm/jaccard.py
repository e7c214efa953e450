"""Near-duplicate clustering with an exact Jaccard self-join on word shingles, using the ``pigeonhole`` filter.

1. Group documents with identical shingle sets into equivalence classes, and join only the first of each class.
2. Count the shingles exclusive to each class (``census``). They cannot be in any intersection, so the count bounds
   the size of a set's possible matches and prunes most sets entirely.
3. Index the remaining sets by segment and one-deletion neighbourhood, and choose probes by posting list length.
4. Verify each set against one centre from its posting lists. Sets that match the same centre are connected, so a
   large cluster of near duplicates costs one comparison per member.
5. Verify all other candidates in bounded blocks (``verification``), emitting only edges that merge
   separate components.

Set sizes and classes are based on 64-bit shingle hashes. Edges between classes are verified on the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from campuslake.llm import census, pigeonhole, verification
from campuslake.llm.execution import Batches, split_batches_by_size, map_batches, staged
from campuslake.llm.expressions import (
    skew_join_findings,
    select_keyed_texts,
    pack_documents,
    bloom_filter_by_key,
)
from campuslake.llm.pigeonhole import JaccardThreshold
from campuslake.llm.shingles import (
    SLICE_BYTES,
    build_hashed_shingle_sets,
    get_set_sizes,
)
from campuslake.llm.verification import SHINGLES_PER_BLOCK
from campuslake.operators.components import connected_components
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.joins import lookup

# Number of edges each task contracts in memory before the distributed connected components step.
LINKS_PER_TASK = 200_000


def find_connected_components(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` the smallest id with the same
    shingle set. Full texts are compared, and the similarity threshold is inclusive. A text that is null or has no
    words has no shingles and matches nothing. Duplicate rows share a component. A null id is preserved, and is used
    as ``component_id`` only if the component has no other id. Empty input returns an empty result.
    """
    components_df = _assign_components(docs, similarity, block_shingles)
    return project(
        components_df,
        doc_id="key.id",
        n_shingles="size",
        component_id="leader.id",
        class_id="first.id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``find_connected_components``, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily. Documents without words match nothing, so
    they are all kept.
    """
    representatives_df = staged(
        _assign_components(docs, similarity, block_shingles)
        .filter("key = leader")
        .select("key")
    )
    return (
        skew_join_findings(pack_documents(docs), representatives_df, "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return every pair of similar equivalence classes as ``class_id``, a larger ``other_id`` and ``similarity``.

    Classes are not expanded into their members, but n distinct, mutually similar texts still produce n^2 / 2 rows.
    Use this to inspect matches, and ``find_connected_components``, which has the same class ids, to deduplicate.
    """
    _, sets_df, plans_df = _build_similarity_index(docs, similarity)
    members_df = derive(
        sets_df.join(plans_df, "set_id"),
        cohort="centre",
        linked="false",
        label="set_id",
    )
    edges_df = verification.links(
        staged(members_df), similarity, block_shingles, spanning=False
    )
    pairs_df = staged(
        project(edges_df, "similarity", a="least(a, b)", b="greatest(a, b)").distinct()
    )
    keyed_pairs_df = lookup(pairs_df, project(sets_df, a="set_id", one="key"), "a")
    keyed_pairs_df = lookup(
        keyed_pairs_df,
        project(sets_df, b="set_id", other="key"),
        "b",
        keys_like=pairs_df,
    )
    return project(
        keyed_pairs_df,
        class_id="least(one, other).id",
        other_id="greatest(one, other).id",
        similarity="similarity",
    )


def _build_similarity_index(
    docs: DataFrame, similarity: JaccardThreshold
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row summaries with their class ``digest``, the candidate sets, and the probe plans for those sets."""
    texts_df = select_keyed_texts(docs)
    summarise_sets = partial(_summarise_shingle_sets, width=similarity.width)
    summaries_df = staged(
        map_batches(
            texts_df, summarise_sets, "key {key}, size long, digest binary, owner long"
        )
    )
    exclusive_counts_df = census.count_exclusive_shingles(
        texts_df,
        similarity.width,
        summarise(summaries_df, n="coalesce(sum(size), 0)").first().n,
    )
    sets_df = staged(
        _select_candidate_sets(texts_df, summaries_df, exclusive_counts_df, similarity)
    )
    return summaries_df, sets_df, staged(_build_probe_plans(sets_df, similarity))


def _assign_components(
    docs: DataFrame, similarity: JaccardThreshold, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, set ``size``, and the minimum key of its class (``first``) and component (``leader``)."""
    summaries_df, sets_df, plans_df = _build_similarity_index(docs, similarity)
    members_df = staged(verification.assign_cohorts(sets_df, plans_df, similarity))
    edges_df = staged(
        verification.links(
            members_df, similarity, block_shingles, spanning=True
        ).select("a", "b")
    )
    star_edges_df = map_batches(
        edges_df.repartition(edges_df.count() // LINKS_PER_TASK + 1),
        _contract_to_stars,
        "a long, b long",
    )
    components_df = connected_components(star_edges_df).withColumnRenamed(
        "node", "label"
    )

    labelled_df = lookup(
        members_df.select("digest", "key", "label"), components_df, "label"
    )
    labelled_df = staged(
        project(labelled_df, "digest", "key", component="coalesce(component, label)")
    )
    representatives_df = lookup(
        labelled_df, summarise(labelled_df, "component", leader="min(key)"), "component"
    )
    candidates_df = union_all(
        [
            representatives_df.select("digest", "leader"),
            summaries_df.filter("size > 0").select("digest", "key"),
        ]
    )
    assigned_df = lookup(
        summaries_df,
        summarise(candidates_df, "digest", leader="min(leader)", first="min(key)"),
        "digest",
    )
    return project(
        assigned_df,
        "key",
        "size",
        first="coalesce(first, key)",
        leader="coalesce(leader, first, key)",
    )


def _select_candidate_sets(
    texts_df: DataFrame,
    summaries_df: DataFrame,
    exclusive_counts_df: DataFrame,
    similarity: JaccardThreshold,
) -> DataFrame:
    """Return the classes that share enough shingles to have a match, with their text and maximum match size.

    A set only probes for matches up to its own size. One that cannot match a set of its own size cannot match a
    larger one either, so it probes the index without being indexed.
    """
    percent = similarity.percent
    classes_df = summarise(
        summaries_df.filter("size > 0"), "digest", "owner", "size", key="min(key)"
    )
    # If two classes collide on an owner id, its count is unreliable for both, so fall back to 0.
    exclusive_count_expr = (
        "if(count(*) OVER (PARTITION BY owner) = 1, coalesce(sole, 0), 0)"
    )
    bounded_df = derive(
        derive(
            classes_df.join(exclusive_counts_df, "owner", "left"),
            sole=exclusive_count_expr,
        ),
        largest_partner=f"least(size, (size - sole) * {100 + percent} div {percent} - size)",
        # The set with the lowest fraction of exclusive shingles is the best centre; the hash only breaks ties.
        rank="shiftleft(int(1024 * sole div size), 20) + int(pmod(owner, 1048576))",
    )
    candidates_df = staged(
        bounded_df.filter(f"100 * largest_partner >= {percent} * size").drop(
            "owner", "sole"
        )
    )
    with_text_df = lookup(
        bloom_filter_by_key(texts_df, candidates_df),
        candidates_df,
        "key",
        "inner",
        keys_like=summaries_df,
    )
    return derive(
        with_text_df.dropDuplicates(["key"]), set_id="monotonically_increasing_id()"
    )


def _build_probe_plans(sets_df: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return each set's ``probes`` (posting lists to search), ``postings`` (lists it is indexed in) and ``centre``."""
    entries_df = map_batches(
        sets_df.select("set_id", "text", "largest_partner", "rank"),
        partial(_generate_index_entries, similarity=similarity),
        "signature long, segment int, deletion boolean, band int, indexed boolean, set_id long, rank int",
    )
    posting_stats_df = summarise(
        entries_df,
        "signature",
        wholes="count_if(indexed AND NOT deletion)",
        deletions="count_if(indexed AND deletion)",
        centre="min_by(set_id, if(indexed, rank, NULL))",
        can_match="count(*) > 1 AND bool_or(NOT deletion) AND bool_or(indexed)",
    )
    matched_df = lookup(
        entries_df.drop("rank"),
        staged(posting_stats_df.filter("can_match").drop("can_match")),
        "signature",
        "inner",
    )
    entry_expr = "array(signature, band, segment, int(deletion), int(indexed), wholes, deletions, centre)"
    entries_by_set_df = summarise(
        matched_df, "set_id", entries=f"flatten(collect_list({entry_expr}))"
    )
    return map_batches(
        entries_by_set_df.join(
            sets_df.select("set_id", "size", "largest_partner"), "set_id"
        ),
        partial(_choose_probes, similarity=similarity),
        "set_id long, probes array<long>, postings array<long>, centre long",
    )


def _summarise_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
        shingle_sets = build_hashed_shingle_sets(batch["text"], width)
        digests = [xxh3_128_digest(tokens) for tokens in shingle_sets]
        owner_ids = census.compute_owner_ids(shingle_sets)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": get_set_sizes(shingle_sets),
                "digest": digests,
                "owner": owner_ids,
            }
        )


def _generate_index_entries(batches: Batches, similarity: JaccardThreshold) -> Batches:
    for batch in split_batches_by_size(batches, "text", SLICE_BYTES // 4):
        entries, entry_metadata = [], []
        max_match_sizes = batch["largest_partner"].to_pylist()
        for row_idx, (tokens, max_match_size) in enumerate(
            zip(
                build_hashed_shingle_sets(batch["text"], similarity.width),
                max_match_sizes,
            )
        ):
            for band in similarity.credits(len(tokens), max_match_size):
                signature, segment = pigeonhole.compute_signatures(
                    tokens, band, similarity.segments(band)
                )
                entries.append(
                    (
                        signature,
                        segment,
                        np.arange(len(segment)) >= similarity.segments(band),
                    )
                )
                is_indexed = max_match_size == len(
                    tokens
                ) and band == pigeonhole.get_size_band(max_match_size)
                entry_metadata.append((row_idx, band, is_indexed))
        signature, segment, is_deletion = map(np.concatenate, zip(*entries))
        row_idx, band, is_indexed = np.repeat(
            np.array(entry_metadata, np.int32).T,
            [len(entry[0]) for entry in entries],
            axis=1,
        )
        yield pa.record_batch(
            [
                signature,
                segment,
                is_deletion,
                band,
                is_indexed > 0,
                batch["set_id"].take(row_idx),
                batch["rank"].take(row_idx),
            ],
            names=[
                "signature",
                "segment",
                "deletion",
                "band",
                "indexed",
                "set_id",
                "rank",
            ],
        )


def _choose_probes(batches: Batches, similarity: JaccardThreshold) -> Batches:
    for batch in filter(len, batches):
        rows = zip(
            batch["size"].to_pylist(),
            batch["largest_partner"].to_pylist(),
            batch["entries"],
        )
        plans = (
            _plan_set_probes(
                entries.values.to_numpy().reshape(-1, 8),
                similarity.credits(size, max_match_size),
                similarity,
            )
            for size, max_match_size, entries in rows
        )
        probes, postings, centres = map(list, zip(*plans))
        yield pa.record_batch(
            {
                "set_id": batch["set_id"],
                "probes": probes,
                "postings": postings,
                "centre": centres,
            }
        )


def _plan_set_probes(
    entries: np.ndarray, credits_by_band: dict[int, int], similarity: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return one set's probes, postings and centre. Posting lists with no other set have zero cost and are skipped.

    Whole-segment posting lists are keyed by signature, and deletion lists by its bitwise complement. The centre is
    the set that ranks first in the most lists, probed or not, so a cluster of near duplicates picks the same one.
    """
    signature, band, segment, is_deletion, is_indexed, n_whole, n_deletions, centre = (
        entries.T
    )
    is_deletion = is_deletion > 0
    first_cost = np.where(is_deletion, 0, n_whole - is_indexed)
    second_cost = np.where(is_deletion, n_whole, n_deletions)
    allocated = np.zeros(len(entries), dtype=np.int64)
    for probed_band, n_credits in credits_by_band.items():
        band_mask, n_segments = band == probed_band, similarity.segments(probed_band)
        costs = (
            np.bincount(segment[band_mask], cost[band_mask], n_segments)
            for cost in (first_cost, second_cost)
        )
        allocated[band_mask] = pigeonhole.allocate_credits(*costs, n_credits)[
            segment[band_mask]
        ]
    exact_mask = (allocated >= 1) & (first_cost > 0)
    neighbour_mask = (allocated == 2) & (second_cost > 0)
    posting_keys = np.where(is_deletion, ~signature, signature)
    centres, votes = np.unique(centre, return_counts=True)
    return (
        np.concatenate([posting_keys[exact_mask], ~posting_keys[neighbour_mask]]),
        posting_keys[is_indexed > 0],
        int(centres[votes.argmax()]),
    )


def _contract_to_stars(batches: Batches) -> Batches:
    """Run union-find on a partition's edges and emit one edge from each non-root node to its root, to shorten paths."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    leaves = [node for node, parent in parents.items() if parent != node]
    yield pa.record_batch(
        {
            "a": pa.array(leaves, pa.int64()),
            "b": pa.array(map(find_root, leaves), pa.int64()),
        }
    )
