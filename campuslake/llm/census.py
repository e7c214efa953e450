"""Count the shingles that are exclusive to each shingle set in the corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from campuslake.llm.execution import (
    Batches,
    to_list_array,
    iter_run_bounds,
    split_batches_by_size,
    rebatch_by_group,
    map_batches,
    run_start_mask,
)
from campuslake.llm.shingles import (
    SLICE_BYTES,
    build_hashed_shingle_sets,
    get_set_sizes,
)
from campuslake.operators.frames import summarise

# Approximate maximum shard size, and the minimum shard count needed to keep a small cluster fully utilized.
SHINGLES_PER_SHARD = 2_000_000
MIN_SHARDS = 128

_MULTIPLE_OWNERS = -1


def compute_owner_ids(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Hash each shingle set to an owner ID. Identical sets get the same ID, so duplicates count as one owner."""
    return np.array(
        [xxh3_64_intdigest(shingles) >> 1 for shingles in shingle_sets], dtype=np.int64
    )


def count_exclusive_shingles(
    texts_df: DataFrame, width: int, n_shingles: int
) -> DataFrame:
    """Return a lower bound on the number of exclusive shingles (``sole``) for each ``owner``.

    ``n_shingles`` is the corpus total and determines the shard count. Shingles are shuffled as arrays of hashes
    truncated to 32 bits, one array per shard and batch, so a hot shingle appears only once per batch. A hash
    collision makes a shingle look shared, which only loosens the bound.
    """
    shard_fn = partial(
        _shard_shingles,
        width=width,
        shards=max(MIN_SHARDS, n_shingles // SHINGLES_PER_SHARD),
    )
    schema = "shard long, shingles array<int>, owners array<long>, held array<int>"
    sharded_df = map_batches(texts_df.select("text"), shard_fn, schema)
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard")
    return summarise(
        map_batches(sorted_df, _count_exclusive_per_shard, "owner long, sole long"),
        "owner",
        sole="sum(sole)",
    )


def _shard_shingles(batches: Batches, width: int, shards: int) -> Batches:
    """Emit one row per shard and batch, with shingles sorted by owner and owners run-length encoded by ``held``."""
    for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
        shingle_sets = build_hashed_shingle_sets(batch["text"], width)
        owner_ids, owner_indices = np.unique(
            compute_owner_ids(shingle_sets), return_inverse=True
        )
        shingles, owners = _resolve_shingle_owners(
            np.concatenate(shingle_sets),
            np.repeat(owner_indices, get_set_sizes(shingle_sets)),
        )
        shard_ids = (
            (shingles >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        ).view(np.int64)
        order = np.argsort(shard_ids * (len(owner_ids) + 1) + owners)
        shingles = shingles[order]
        owners = np.append(owner_ids, _MULTIPLE_OWNERS)[owners[order]]

        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        run_starts = np.flatnonzero(run_start_mask(shard_ids) | run_start_mask(owners))
        runs_per_shard = np.diff(
            np.searchsorted(run_starts, shard_starts), append=len(run_starts)
        )
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_starts],
                "shingles": to_list_array(
                    shingles.astype(np.int32),
                    np.diff(shard_starts, append=len(shard_ids)),
                ),
                "owners": to_list_array(owners[run_starts], runs_per_shard),
                "held": to_list_array(
                    np.diff(run_starts, append=len(shard_ids)).astype(np.int32),
                    runs_per_shard,
                ),
            }
        )


def _count_exclusive_per_shard(batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "shard"):
        for start, stop in iter_run_bounds(batch["shard"].to_numpy()):
            shingles, owners, run_lengths = (
                column[start:stop].flatten().to_numpy() for column in batch.columns[1:]
            )
            _, owners = _resolve_shingle_owners(
                shingles, np.repeat(owners, run_lengths)
            )
            owner_ids, exclusive_counts = np.unique(
                owners[owners != _MULTIPLE_OWNERS], return_counts=True
            )
            yield pa.record_batch({"owner": owner_ids, "sole": exclusive_counts})


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and their owners, using ``_MULTIPLE_OWNERS`` for shared shingles."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_first = run_start_mask(shingles)
    shared_shingles = shingles[run_start_mask(owners) & ~is_first]
    shingles = shingles[is_first]
    owners = owners[is_first]
    owners[np.searchsorted(shingles, shared_shingles)] = _MULTIPLE_OWNERS
    return shingles, owners
