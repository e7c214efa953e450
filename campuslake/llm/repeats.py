"""Remove repeated passages using a depth-limited radix sort of all suffixes.

Suffixes are sorted only by their first ``window`` bytes, most significant digit first. A suffix is pruned once it
is the only member of its group, so the groups that remain at full depth are exactly the repeated windows.

1. The first digit of a suffix is its window's anchor (see ``suffixes``). Consecutive suffixes that share an anchor
   are grouped into runs, so the full corpus pass shuffles one small row per run rather than one per byte.
2. Runs are deduplicated by digest and counted, so even a passage that occurs in every document is sorted once.
3. Buckets that are too large for a task are split by the next bytes around the anchor, in additional shuffles.
4. Each task finishes sorting its buckets on the raw bytes, eight at a time.

Lengths and positions are measured in symbols of ``unit`` bytes. A symbol is either a byte of the text or, for
word-level passages, the hash of a word.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest

from campuslake.llm import shingles, suffixes
from campuslake.llm.execution import (
    Batches,
    split_batches_by_size,
    rebatch_by_group,
    map_batches,
    concat_ranges,
    run_start_mask,
    staged,
)
from campuslake.llm.expressions import skew_join_findings, select_keyed_texts
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.joins import lookup

WINDOW_BYTES = 400
PASSAGE_WORDS = 50

# Maximum distinct runs per bucket at sort time, and the factor by which each pass narrows oversized buckets.
RUNS_PER_BUCKET = 2_000
FAN_OUT = 8

_BYTE, _WORD = 1, 8
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_runs: int = RUNS_PER_BUCKET,
    *,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 ``text``, the maximal ``removed`` spans
    (end exclusive) and the ``kept`` bytes, which may split a character. All occurrences are removed, including
    overlapping ones in the same text, and matches never cross documents. Null text is treated as empty, and text
    shorter than the window is unchanged. Duplicate rows count as repeats of each other, null ids are preserved,
    and empty input produces an empty result.

    A repeated passage may not fill a byte window if its words are short or its lines have been rewrapped. If
    ``passage_words`` is set, an additional ``passages`` column reports the maximal spans, as zero-based word
    offsets, covered by repeated sequences of that many words. Words are tokenized as in ``shingles`` and compared
    by 64-bit hash. This column does not affect what is removed.
    """
    if not 1 <= window <= suffixes.WINDOWS_AT_ONCE:
        raise ValueError(f"The window must have 1 to {suffixes.WINDOWS_AT_ONCE} bytes")
    if passage_words is not None and not 1 <= passage_words <= suffixes.WINDOWS_AT_ONCE:
        raise ValueError(f"A passage must have 1 to {suffixes.WINDOWS_AT_ONCE} words")
    texts = derive(select_keyed_texts(docs), text="binary(text)")
    findings = _mark_repeated_windows(texts, window, _BYTE, bucket_runs)
    extra_columns = {}
    schema = f"doc_id {{doc_id}}, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    if passage_words is not None:
        findings = findings.join(
            staged(_find_repeated_passages(texts, passage_words, bucket_runs)),
            "key",
            "full",
        )
        extra_columns = {"passages": "coalesce(passages, array())"}
        schema += f", passages {_SPANS_TYPE}"
    marked_texts = project(
        skew_join_findings(texts, findings),
        "text",
        "marks",
        doc_id="key.id",
        **extra_columns,
    )
    return map_batches(
        marked_texts, partial(_remove_marked_spans, window=window), schema
    )


def _find_repeated_passages(
    texts: DataFrame, window: int, bucket_runs: int
) -> DataFrame:
    """Return the ``passages`` covered by repeated word windows for each candidate text."""
    marks = _mark_repeated_windows(texts, window, _WORD, bucket_runs)
    return map_batches(
        marks,
        partial(_marks_to_passages, window=window),
        f"key {{key}}, passages {_SPANS_TYPE}",
    )


def _mark_repeated_windows(
    texts: DataFrame, window: int, unit: int, bucket_runs: int
) -> DataFrame:
    """Sort all suffixes and return ``marks`` per candidate text: +1/-1 ranges that sum to its repeated windows."""
    candidate_runs = staged(_find_runs_with_shared_anchor(texts, window, unit))
    buckets = _split_oversized_buckets(
        _deduplicate_runs(texts, candidate_runs.filter("contested"), window, unit),
        window,
        unit,
        bucket_runs,
    )
    unique_runs = map_batches(
        buckets.repartition("bucket").sortWithinPartitions("bucket"),
        partial(_find_unique_windows, window=window, unit=unit),
        "key {key}, start int, windows int",
    )
    # Subtracting unique windows, rather than emitting repeated ones, avoids joining a hot group back to its members.
    marks = union_all(
        [
            project(candidate_runs, "key", "start", "windows", step="1"),
            derive(unique_runs, step="-1"),
        ]
    )
    # Duplicate rows share a key and produce identical marks, which collect_set deduplicates.
    return summarise(marks, "key", marks="collect_set(array(start, windows, step))")


def _find_runs_with_shared_anchor(
    texts: DataFrame, window: int, unit: int
) -> DataFrame:
    """Return runs that share their anchor with another. A bucket is ``contested`` unless all its runs are identical."""
    schema = "key {key}, start int, windows int, anchor_at int, bucket long, digest_high long, digest_low long"
    runs = staged(
        map_batches(texts, partial(_extract_runs, window=window, unit=unit), schema)
    )
    bucket_stats = summarise(
        runs,
        "bucket",
        runs="count(*)",
        contested="min(digest_high) != max(digest_high)",
    )
    return lookup(runs, bucket_stats.filter("runs > 1").drop("runs"), "bucket", "inner")


def _deduplicate_runs(
    texts: DataFrame, runs: DataFrame, window: int, unit: int
) -> DataFrame:
    """Return each distinct run's bytes (``piece``), occurrence count (``copies``) and one representative location."""
    location_expr = "min(struct(key, start, windows, anchor_at))"
    distinct_runs = summarise(
        runs,
        "bucket",
        "digest_high",
        "digest_low",
        copies="count(*)",
        place=location_expr,
    )
    runs_by_key = summarise(
        distinct_runs.select("bucket", "copies", "place.*"),
        "key",
        runs="collect_list(struct(bucket, copies, start, windows, anchor_at))",
    )
    schema = "key {key}, bucket long, copies long, start int, windows int, anchor_at int, piece binary"
    return map_batches(
        skew_join_findings(texts, runs_by_key, "inner"),
        partial(_pieces, window=window, unit=unit),
        schema,
    )


def _split_oversized_buckets(
    pieces: DataFrame, window: int, unit: int, bucket_runs: int
) -> DataFrame:
    """Split buckets until none exceeds ``bucket_runs``. At a band width of 1, a bucket is a single distinct window."""
    completed_dfs = []
    width = window
    while width > 1:
        pieces = staged(pieces)
        oversized_buckets = staged(
            summarise(pieces, "bucket", runs="count(*)").filter(f"runs > {bucket_runs}")
        )
        if oversized_buckets.isEmpty():
            break
        width = max(1, width // FAN_OUT)
        completed_dfs.append(lookup(pieces, oversized_buckets, "bucket", "left_anti"))
        pieces = _rebucket_by_next_digit(
            lookup(pieces, oversized_buckets, "bucket", "left_semi"),
            window,
            unit,
            width,
        )
    return union_all([*completed_dfs, pieces])


def _rebucket_by_next_digit(
    pieces: DataFrame, window: int, unit: int, width: int
) -> DataFrame:
    """Split pieces into bands of ``width`` anchor offsets, bucketed by the bytes common to all windows in a band."""
    bands = derive(
        pieces,
        band=f"explode(sequence((anchor_at - windows + 1) div {width}, anchor_at div {width}))",
    )
    bands = derive(bands, core=f"int(anchor_at - band * {width})")
    bands = derive(
        bands, first=f"greatest(core - {width - 1}, 0)", last="least(core, windows - 1)"
    )
    rebucketed = project(
        bands,
        "key",
        "copies",
        bucket=f"xxhash64({width}, band, substring(piece, core * {unit} + 1, {(window - width + 1) * unit}))",
        start="start + first",
        windows="last - first + 1",
        anchor_at="anchor_at - first",
        piece=f"substring(piece, first * {unit} + 1, (last - first + {window}) * {unit})",
    )
    location_expr = "min(struct(key, start, windows, anchor_at))"
    distinct_pieces = summarise(
        rebucketed, "bucket", "piece", copies="sum(copies)", place=location_expr
    )
    return distinct_pieces.select("bucket", "piece", "copies", "place.*")


def _encode_symbols(texts: pa.Array, unit: int) -> list[bytes]:
    """Return each text as raw bytes or concatenated word hashes, depending on ``unit``."""
    if unit == _BYTE:
        return texts.to_pylist()
    return [
        word_hashes.tobytes()
        for word_hashes in shingles.hash_words(texts.cast(pa.string(), safe=False))
    ]


def _extract_runs(batches: Batches, window: int, unit: int) -> Batches:
    anchor_length = suffixes.anchor_length(window)
    for batch in split_batches_by_size(batches, "text", 1 << 20):
        locations, hashes = [], bytearray()
        for row, text in enumerate(_encode_symbols(batch["text"], unit)):
            for start, n_windows, anchor in suffixes.find_anchored_runs(
                text, window, unit
            ):
                locations += row, start, n_windows, anchor - start
                hashes += xxh3_64_digest(
                    text[anchor * unit : (anchor + anchor_length) * unit]
                )
                hashes += blake2b(
                    text[start * unit : (start + n_windows + window - 1) * unit],
                    digest_size=16,
                ).digest()
        row_indices, *location_columns = (
            np.array(locations, dtype=np.int32).reshape(-1, 4).T
        )
        yield pa.record_batch(
            [
                batch["key"].take(row_indices),
                *location_columns,
                *np.frombuffer(hashes, dtype="<i8").reshape(-1, 3).T,
            ],
            names=[
                "key",
                "start",
                "windows",
                "anchor_at",
                "bucket",
                "digest_high",
                "digest_low",
            ],
        )


def _pieces(batches: Batches, window: int, unit: int) -> Batches:
    for batch in split_batches_by_size(batches, "text", 1 << 22):
        texts, row_indices = _encode_symbols(
            batch["text"], unit
        ), pc.list_parent_indices(batch["runs"])
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        locations = zip(
            *(
                column.to_numpy().tolist()
                for column in (row_indices, runs["start"], runs["windows"])
            )
        )
        pieces = [
            texts[row][start * unit : (start + n_windows + window - 1) * unit]
            for row, start, n_windows in locations
        ]
        yield runs.add_column(0, "key", batch["key"].take(row_indices)).append_column(
            "piece", pa.array(pieces, pa.binary())
        )


def _find_unique_windows(batches: Batches, window: int, unit: int) -> Batches:
    """Sort complete buckets to full depth and yield the runs of windows that occur exactly once."""
    for batch in rebatch_by_group(
        split_batches_by_size(batches, "piece", 1 << 18), "bucket"
    ):
        window_counts, anchor_offsets, starts = (
            batch[name].to_numpy() for name in ("windows", "anchor_at", "start")
        )
        piece_indices = np.repeat(np.arange(len(batch)), window_counts)
        window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
        positions = (
            np.arange(len(piece_indices)) + piece_indices * (window - 1)
        ) * unit
        buckets = (
            np.cumsum(run_start_mask(batch["bucket"].to_numpy()))[piece_indices]
            * window
            + anchor_offsets[piece_indices]
            - window_offsets
        )
        data = b"".join(batch["piece"].to_pylist())
        is_tied = np.zeros(len(data), dtype=bool)
        is_tied[
            suffixes.find_tied_suffixes(data, positions, buckets, window * unit)
        ] = True

        unique_indices = np.flatnonzero(
            ~is_tied[positions] & (batch["copies"].to_numpy() == 1)[piece_indices]
        )
        run_starts = np.flatnonzero(
            run_start_mask(unique_indices - np.arange(len(unique_indices)))
            | run_start_mask(piece_indices[unique_indices])
        )
        row_indices = piece_indices[unique_indices[run_starts]]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "start": pa.array(
                    starts[row_indices] + window_offsets[unique_indices[run_starts]],
                    pa.int32(),
                ),
                "windows": pa.array(
                    np.diff(run_starts, append=len(unique_indices)), pa.int32()
                ),
            }
        )


def _marks_to_passages(batches: Batches, window: int) -> Batches:
    for batch in batches:
        passages = [
            list(zip(*_get_covered_ranges(marks, window))) for marks in batch["marks"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "passages": pa.array(passages, _SPANS_ARROW_TYPE)}
        )


def _remove_marked_spans(batches: Batches, window: int) -> Batches:
    for batch in split_batches_by_size(batches, "text", 1 << 22):
        cleaned_texts, removed_spans = batch["text"].to_pylist(), [[]] * len(batch)
        for row in pc.indices_nonzero(batch["marks"].is_valid()).to_pylist():
            starts, ends = _get_covered_ranges(batch["marks"][row], window)
            removed_spans[row] = list(zip(starts, ends))
            cleaned_texts[row] = b"".join(
                cleaned_texts[row][start:stop]
                for start, stop in zip([0, *ends], [*starts, None])
            )
        result = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "removed": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
        yield (
            result.append_column("passages", batch["passages"])
            if "passages" in batch.schema.names
            else result
        )


def _get_covered_ranges(
    marks: pa.ListScalar, window: int
) -> tuple[list[int], list[int]]:
    """Return the starts and ends of the merged ranges covered by windows whose marks have a positive sum."""
    run_starts, window_counts, deltas = (
        marks.values.flatten().to_numpy().reshape(-1, 3).T
    )
    boundaries, boundary_indices = np.unique(
        np.concatenate([run_starts, run_starts + window_counts]), return_inverse=True
    )
    repeated_indices = np.flatnonzero(
        np.cumsum(np.bincount(boundary_indices, np.concatenate([deltas, -deltas]))) > 0
    )
    starts = boundaries[repeated_indices]
    ends = boundaries[repeated_indices + 1] + window - 1
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return (
        np.delete(starts, merge_indices + 1).tolist(),
        np.delete(ends, merge_indices).tolist(),
    )
