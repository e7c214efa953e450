"""Execution helpers for corpus jobs: materialized intermediate tables and size-bounded Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from campuslake.runtime import materialise, new_work_folder, session_settings
from campuslake.sources import files

Batches = Iterator[pa.RecordBatch]

# Each task holds several copies of a batch in off-heap memory.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss, and clean up its shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialise(df)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this package. ``{name}`` in the schema expands to that column's type.

    Sets the Arrow batch size limit to ``BATCH_BYTES`` unless the session already has one. The setting is not
    restored, because the result is lazy and the caller decides when it is evaluated.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    _distribute_package(spark)
    return df.mapInArrow(func, schema.format_map(dict(df.dtypes)))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches into slices with about ``target_bytes`` of ``column`` data. Individual values are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, stop in iter_run_bounds(end_offsets // target_bytes):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def rebatch_by_group(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by the numeric ``column``."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[column].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        elif buffer and buffer[0][column][0].as_py() != keys[0]:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return zip(starts, [*starts[1:], len(values)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values``, with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts, dtype=np.int64)), pa.int32()), values
    )


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext.

    Skipped if the package was loaded from an archive, which Spark distributes itself.
    """
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_work_folder(spark, _PACKAGE_DIR.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)
