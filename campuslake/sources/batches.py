"""Parquet tables written in numbered batches, for incremental loads and streaming.

Each batch is written to its own folder and becomes visible only once its commit marker exists. A job that
computes batch n from the table state ``before`` n can therefore be stopped and rerun at any point, and writes
only the changed rows. Each table supports one writer at a time.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from campuslake.functions.quoting import quoted
from campuslake.operators.frames import derive, create_literal_table
from campuslake.sources import files

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT_FOLDERS = ("snapshot-a", "snapshot-b")


class _BatchTable(ABC):
    """Base class for append and upsert tables. Reads include each row's batch id in a ``batch`` column."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, compact_every: int = 24
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self._empty = create_literal_table(spark, [], f"{schema}, batch bigint")

    def batches(self) -> list[int]:
        """Return the sorted ids of committed batches that still have their own folder. Always includes the latest."""
        return sorted(self._committed("batch-*"))

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch. The write is skipped if the id is already in ``batches``."""
        committed = self.batches()
        if batch_id not in committed:
            if committed and batch_id < committed[-1]:
                raise ValueError(
                    f"Batch {batch_id} comes too late: {self.root} already holds batch {committed[-1]}"
                )
            self._store(
                derive(df, batch=f"{batch_id}L"), self._folder_for(batch_id), batch_id
            )
        self._compact()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch listed in ``batches``."""
        return self._scan(
            [
                folder
                for marker_id, folder in self._committed("batch-*").items()
                if marker_id == batch_id
            ]
        )

    @abstractmethod
    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state before the given batch."""

    @abstractmethod
    def _compact(self) -> None:
        """Compact the recent batches once ``compact_every`` of them have accumulated."""

    def _folder_for(self, batch_id: int) -> str:
        return f"batch-{batch_id}"

    def _committed(self, pattern: str, before: int | None = None) -> dict[int, str]:
        """Return the committed folders that match a glob pattern, keyed by the batch id in their marker."""
        markers = files.glob_paths(
            self.spark, self.root, f"{pattern}/{_COMMIT_MARKER}-*"
        )
        folders = sorted(
            (int(marker.rpartition("-")[2]), marker.partition("/")[0])
            for marker in markers
        )
        return {
            batch_id: folder
            for batch_id, folder in folders
            if before is None or batch_id < before
        }

    def _store(self, df: DataFrame, folder: str, batch_id: int) -> None:
        typed_df = df.selectExpr(
            *(f"CAST({quoted(name)} AS {dtype})" for name, dtype in self._empty.dtypes)
        )
        typed_df.write.parquet(f"{self.root}/{folder}", mode="overwrite")
        files.write_text(
            self.spark, f"{self.root}/{folder}/{_COMMIT_MARKER}-{batch_id}"
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._empty
        return self.spark.read.schema(self._empty.schema).parquet(
            *(f"{self.root}/{name}" for name in folders)
        )


class AppendTable(_BatchTable):
    """An append-only batch table.

    Every ``compact_every`` batches are compacted into an immutable segment. Their folders are reused only after
    another ``compact_every`` batches, so that in-flight reads can finish and the folder count stays bounded.
    """

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those written before the given batch."""
        segments, uncompacted = self._folders()
        df = self._scan([*segments, *uncompacted])
        return df if before is None else df.filter(f"batch < {before}")

    def _compact(self) -> None:
        if len(uncompacted := self._folders()[1]) >= self.compact_every:
            last_batch_id = self.batches()[-1]
            self._store(
                self._scan(uncompacted), f"segment-{last_batch_id}", last_batch_id
            )

    def _folder_for(self, batch_id: int) -> str:
        folders = list(self._committed("batch-*").values())
        if (
            len(folders) >= 2 * self.compact_every
            and folders[0] not in self._folders()[1]
        ):
            return folders[0]
        return super()._folder_for(batch_id)

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the segment folders and the folders of uncompacted batches."""
        segments = self._committed("segment-*")
        batches = self._committed("batch-*").items()
        return list(segments.values()), [
            name
            for batch_id, name in batches
            if not segments or batch_id > max(segments)
        ]


class UpsertTable(_BatchTable):
    """A batch table that upserts rows by ``key``. Keys must be unique within a batch.

    Every ``compact_every`` batches the current rows are written as a snapshot, so a read never has to merge
    more batches than that. Snapshots alternate between two folders, and the batches are retained as a change log.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 24,
    ) -> None:
        super().__init__(spark, root, schema, compact_every)
        self.key = list(key)

    def _compact(self) -> None:
        base_folder, *change_folders = self._folders()
        if len(change_folders) >= self.compact_every:
            inactive_folder = next(
                folder for folder in _SNAPSHOT_FOLDERS if folder != base_folder
            )
            self._store(self.read(), inactive_folder, self.batches()[-1])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row for each key, optionally considering only batches before the given one.

        Only the changes are ranked. The base is anti-joined on their keys, which avoids shuffling the base
        as long as the changes are small enough to broadcast.
        """
        folders = self._folders(before)
        base = self._scan(folders[:1])
        changes = self._scan(folders[1:])
        if len(folders) < 2:
            return base
        unchanged = base.join(changes.select(*self.key), self.key, "left_anti")
        if len(folders) > 2:
            rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self.key))} ORDER BY batch DESC)"
            changes = derive(changes, age=rank_expr).filter("age = 1").drop("age")
        return changes.unionByName(unchanged)

    def _folders(self, before: int | None = None) -> list[str]:
        """Return the latest snapshot folder, if any, followed by the folders of later batches."""
        batches = self._committed("batch-*", before)
        if not (snapshots := self._committed("snapshot-*", before)):
            return list(batches.values())
        snapshot_id = max(snapshots)
        return [
            snapshots[snapshot_id],
            *(folder for batch_id, folder in batches.items() if batch_id > snapshot_id),
        ]
