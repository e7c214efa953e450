"""Versioned Parquet tables that are replaced without modifying the version being read.

Each table alternates between directories ``a`` and ``b``. A new version is written to the inactive one and committed
by adding a marker file with the next version number. Markers persist, so later sessions resolve the same version.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from campuslake.errors import MissingTableError
from campuslake.operators.skew import is_broadcastable
from campuslake.sources import files

Writer = Callable[[DataFrame, str], DataFrame]

_VERSION_MARKER_PREFIX = "_VERSION-"


class StagedVersion(NamedTuple):
    """A table version that has been written but is not yet visible to readers."""

    name: str
    location: str
    number: int
    rows: DataFrame


@dataclass(frozen=True)
class VersionedFolder:
    """Versioned tables at ``<root>/<name>``. Assumes one writer per table at a time."""

    spark: SparkSession
    root: str

    def stage(
        self, name: str, rows: DataFrame, writer: Writer | None = None
    ) -> StagedVersion:
        """Write the next version to the inactive directory without committing it."""
        version, folder = self._newest(name)
        location = f"{self.root}/{name}/{'b' if folder == 'a' else 'a'}"
        return StagedVersion(
            name, location, version + 1, (writer or files.write_parquet)(rows, location)
        )

    def commit(self, staged: StagedVersion) -> DataFrame:
        """Make a staged version current by writing its marker file."""
        files.write_text(
            self.spark, f"{staged.location}/{_VERSION_MARKER_PREFIX}{staged.number}"
        )
        return staged.rows

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage, commit and return a new table version. On failure, the previous version remains current."""
        return self.commit(self.stage(name, rows))

    def copy(self, name: str, source_df: DataFrame) -> DataFrame:
        """Like ``write``, for a DataFrame over an entire Parquet directory. Copies the files unless it is small."""
        return self.commit(
            self.stage(
                name,
                source_df,
                None if is_broadcastable(source_df) else files.copy_parquet,
            )
        )

    def location(self, name: str) -> str:
        """Return the directory of the current version."""
        if not (folder := self._newest(name)[1]):
            raise MissingTableError(name, self.root)
        return f"{self.root}/{name}/{folder}"

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return files.read_parquet(self.spark, self.location(name))

    def names(self) -> list[str]:
        """List the tables that have a committed version."""
        return sorted(
            {
                marker.split("/")[0]
                for marker in files.glob_paths(
                    self.spark, self.root, f"*/?/{_VERSION_MARKER_PREFIX}*"
                )
            }
        )

    def _newest(self, name: str) -> tuple[int, str]:
        markers = files.glob_paths(
            self.spark, f"{self.root}/{name}", f"?/{_VERSION_MARKER_PREFIX}*"
        )
        return max(
            ((int(marker.rpartition("-")[2]), marker[0]) for marker in markers),
            default=(0, ""),
        )
