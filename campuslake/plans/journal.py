"""Run journal that tracks which layers a refresh has started and finished.

Each event is an empty marker file, ``<run>-<input>/<layer>.<attempt>.<event>``. The journal is append-only, so it
stays consistent if the process crashes at any point.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from campuslake.sources import files

_COMPLETE = "complete"


@dataclass(frozen=True)
class Run:
    """A single refresh run, which may span several processes."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, journal_root: str, fingerprint: str) -> "Run":
        """Resume the last run if it is incomplete and has the same input fingerprint; otherwise start a new one."""
        run_folders = files.glob_paths(spark, journal_root, "[0-9]*-*")
        last_run_number, _, last_fingerprint = (
            run_folders[-1] if run_folders else "0"
        ).partition("-")
        if last_fingerprint == fingerprint:
            last_run = cls(spark, f"{journal_root}/{run_folders[-1]}")
            if not last_run._events(_COMPLETE):
                return last_run
        return cls(
            spark, f"{journal_root}/{int(last_run_number) + 1:08d}-{fingerprint}"
        )

    def attempts(self, layer: str) -> int:
        """Return the number of times the layer was started in this run."""
        return self._events(f"{layer}.*.started")

    def has_finished(self, layer: str) -> bool:
        """Return whether any attempt for the layer completed."""
        return self._events(f"{layer}.*.finished") > 0

    def record_start(self, layer: str) -> None:
        """Record the start of a new attempt for the layer."""
        files.write_text(
            self.spark, f"{self.folder}/{layer}.{self.attempts(layer) + 1}.started"
        )

    def record_finish(self, layer: str) -> None:
        """Record that the current attempt for the layer succeeded."""
        files.write_text(
            self.spark, f"{self.folder}/{layer}.{self.attempts(layer)}.finished"
        )

    def close(self) -> None:
        """Mark the run as complete so that the next refresh starts a new run."""
        files.write_text(self.spark, f"{self.folder}/{_COMPLETE}")

    def _events(self, pattern: str) -> int:
        return len(files.glob_paths(self.spark, self.folder, pattern))
