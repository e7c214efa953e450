"""Shared streaming logic for reading a file source and starting or resuming a query."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from campuslake.functions.quoting import quoted, to_ddl_schema
from campuslake.model import Table
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.runtime import session_settings
from campuslake.sources.lake import Lake

# The set of seen IDs is unbounded, so store state on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BYTES_PER_BATCH = 16 * 2**30


def with_first_seen_markers(stream_df: DataFrame, *key_cols: str) -> DataFrame:
    """Flag input rows with ``is_arrival`` and add a key-only marker row in the batch where each key first appears.

    State tracks keys rather than full rows. This uses an aggregation, which must run in update mode, because
    streaming ``dropDuplicates`` shuffles every row and would send all duplicates of a hot key to one task.
    ``current_timestamp`` is fixed per batch and checkpointed, so even on replay a key is new if and only if it has
    been seen with a single batch timestamp.
    """
    timestamped_df = project(stream_df, *key_cols, batch_time="current_timestamp()")
    seen_keys_df = summarise(
        timestamped_df, *key_cols, is_new="min(batch_time) = max(batch_time)"
    )
    return union_all(
        [
            derive(stream_df, is_arrival="true"),
            project(seen_keys_df.filter("is_new"), *key_cols, is_arrival="false"),
        ]
    )


def select_new_rows(batch_df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a micro-batch from ``with_first_seen_markers``, returning one input row per new key."""
    value_cols = [
        name for name in batch_df.columns if name not in (*key_cols, "is_arrival")
    ]
    agg_exprs = {
        name: f"any_value({quoted(name)}) FILTER (WHERE is_arrival)"
        for name in value_cols
    }
    return (
        summarise(batch_df, *key_cols, **agg_exprs, is_new="bool_or(NOT is_arrival)")
        .filter("is_new")
        .drop("is_new")
    )


class StreamJob(ABC):
    """Base class for jobs that update one lake table from incoming Parquet files of the ``source`` table.

    Checkpoints are stored in ``streams/<name>`` under the lake root.
    """

    def __init__(self, lake: Lake, name: str, source: Table) -> None:
        self.spark = lake.spark
        self.root = f"{lake.root}/streams/{name}"
        self.source = source

    def start(
        self,
        inbox: str,
        *,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, reading files recursively from ``inbox`` with the declared schema.

        Any backlog is processed in bounded micro-batches. With a trigger ``interval``, such as "1 minute", the query
        keeps running; otherwise it stops after processing the available files. ``state_partitions`` defaults to the
        session's shuffle partition count and cannot be changed after the first start.
        """
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        reader = self.spark.readStream.schema(
            to_ddl_schema(self.source.delivered_types)
        )
        stream_df = reader.options(recursiveFileLookup=True, **rate_limit).parquet(
            inbox
        )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer(stream_df)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
        )

        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # The query copies the session config at startup, so the original settings can be restored afterwards.
        with session_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, inbox: str, **start_options: int | None) -> DataFrame:
        """Process all files that have arrived since the last run, and return the table. See ``start``."""
        self.start(inbox, **start_options).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return the writer for the output table."""
