"""File access through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campuslake.errors import MissingTableError

CONCURRENT_READS = 32
COPY_BUFFER_BYTES = 2**22

PARQUET_OPTIONS = {
    # A refresh stores each row up to four times, and Snappy compresses ids, digits and amounts poorly.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    # Each row group is read by one task. Small row groups allow parallel reads of a table loaded from one CSV file.
    "parquet.block.row.count.limit": 250_000,
    # Spark never reads these histograms, and they are updated for every value written.
    "parquet.size.statistics.enabled": False,
    # Without truncation, oversized min/max values would drop a column's statistics, including its null count.
    "parquet.statistics.truncate.length": 256,
}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or folder. Passing a schema avoids reading footers during planning."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        folder, _, name = path.rpartition("/")
        raise MissingTableError(name, folder) from error


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder and return a DataFrame that reads from it."""
    df.write.options(**PARQUET_OPTIONS).parquet(path, mode="overwrite")
    return read_parquet(df.sparkSession, path, df.schema)


def copy_parquet(source_df: DataFrame, path: str) -> DataFrame:
    """Like ``write_parquet``, but for a DataFrame that is an untransformed read of another Parquet folder.

    Each task copies one file byte for byte, which avoids decoding and re-encoding every value. Falls back to a
    Spark write if Python cannot access the filesystem from the executors.
    """
    spark = source_df.sparkSession
    source_uris = source_df.inputFiles()
    # An empty write overwrites the folder and leaves a single schema-only file.
    target_uri = (
        write_parquet(source_df.limit(0), path).inputFiles()[0].rpartition("/")[0]
    )

    def copy_file(source_uri: str) -> bool:
        try:
            (src_fs, src_path), (dst_fs, dst_folder) = FileSystem.from_uri(
                source_uri
            ), FileSystem.from_uri(target_uri)
            temp_path = f"{dst_folder}/_copy-{uuid.uuid4().hex}"
            with src_fs.open_input_stream(
                src_path
            ) as reader, dst_fs.open_output_stream(temp_path) as writer:
                shutil.copyfileobj(reader, writer, COPY_BUFFER_BYTES)
            dst_fs.move(temp_path, f"{dst_folder}/{src_path.rpartition('/')[2]}")
        except (ArrowException, OSError):
            return False
        return True

    if source_uris and all(
        spark.sparkContext.parallelize(source_uris, len(source_uris))
        .map(copy_file)
        .collect()
    ):
        return read_parquet(spark, path, source_df.schema)
    return write_parquet(source_df, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, relative to the folder."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**30) -> bytes:
    """Read up to ``max_bytes`` from the start of a file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def read_first_bytes(
    spark: SparkSession, paths: Sequence[str], max_bytes: int
) -> Iterator[bytes]:
    """Yield up to ``max_bytes`` from the start of each file, reading the files concurrently."""
    with ThreadPoolExecutor(CONCURRENT_READS) as pool:
        yield from pool.map(lambda path: read_bytes(spark, path, max_bytes), paths)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file, such as a marker, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file, creating parent folders as needed."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
