"""Join skew handling: detect hot keys before a join and salt them to spread their rows across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from campuslake.functions.quoting import quoted
from campuslake.operators.frames import derive, project

SALT_COLUMN = "_salt"

# Salt value for non-skewed keys, whose rows all stay in one task.
UNSALTED = -1

# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning; all rows are joined.
# If the sample is too small to be reliable, the full table is counted instead.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_ROWS = 500
MIN_KEY_OCCURRENCES = 5

# Any key beyond this limit accounts for at most 0.1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 1_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total file size of the DataFrame's sources is within the session's broadcast threshold."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_join_key_type(rows: DataFrame, dimension_df: DataFrame, key: str) -> str:
    """Return the common type the join key is coerced to, in which equal keys have equal hashes."""
    return rows.select(quoted(key)).union(dimension_df.select(quoted(key))).dtypes[0][1]


def hot_keys(
    rows: DataFrame, key: str, kind: str | None = None, min_partitions: int = 0
) -> list[int]:
    """Return the hashes of keys, including null, that each have more rows than an average shuffle partition.

    Uses the larger of ``min_partitions`` and the session's shuffle partition count.
    """
    hashes_df = project(rows, key_hash=_hash_expr(key, kind))
    for sample_df in (hashes_df.sample(SAMPLE_FRACTION, seed=0), hashes_df):
        key_counts = dict(
            sample_df.rollup("key_hash")
            .count()
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        sample_size = key_counts.pop(None, 0)
        if sample_size >= MIN_SAMPLE_ROWS:
            break
    threshold = max(
        sample_size / max(min_partitions, get_shuffle_partitions(rows)),
        MIN_KEY_OCCURRENCES,
    )
    return sorted(
        key_hash for key_hash, count in key_counts.items() if count > threshold
    )


def add_salt(
    rows: DataFrame,
    dimension_df: DataFrame,
    key: str,
    hot_key_hashes: list[int],
    min_partitions: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a lookup join, for use as an additional join key.

    Rows with a hot key are salted by partition id. This also spreads exact duplicates and, unlike a random
    salt, is deterministic across task retries. Only the dimension rows for hot keys are replicated.
    """
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in hot_key_hashes)
    is_hot = f"{_hash_expr(key, get_join_key_type(rows, dimension_df, key))} IN ({hash_literals})"
    n_salts = max(min_partitions, get_shuffle_partitions(rows))
    return (
        derive(
            rows,
            **{
                SALT_COLUMN: f"if({is_hot}, pmod(spark_partition_id(), {n_salts}), {UNSALTED})"
            },
        ),
        derive(
            dimension_df,
            **{
                SALT_COLUMN: f"explode(if({is_hot}, sequence(0, {n_salts - 1}), array({UNSALTED})))"
            },
        ),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive query execution coalesces partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _hash_expr(key: str, kind: str | None) -> str:
    return (
        f"xxhash64(CAST({quoted(key)} AS {kind}))"
        if kind
        else f"xxhash64({quoted(key)})"
    )
