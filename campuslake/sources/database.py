"""JDBC export of marts to a SQL database, for dashboards that cannot read the lake."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StringType

from campuslake.errors import PublishError
from campuslake.functions.quoting import to_ddl_schema

ROWS_PER_INSERT = 1_000
LOAD_ATTEMPTS = 3

_REQUIRED_VARIABLES = ("POSTGRES_USER", "POSTGRES_PASSWORD", "POSTGRES_DB")
_DERBY_MAX_PRECISION = 31
_DERBY_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database, accessed by at most ``connections`` concurrent tasks."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "gold"
    connections: int = 8

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Database":
        """Configure a PostgreSQL database from the standard ``POSTGRES_*`` environment variables."""
        if missing := [
            name
            for name in _REQUIRED_VARIABLES
            if not environment.get(name, "").strip()
        ]:
            raise RuntimeError(
                f"Set {', '.join(missing)} in the environment to reach the database"
            )
        host = environment.get("POSTGRES_HOST", "localhost")
        port = environment.get("POSTGRES_PORT", "5432")
        return cls(
            f"jdbc:postgresql://{host}:{port}/{environment['POSTGRES_DB']}?reWriteBatchedInserts=true",
            {
                "user": environment["POSTGRES_USER"],
                "password": environment["POSTGRES_PASSWORD"],
            },
        )

    def load(self, df: DataFrame, table: str, key: str, expected_rows: int) -> None:
        """Replace a table, with ``key`` as its primary key.

        Rows are written to a staging table, which is validated and then swapped in within one transaction,
        so a failed load leaves the existing table unchanged. A task retried after committing its inserts
        leaves duplicate rows, in which case the staging table is reloaded.
        """
        spark = df.sparkSession
        staging = f"{table}_staging"
        if not self._lists(spark):
            self._execute(spark, f"CREATE SCHEMA {self.schema}")

        for _ in range(LOAD_ATTEMPTS):
            row_count, key_count = self._fill(df, staging, key)
            if row_count <= expected_rows:
                break
        if row_count != expected_rows or key_count != expected_rows:
            raise PublishError(
                table,
                [
                    f"the database got {row_count} rows and {key_count} keys, not {expected_rows}"
                ],
            )

        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        self._execute(
            spark,
            f'ALTER TABLE {self.schema}.{staging} ALTER COLUMN "{key}" SET NOT NULL',
            f'ALTER TABLE {self.schema}.{staging} ADD PRIMARY KEY ("{key}")',
            *(
                [f"DROP TABLE {self.schema}.{table}"]
                if self._lists(spark, table)
                else []
            ),
            rename_sql.format(f"{self.schema}.{staging}", table),
        )

    def read(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a table, using parallel range partitions on ``key`` if it is an integer column."""
        full_name = f"{self.schema}.{table}"
        reader = spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True, **self.properties
        )
        bounds = reader.load(
            dbtable=f'(SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {full_name}) bounds'
        )
        if isinstance(bounds.schema[0].dataType, IntegralType):
            low, high = bounds.collect()[0]
            if low is not None:
                reader = reader.options(
                    partitionColumn=key,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        return reader.load(dbtable=full_name)

    def _fill(self, df: DataFrame, table: str, key: str) -> tuple[int, int]:
        """Overwrite a table and return its resulting row count and distinct key count."""
        options = {
            "batchsize": str(ROWS_PER_INSERT),
            "numPartitions": str(self.connections),
        }
        if type_overrides := self._column_types(df, key):
            options["createTableColumnTypes"] = to_ddl_schema(type_overrides)
        df.write.jdbc(
            self.url,
            f"{self.schema}.{table}",
            "overwrite",
            {**self.properties, **options},
        )
        with self._connection(df.sparkSession) as connection:
            counts = connection.createStatement().executeQuery(
                f'SELECT COUNT(*), COUNT(DISTINCT "{key}") FROM {self.schema}.{table}'
            )
            counts.next()
            return counts.getLong(1), counts.getLong(2)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _column_types(self, df: DataFrame, key: str) -> dict[str, str]:
        """Return type overrides for Derby, which cannot index unbounded text and would lose scale on wide decimals."""
        type_overrides = {}
        for column in df.schema if self._is_derby else ():
            if column.name == key and isinstance(column.dataType, StringType):
                type_overrides[key] = "varchar(1024)"
            elif (
                isinstance(column.dataType, DecimalType)
                and column.dataType.precision > _DERBY_MAX_PRECISION
            ):
                type_overrides[column.name] = (
                    f"decimal({_DERBY_MAX_PRECISION},{column.dataType.scale})"
                )
        return type_overrides

    def _lists(self, spark: SparkSession, table: str | None = None) -> bool:
        """Return whether the schema exists or, if ``table`` is given, whether that table exists in it."""
        normalise_case = str.upper if self._is_derby else str.lower
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            schema = normalise_case(self.schema)
            if table is None:
                return metadata.getSchemas(None, schema).next()
            return metadata.getTables(None, schema, normalise_case(table), None).next()

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC connection, rolling back any uncommitted work on exit."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database for trial runs and drop it on exit.

    It runs inside the driver JVM and opens no port, so tasks can connect to it only in local mode.
    """
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connect = spark._jvm.java.sql.DriverManager.getConnection
    url = f"jdbc:derby:memory:trial{uuid.uuid4().hex}"
    connect(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop by raising an exception.
            if error.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                raise
