"""Published marts: catalog tables that are replaced by switching their location.

A new version is staged in an inactive directory, where it can be audited. Publishing marks that directory as current
and then updates the catalog, so no data is copied and readers never see a partial table. The version markers are the
source of truth: ``attach`` uses them to populate a new catalog or repair one left stale by a crash.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from campuslake.errors import MissingTableError
from campuslake.functions.quoting import literal, quoted, to_ddl_schema
from campuslake.sources import files
from campuslake.sources.tables import TableSet
from campuslake.sources.versions import StagedVersion, VersionedFolder


class Warehouse(Mapping[str, DataFrame]):
    """The tables in one catalog namespace, with their data files under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.namespace = namespace
        self._versions = VersionedFolder(spark, self.root)

    def stage(self, name: str, df: DataFrame) -> StagedVersion:
        """Write the next version of a table without modifying the published version."""
        return self._versions.stage(name, df)

    def publish(self, staged: StagedVersion) -> DataFrame:
        """Commit a staged version and register it in the catalog, creating the namespace and table if needed."""
        self._register(staged.name, staged.location, self._versions.commit(staged))
        return self[staged.name]

    def attach(self) -> list[str]:
        """Register the latest published version of each table in the session catalog and return the table names."""
        names = self._versions.names()
        for name in names:
            location = self._versions.location(name)
            if name not in self or self._location(name) != location:
                self._register(name, location, files.read_parquet(self.spark, location))
        return names

    def tables(self, names: Iterable[str]) -> TableSet:
        """Return the requested tables, skipping any that are not published."""
        locations = {name: self._location(name) for name in names if name in self}
        owned_locations = {
            name: location
            for name, location in locations.items()
            if location.startswith(f"{self.root}/{name}/")
        }
        return TableSet(
            f"namespace {self.namespace}",
            dict.fromkeys(locations, "gold"),
            self.__getitem__,
            owned_locations,
        )

    def has_tables_outside(self, folder: str) -> bool:
        """Return whether any table in the namespace is stored outside ``folder``."""
        prefix = f"{files.qualify_path(self.spark, folder)}/"
        return not all(self._location(name).startswith(prefix) for name in self)

    def _register(self, name: str, location: str, df: DataFrame) -> None:
        table = self._identifier(name)
        location_clause = f"LOCATION {literal(location)}"
        if name in self and self[name].dtypes == df.dtypes:
            self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
        else:
            # The session catalog cannot change schema and location in one step. DROP TABLE keeps the data files.
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.namespace)} LOCATION {literal(self.root)}"
            )
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(
                f"CREATE TABLE {table} ({to_ddl_schema(dict(df.dtypes))}) USING parquet {location_clause}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(name, f"namespace {self.namespace}")
        return self.spark.sql(f"SELECT * FROM {self._identifier(name)}")

    def __contains__(self, name: object) -> bool:
        return self.spark.catalog.tableExists(self._identifier(str(name)))

    def __iter__(self) -> Iterator[str]:
        if self.spark.catalog.databaseExists(self.namespace):
            tables = self.spark.sql(
                f"SHOW TABLES IN {quoted(self.namespace)}"
            ).collect()
            yield from (table.tableName for table in tables if not table.isTemporary)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _identifier(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def _location(self, name: str) -> str:
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier(name)} AS JSON"
        ).first()
        return unquote(json.loads(metadata_json).get("location", "")).rstrip("/")
