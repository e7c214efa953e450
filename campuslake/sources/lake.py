"""Directory layout of the data lake under a single output root.

bronze/<domain>/<table>       all source fields, stored as strings
silver/<domain>/<table>       typed and cleansed tables
quarantine/<domain>/<table>   rejected rows, with the rejection reason
undeclared/<domain>/<table>   tables without a declared schema, with inferred types
warehouse/<mart>/<a or b>     data files of the published catalog tables
gold/<mart>/<a or b>          Parquet exports of the published marts
reports/<report>              quality gate results, audits, findings and KPIs
balances/, history/           tables maintained by incremental loads
streams/<job>                 checkpoints and output tables of streaming jobs
journal/                      log of the layers each refresh has started and finished
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campuslake.model import TABLES, Table
from campuslake.runtime import run_concurrently, new_work_folder, get_shared_folder
from campuslake.sources import files
from campuslake.sources.tables import Tables, TableSet
from campuslake.sources.versions import VersionedFolder
from campuslake.sources.warehouse import Warehouse

_VISIBLE_GLOB = "[!_.]*"
_MANIFEST_FILE = "_tables.json"


@dataclass(frozen=True)
class Folder:
    """Parquet tables at ``<root>/<name>``."""

    spark: SparkSession
    root: str
    _schemas: dict[str, StructType] = field(default_factory=dict, repr=False)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written files."""
        written_df = files.write_parquet(rows, f"{self.root}/{name}")
        self._schemas[name] = rows.schema
        return written_df

    def read(self, name: str) -> DataFrame:
        """Read a table, using the cached schema if this instance wrote it and inferring the schema otherwise."""
        return files.read_parquet(
            self.spark, f"{self.root}/{name}", self._schemas.get(name)
        )


class Layer(Folder):
    """Parquet tables at ``<root>/<domain>/<table>``."""

    def write_all(self, tables: TableSet) -> TableSet:
        """Write the tables concurrently, replace the manifest and return a TableSet over the written files."""
        written_dfs = run_concurrently(
            self.spark,
            lambda name: self.write(f"{tables.domains[name]}/{name}", tables[name]),
            tables,
        )
        self.record_contents(tables.domains)
        folders = {
            name: f"{self.root}/{domain}/{name}"
            for name, domain in tables.domains.items()
        }
        return TableSet(self.root, tables.domains, written_dfs.__getitem__, folders)

    def record_contents(self, domains: Mapping[str, str]) -> None:
        """Write the layer's table manifest, so that stale directories from earlier loads are ignored."""
        files.write_text(
            self.spark, f"{self.root}/{_MANIFEST_FILE}", json.dumps(dict(domains))
        )

    def tables(self) -> TableSet:
        """Return the manifest's tables or, without one, all table directories and ``<table>.parquet`` files."""
        manifest = {}
        if files.glob_paths(self.spark, self.root, _MANIFEST_FILE):
            manifest = json.loads(
                files.read_bytes(self.spark, f"{self.root}/{_MANIFEST_FILE}")
            )
            relative_paths = [f"{domain}/{name}" for name, domain in manifest.items()]
        else:
            relative_paths = files.glob_paths(
                self.spark, self.root, f"{_VISIBLE_GLOB}/{_VISIBLE_GLOB}"
            )
        paths = {
            path.split("/")[1].removesuffix(".parquet"): path for path in relative_paths
        }
        domains = {name: path.split("/")[0] for name, path in paths.items()}
        # Externally written tables may be partitioned or have schemas that differ between files.
        folders = {
            name: f"{self.root}/{path}"
            for name, path in paths.items()
            if name in manifest
        }
        return TableSet(
            self.root, domains, lambda name: self.read(paths[name]), folders
        )


@dataclass(frozen=True)
class Lake:
    """All job outputs under one root, along with the source table definitions in ``declared``."""

    spark: SparkSession
    root: str
    declared: Mapping[str, Table]
    bronze: Layer
    silver: Layer
    quarantine: Layer
    undeclared: Layer
    warehouse: Warehouse
    exports: VersionedFolder
    reports: Folder

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | None = None,
        namespace: str = "gold",
        declared: Mapping[str, Table] = TABLES,
    ) -> "Lake":
        """Return the lake at ``root``, defaulting to a new directory under ``spark.checkpoint.dir``."""
        root = root.rstrip("/") if root else new_work_folder(spark, "lake")
        return cls(
            spark,
            root,
            declared,
            bronze=Layer(spark, f"{root}/bronze"),
            silver=Layer(spark, f"{root}/silver"),
            quarantine=Layer(spark, f"{root}/quarantine"),
            undeclared=Layer(spark, f"{root}/undeclared"),
            warehouse=Warehouse(spark, f"{root}/warehouse", namespace),
            exports=VersionedFolder(spark, f"{root}/gold"),
            reports=Folder(spark, f"{root}/reports"),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> "Lake":
        """Create a lake for dry runs, isolated from published data in a new directory and namespace."""
        return cls.at(spark, namespace=f"gold_{uuid.uuid4().hex}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create a lake in a new scratch directory, using the ``gold`` namespace unless it has persistent tables."""
        lake = cls.at(spark)
        return (
            cls.empty(spark)
            if lake.warehouse.has_tables_outside(get_shared_folder(spark))
            else lake
        )

    def marts(self) -> Tables:
        """Return the published marts from the catalog, falling back to their exports if the namespace is missing."""
        if self.spark.catalog.databaseExists(self.warehouse.namespace):
            return self.warehouse
        return TableSet(
            self.exports.root,
            dict.fromkeys(self.exports.names(), "gold"),
            self.exports.read,
        )


def attach(spark: SparkSession, output_root: str, namespace: str = "gold") -> Lake:
    """Register the marts published under ``output_root`` as ``<namespace>.<mart>`` without writing any files."""
    lake = Lake.at(spark, output_root, namespace)
    if not lake.warehouse.attach():
        raise FileNotFoundError(f"No mart has been published below {output_root}")
    return lake
