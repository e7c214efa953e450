"""Readers for the Parquet extract of the source systems: 18 tables in 12 datasets named ``<name>.parquet``.

Numeric columns are typed and dates are still strings, so an extract can be used as the Bronze layer.
"""

from pyspark.sql import DataFrame, SparkSession

from campuslake.functions.quoting import literal, to_ddl_schema
from campuslake.model import TABLES, STRING, BIGINT, Table
from campuslake.sources import files
from campuslake.sources.tables import TableSet, cleanse_tables

# Tables stored in a shared dataset, where source_table identifies each row's table and record_id holds its key.
BUNDLES = {
    "courses": "course_catalog",
    "professors": "course_catalog",
    "semesters": "course_catalog",
    "accounts": "crm_records",
    "contacts": "crm_records",
    "leads": "crm_records",
    "opportunities": "crm_records",
    "opportunity_contacts": "crm_records",
}


def read_source_tables(spark: SparkSession, data_dir: str) -> TableSet:
    """Read the raw tables of an extract."""
    domains = {name: table.domain for name, table in TABLES.items()}
    return TableSet(
        data_dir, domains, lambda name: _read_table(spark, data_dir, TABLES[name])
    )


def read_silver_tables(spark: SparkSession, data_dir: str) -> TableSet:
    """Read and cleanse the tables of an extract."""
    return cleanse_tables(read_source_tables(spark, data_dir))


def _read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    path = f"{data_dir}/{BUNDLES.get(table.name, table.name)}.parquet"
    if table.name not in BUNDLES:
        return files.read_parquet(spark, path, to_ddl_schema(table.delivered_types))

    key_column = table.key[0] if len(table.key) == 1 else None
    dtypes = {
        name: dtype
        for name, dtype in table.delivered_types.items()
        if name != key_column
    }
    bundle = files.read_parquet(
        spark,
        path,
        to_ddl_schema({"record_id": BIGINT, "source_table": STRING, **dtypes}),
    )
    columns = (
        f"record_id AS {name}" if name == key_column else name for name in table.columns
    )
    return bundle.filter(f"source_table = {literal(table.name)}").selectExpr(*columns)
