"""Tests for loading marts into a SQL database. They use an embedded database, so no server is needed."""

import pytest
from py4j.protocol import Py4JJavaError

from campuslake.errors import PublishError
from campuslake.marts.registry import MARTS
from campuslake.plans.gold import build_gold
from campuslake.sources.database import Database, embedded_database
from campuslake.sources.extract import read_silver_tables
from tests.comparison import assert_same_rows
from tests.school import make_silver_tables

# Dummy credentials for a database that does not exist.
ENVIRONMENT = {
    "POSTGRES_USER": "analyst",
    "POSTGRES_PASSWORD": "not-a-real-password",
    "POSTGRES_DB": "school",
}


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db


def test_from_environment_builds_url_and_repr_hides_password():
    database = Database.from_environment({**ENVIRONMENT, "POSTGRES_HOST": "db.example"})
    assert database.url.startswith("jdbc:postgresql://db.example:5432/school")
    assert database.properties["password"] not in repr(database)


@pytest.mark.parametrize("variable", ENVIRONMENT)
def test_blank_env_var_error_includes_variable_name(variable):
    with pytest.raises(RuntimeError, match=variable):
        Database.from_environment({**ENVIRONMENT, variable: " "})


@pytest.mark.parametrize(
    "name", ["subscription_portfolio", "invoice_financial", "student_360"]
)
def test_round_trip_preserves_values(spark, extracts, database, name):
    mart = MARTS[name]
    mart_df = mart.build(read_silver_tables(spark, extracts["awkward"]))
    rows = mart_df.collect()
    database.load(mart_df, name, mart.key, len(rows))
    assert_same_rows(database.read(spark, name, mart.key).collect(), rows)


def test_load_replaces_table_only_on_success(spark, database):
    for row_count in (5, 3):
        database.load(spark.range(row_count), "numbers", "id", row_count)
    with pytest.raises(PublishError, match="4 rows and 2 keys"):
        database.load(spark.range(4).selectExpr("id div 2 AS id"), "numbers", "id", 4)
    assert sorted(
        row.id for row in database.read(spark, "numbers", "id").collect()
    ) == [0, 1, 2]

    with pytest.raises(Py4JJavaError, match="duplicate key"):
        spark.range(1).write.jdbc(database.url, "gold.numbers", "append")


def test_reloads_when_task_retry_inserts_duplicates(spark, database, monkeypatch):
    original_fill = Database._fill
    duplicates = iter([spark.range(1), spark.range(0)])
    monkeypatch.setattr(
        Database,
        "_fill",
        lambda self, df, *args: original_fill(self, df.union(next(duplicates)), *args),
    )
    database.load(spark.range(3), "numbers", "id", 3)
    assert database.read(spark, "numbers", "id").count() == 3


def test_build_gold_can_publish_marts_to_database(spark, lake, database):
    build_gold(make_silver_tables(spark), lake, ["crm_lead"], database=database)
    assert (
        database.read(spark, "crm_lead", "lead_id").collect()
        == lake.warehouse["crm_lead"].collect()
    )
