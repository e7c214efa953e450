"""Jobs that use the Parquet extract in ``data_dir`` as their Bronze layer and report what they wrote.

Output goes to ``lake``, which defaults to a new folder in ``spark.checkpoint.dir`` whose marts never overwrite
those of a persistent lake (see ``Lake.scratch``). Unless noted otherwise, jobs run in report mode: failed checks
are recorded but do not fail the job.
"""

from pyspark.sql import DataFrame, SparkSession

from campuslake.functions.numbers import total
from campuslake.marts.registry import MARTS
from campuslake.operators.frames import derive, summarise
from campuslake.plans import gold, reports
from campuslake.plans.quarantine import quarantine
from campuslake.quality import checks
from campuslake.sources.database import embedded_database
from campuslake.sources.extract import read_silver_tables, read_source_tables
from campuslake.sources.lake import Lake
from campuslake.sources.tables import cleanse_tables


def check_row_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write Silver, then read each table back and compare its row count with the source."""
    bronze = read_source_tables(spark, data_dir)
    lake = lake or Lake.at(spark)
    return checks.validate_row_counts(
        bronze, lake.silver.write_all(cleanse_tables(bronze, lake.declared))
    )


def quarantine_blocking_rows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine the rows that fail the quality gate and their dependent rows, and count them by stage."""
    return quarantine(read_source_tables(spark, data_dir), lake or Lake.at(spark))


def gold_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build, audit, publish, verify and export all seven marts."""
    publications = gold.build_gold(
        read_silver_tables(spark, data_dir), lake or Lake.scratch(spark), strict=False
    )
    return gold.summarise_publications(spark, publications)


def gold_academic_performance(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return one row per enrollment, with course, professor, semester, customer and grade."""
    return _publish_and_read(
        "academic_performance", data_dir, lake or Lake.scratch(spark)
    )


def gold_invoice_financial(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return one row per invoice, reconciled with its lines and payments."""
    return _publish_and_read("invoice_financial", data_dir, lake or Lake.scratch(spark))


def gold_product_sales(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return one row per invoice line, with invoice, product and customer."""
    return _publish_and_read("product_sales", data_dir, lake or Lake.scratch(spark))


def gold_subscription_portfolio(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return one row per subscription, with product, customer and duration."""
    return _publish_and_read(
        "subscription_portfolio", data_dir, lake or Lake.scratch(spark)
    )


def gold_crm_opportunity(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return one row per opportunity, with account, activities and contacts."""
    return _publish_and_read("crm_opportunity", data_dir, lake or Lake.scratch(spark))


def gold_crm_lead(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return one row per lead, with its funnel flags."""
    return _publish_and_read("crm_lead", data_dir, lake or Lake.scratch(spark))


def gold_student_360(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return one row per student, across academics, billing and subscriptions."""
    return _publish_and_read("student_360", data_dir, lake or Lake.scratch(spark))


def quality_findings_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save all twelve source data quality reports, and count the findings in each."""
    bronze = read_source_tables(spark, data_dir)
    lake = lake or Lake.at(spark)
    return reports.save_findings(bronze, cleanse_tables(bronze), lake.reports)


def kpi_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the marts, then save all KPI reports from the published tables."""
    tables = read_silver_tables(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    gold.build_gold(tables, lake, strict=False)
    return reports.save_kpis(lake.warehouse, tables, lake.reports)


def mart_database_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Smoke-test the database load of the subscription mart, then read the table back and summarise it.

    The target is an embedded database, which only a local session can reach. On a cluster, pass
    ``Database.from_environment()`` to ``build_gold`` instead.
    """
    tables = read_silver_tables(spark, data_dir)
    mart = MARTS["subscription_portfolio"]
    lake = lake or Lake.at(spark)
    expected_rows = tables[mart.grain].count()
    with embedded_database(spark) as database:
        database.load(mart.build(tables), mart.name, mart.key, expected_rows)
        summary_df = summarise(
            database.read(spark, mart.name, mart.key),
            expected_rows=f"{expected_rows}L",
            database_rows="count(*)",
            distinct_keys=f"count(DISTINCT {mart.key})",
            active_subscriptions="count_if(is_active)",
            null_end_dates="count_if(end_date IS NULL)",
            total_duration_days=total("duration_days"),
            latest_start_date="max(start_date)",
        )
        validation_df = derive(
            summary_df,
            is_valid="database_rows = expected_rows AND distinct_keys = expected_rows",
        )
        return lake.reports.write("mart_database_load", validation_df)


def _publish_and_read(name: str, data_dir: str, lake: Lake) -> DataFrame:
    gold.publish_mart(
        MARTS[name], read_silver_tables(lake.spark, data_dir), lake, strict=False
    )
    return lake.warehouse[name]
