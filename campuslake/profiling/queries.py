"""Profiling queries for the Parquet extract in ``data_dir``."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from campuslake.profiling import amounts, tables
from campuslake.quality.rules import RULES, NumericRange, filter_rules_by_type
from campuslake.sources.extract import read_source_tables

CATEGORICAL_COLUMNS = {
    "courses": ("department",),
    "enrollments": ("status",),
    "customers": ("segment", "country"),
    "products": ("category",),
    "subscriptions": ("status",),
    "invoices": ("status", "currency"),
    "accounts": ("industry",),
    "leads": ("source", "status"),
    "opportunities": ("stage",),
    "activities": ("type",),
}


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, null count and duplicate row count of each of the 18 tables."""
    return tables.profile_tables(read_source_tables(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of invoice, line and payment amounts per currency."""
    return amounts.estimate_amount_quantiles(read_source_tables(spark, data_dir))
