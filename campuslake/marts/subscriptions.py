"""``subscription_portfolio``: one row per subscription, with its duration."""

from pyspark.sql import DataFrame

from campuslake.functions.dates import elapsed_days
from campuslake.functions.logic import is_one_of
from campuslake.marts.dimensions import with_customer, with_product
from campuslake.operators.frames import project
from campuslake.sources.tables import Tables

# The mart's published columns, in order.
COLUMNS = """
    subscription_id customer_id student_id is_student_customer
    customer_segment customer_country customer_created_at
    product_id sku product_name product_category product_monthly_price product_active
    subscription_status start_date end_date duration_days is_active invalid_end_date_flag
""".split()


def build_subscription_facts(silver: Tables) -> DataFrame:
    """Build subscription facts without dimension joins. ``is_active`` depends only on status, not the current date."""
    return project(
        silver["subscriptions"],
        "subscription_id",
        "customer_id",
        "product_id",
        "start_date",
        "end_date",
        subscription_status="status",
        duration_days=elapsed_days("start_date", "end_date"),
        is_active=is_one_of("status", "active"),
        invalid_end_date_flag="NOT end_date_quality_valid",
    )


def subscription_portfolio(silver: Tables) -> DataFrame:
    """Build the mart by joining subscription facts to the customer and product dimensions."""
    return (
        build_subscription_facts(silver)
        .transform(with_customer, silver)
        .transform(with_product, silver)
        .selectExpr(*COLUMNS)
    )
