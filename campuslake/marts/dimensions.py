"""Dimension lookups shared by several marts.

Each lookup left-joins a dimension's attributes, which are null where the join key is null or unmatched.
Reports that run directly on Silver apply only the lookups they need.
"""

from pyspark.sql import DataFrame

from campuslake.functions.numbers import to_cents
from campuslake.functions.text import full_name
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import lookup
from campuslake.sources.tables import Tables


def with_course(rows: DataFrame, silver: Tables) -> DataFrame:
    """Add the course's code, name, department, credits and ``professor_id``."""
    courses = project(
        silver["courses"],
        "course_id",
        "department",
        "credits",
        "professor_id",
        course_code="code",
        course_name="name",
    )
    return lookup(rows, courses, "course_id")


def with_professor(rows: DataFrame, silver: Tables) -> DataFrame:
    """Add ``professor_name``."""
    professors = project(
        silver["professors"],
        "professor_id",
        professor_name=full_name("first_name", "last_name"),
    )
    return lookup(rows, professors, "professor_id")


def with_semester(rows: DataFrame, silver: Tables) -> DataFrame:
    """Add the semester's code, year and half."""
    semesters = project(
        silver["semesters"],
        "semester_id",
        "semester_year",
        "semester_half",
        semester_code="code",
    )
    return lookup(rows, semesters, "semester_id")


def with_customer(rows: DataFrame, silver: Tables) -> DataFrame:
    """Add the customer's attributes and billing's ``student_id``, which may not exist in the students table."""
    customers = project(
        silver["customers"],
        "customer_id",
        student_id="external_ref",
        customer_segment="segment",
        customer_country="country",
        customer_created_at="created_at",
    )
    return derive(
        lookup(rows, customers, "customer_id"),
        is_student_customer="student_id IS NOT NULL",
    )


def with_product(rows: DataFrame, silver: Tables) -> DataFrame:
    """Add the product columns from ``select_product_attributes``."""
    return lookup(rows, select_product_attributes(silver), "product_id")


def select_product_attributes(silver: Tables) -> DataFrame:
    """Select the product columns, renamed to match the mart schemas, with the list price rounded to cents."""
    return project(
        silver["products"],
        "product_id",
        "sku",
        product_name="name",
        product_category="category",
        product_monthly_price=to_cents("monthly_price"),
        product_active="active",
    )


def with_account(rows: DataFrame, silver: Tables) -> DataFrame:
    """Add the CRM account's attributes."""
    accounts = project(
        silver["accounts"],
        "account_id",
        "industry",
        account_name="name",
        account_country="country",
        account_annual_revenue="annual_revenue",
        account_employees="employees",
    )
    return lookup(rows, accounts, "account_id")


def get_student_customers(customers: DataFrame) -> DataFrame:
    """Return one row per ``student_id`` referenced in billing, with its customer's attributes.

    No source system enforces this relationship. If several customers reference the same student, the one with
    the smallest id is kept, and ``customer_count`` exposes the conflict.
    """
    student_customers = derive(
        customers.filter("external_ref IS NOT NULL"), student_id="external_ref"
    )
    attributes = (
        "first_name",
        "last_name",
        "email",
        "country",
        "created_at",
        "segment",
    )
    return summarise(
        student_customers,
        "student_id",
        **{f"customer_{name}": f"min_by({name}, customer_id)" for name in attributes},
        customer_id="min(customer_id)",
        customer_count="count(*)",
    )
