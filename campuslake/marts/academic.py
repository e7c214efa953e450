"""``academic_performance``: one row per enrollment, with its weighted grade."""

from decimal import Decimal

from pyspark.sql import DataFrame

from campuslake.functions.numbers import TOLERANCE, beyond, total
from campuslake.marts.dimensions import (
    get_student_customers,
    with_course,
    with_professor,
    with_semester,
)
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import lookup
from campuslake.sources.tables import Tables

# The mart's published columns, in order.
COLUMNS = """
    enrollment_id student_id customer_id
    course_id course_code course_name department credits professor_id professor_name
    semester_id semester_code semester_year semester_half enrolled_at enrollment_status
    assessment_count weight_sum normalized_grade has_grades has_invalid_weight_sum
""".split()


def summarise_grades(grades: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Aggregate grades to one row per graded enrollment.

    Weights often do not sum to 1, so the weighted score is normalised by their actual sum and such enrollments
    are flagged. The division uses decimal arithmetic so that scores that are all 100 give exactly 100.
    """
    grade_totals = summarise(
        grades.filter("enrollment_id IS NOT NULL"),
        "enrollment_id",
        assessment_count="count(*)",
        weights=total("weight"),
        points=total("score * weight"),
    )
    return project(
        grade_totals,
        "enrollment_id",
        "assessment_count",
        weight_sum="CAST(weights AS decimal(38,4))",
        normalized_grade="CAST(try_divide(points, weights) AS double)",
        has_invalid_weight_sum=beyond("weights - 1", tolerance),
    )


def build_enrollment_facts(silver: Tables) -> DataFrame:
    """Join enrollments to their grades, without dimension lookups. Ungraded rows have a null weight sum and grade."""
    return _with_grades(_select_enrollments(silver), silver)


def build_course_enrollments(silver: Tables) -> DataFrame:
    """Add course attributes to ``build_enrollment_facts``. Most academic reports need no other dimension."""
    return with_course(build_enrollment_facts(silver), silver)


def academic_performance(silver: Tables) -> DataFrame:
    """Build the enrollment mart. Small dimensions are joined last, so that only narrow rows are shuffled."""
    customers = get_student_customers(silver["customers"]).select(
        "student_id", "customer_id"
    )
    return (
        _with_grades(
            lookup(_select_enrollments(silver), customers, "student_id"), silver
        )
        .transform(with_course, silver)
        .transform(with_professor, silver)
        .transform(with_semester, silver)
        .selectExpr(*COLUMNS)
    )


def _select_enrollments(silver: Tables) -> DataFrame:
    columns = ("enrollment_id", "student_id", "course_id", "semester_id", "enrolled_at")
    return project(silver["enrollments"], *columns, enrollment_status="status")


def _with_grades(enrollments: DataFrame, silver: Tables) -> DataFrame:
    return derive(
        enrollments.join(summarise_grades(silver["grades"]), "enrollment_id", "left"),
        has_grades="assessment_count IS NOT NULL",
        assessment_count="coalesce(assessment_count, 0)",
        has_invalid_weight_sum="coalesce(has_invalid_weight_sum, false)",
    )
