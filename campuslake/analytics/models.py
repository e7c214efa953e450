"""Logistic regression models for scoring leads and enrollments, with a time-based holdout.

Labelled rows are split by date: those before the cutoff form the training set and the rest form the test set.
Every row is scored, regardless of its split or any missing feature values.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from campuslake.functions.logic import case_when
from campuslake.functions.quoting import literal
from campuslake.operators.frames import derive, project, summarise
from campuslake.operators.joins import lookup
from campuslake.runtime import materialise

HOLDOUT_START_DATE = date(2025, 1, 1)

# An enrollment's outcome and grades are assumed to be available this many days after the enrollment date.
OUTCOME_DELAY_DAYS = 120

# Target encoding smoothing: the weight, in rows, of the base rate when blended with a category's observed rate.
PRIOR_WEIGHT = 20

REGULARISATION = 1e-4


def predict_lead_conversion(
    leads: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each ``crm_lead`` row is converted rather than lost, from its source and score."""
    has_valid_score = "coalesce(lead_score BETWEEN 0 AND 100, false)"
    examples = project(
        leads,
        "lead_id",
        observed_at="created_at",
        label="CASE WHEN is_converted THEN 1 WHEN is_lost THEN 0 END",
        category="lower(trim(lead_source))",
        score=f"if({has_valid_score}, double(lead_score) / 100, 0D)",
        has_score=f"double({has_valid_score})",
    )
    return _fit_and_score(
        _assign_data_split(examples, holdout_start), "lead_id", ("score", "has_score")
    )


def predict_dropout_risk(
    enrollments: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each enrollment's dropout probability from features available at enrollment time.

    The features are the course and the student's history. The history uses running totals over one row per
    student and day, so window partition size is bounded by the number of days rather than enrollments.
    """
    labelled = derive(
        enrollments,
        day="unix_date(CAST(enrolled_at AS date))",
        label="CASE enrollment_status WHEN 'dropped' THEN 1 WHEN 'completed' THEN 0 WHEN 'failed' THEN 0 END",
        grade="if(normalized_grade BETWEEN 0 AND 100, normalized_grade / 100, NULL)",
    )
    metrics = {
        "finished": "count(label)",
        "dropped": "count_if(label = 1)",
        "failed": "count_if(enrollment_status = 'failed')",
        "graded": "count(grade)",
        "points": "sum(grade)",
    }
    daily_df = summarise(
        labelled.filter("student_id IS NOT NULL AND day IS NOT NULL"),
        "student_id",
        "day",
        **metrics,
    )
    # Add one day to the delay because casting to a date discards the time of day.
    window = (
        "PARTITION BY student_id ORDER BY day "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {OUTCOME_DELAY_DAYS + 1} PRECEDING"
    )
    join_key = "struct(student_id, day)"
    history = project(
        daily_df,
        student_day=join_key,
        **{name: f"sum({name}) OVER ({window})" for name in metrics},
    )

    # Each share is smoothed towards 0 and approaches the student's observed rate as their history grows.
    feature_exprs = {
        "finished_weight": "finished / (finished + 3)",
        "dropped_share": "dropped / (finished + 3)",
        "failed_share": "failed / (finished + 3)",
        "graded_weight": "graded / (graded + 1)",
        "points_share": "points / (graded + 1)",
    }
    examples = project(
        lookup(derive(labelled, student_day=join_key), history, "student_day"),
        "enrollment_id",
        "label",
        observed_at="enrolled_at",
        category="course_id",
        **{name: f"coalesce({expr}, 0D)" for name, expr in feature_exprs.items()},
    )
    return _fit_and_score(
        materialise(_assign_data_split(examples, holdout_start)),
        "enrollment_id",
        list(feature_exprs),
    )


def _assign_data_split(examples: DataFrame, holdout_start: date) -> DataFrame:
    split_conditions = {
        "train": f"label IS NOT NULL AND CAST(observed_at AS date) < {literal(holdout_start)}",
        "test": "label IS NOT NULL AND observed_at IS NOT NULL",
    }
    return derive(examples, data_split=case_when(split_conditions, otherwise="score"))


def _fit_and_score(
    examples: DataFrame, id_column: str, feature_columns: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on the training split and score all rows.

    ``category`` is target-encoded as smoothed log-odds. The encodings are applied with a join, so the
    number of sources or courses is not limited by a single machine's memory.
    """
    train_df = examples.filter("data_split = 'train'")
    row_count, positive_count = summarise(
        train_df, rows="count(*)", positives="count_if(label = 1)"
    ).first()
    base_rate = (positive_count + 0.5) / (row_count + 1)
    if positive_count in (0, row_count):
        return project(
            examples, id_column, "data_split", "label", probability=f"{base_rate!r}D"
        )

    smoothed_rate = (
        f"(sum(label) + {PRIOR_WEIGHT * base_rate!r}D) / (count(*) + {PRIOR_WEIGHT})"
    )
    encodings = materialise(
        summarise(
            train_df, "category", effect=f"ln({smoothed_rate} / (1 - {smoothed_rate}))"
        )
    )
    encoded_df = derive(
        lookup(examples, encodings, "category"),
        effect=f"coalesce(effect, {math.log(base_rate / (1 - base_rate))!r}D)",
    )

    input_columns = ["effect", *feature_columns]
    assembled_df = VectorAssembler(
        inputCols=input_columns, outputCol="features"
    ).transform(encoded_df)
    model = LogisticRegression(regParam=REGULARISATION).fit(
        assembled_df.filter("data_split = 'train'")
    )
    terms = [
        f"{weight!r}D * {name}"
        for weight, name in zip(model.coefficients.toArray().tolist(), input_columns)
    ]
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return project(
        encoded_df,
        id_column,
        "data_split",
        "label",
        probability=f"1 / (1 + exp(-({log_odds})))",
    )
