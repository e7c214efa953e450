"""Tests that model scores are accurate on held-out data and free of temporal leakage."""

import pytest

from campuslake.analytics import models, queries
from campuslake.marts.academic import build_enrollment_facts
from campuslake.marts.crm import crm_lead
from campuslake.operators.frames import derive
from campuslake.sources.extract import read_silver_tables, read_source_tables
from tests.helpers import collect_by_key
from tests.school import make_silver_tables

MODELS = {
    "leads": queries.lead_conversion_model,
    "enrollments": queries.dropout_risk_model,
}


def area_under_curve(scores):
    """Return the ROC AUC: the probability that a positive row outranks a negative one, with ties counting half."""
    ranks = scores.probability.rank()
    positives = scores.label == 1
    return (ranks[positives].mean() - (positives.sum() + 1) / 2) / (~positives).sum()


def collect_probabilities(scores_df):
    return {row[0]: row.probability for row in scores_df.collect()}


@pytest.mark.parametrize(
    ("table", "held_out_rows", "least_area"),
    [("leads", 500, 0.72), ("enrollments", 5_000, 0.68)],
)
def test_scores_meet_minimum_auc_and_match_training_base_rate(
    spark, data_root, table, held_out_rows, least_area
):
    scores = MODELS[table](spark, str(data_root / "sf0.1")).toPandas()
    train, test = (scores[scores.data_split == split] for split in ("train", "test"))
    assert len(test) >= held_out_rows
    assert area_under_curve(test) >= least_area
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.005)


@pytest.mark.parametrize("extract", ["awkward", "empty"])
@pytest.mark.parametrize("table", MODELS)
def test_every_row_gets_a_probability(spark, extracts, table, extract):
    scores = collect_probabilities(MODELS[table](spark, extracts[extract]))
    assert len(scores) == read_source_tables(spark, extracts[extract])[table].count()
    assert all(0 <= probability <= 1 for probability in scores.values())


def test_lead_model_splits_by_date_and_handles_single_class_training_data(spark):
    cases = [
        ("converted", "2024-12-31 23:59:59", "train", 1),
        ("lost", "2025-01-01", "test", 0),
        ("lost", "someday", "score", 0),
        ("Converted", "2024-01-01", "score", None),
    ]
    leads = crm_lead(
        make_silver_tables(
            spark, leads=[{"status": case[0], "created_at": case[1]} for case in cases]
        )
    )
    scores = collect_by_key(models.predict_lead_conversion(leads), "lead_id")
    assert [tuple(scores[lead_id])[1:] for lead_id in (1, 2, 3, 4)] == [
        (*case[2:], 0.75) for case in cases
    ]


def test_held_out_labels_do_not_leak_into_lead_scores(spark, extracts):
    leads = crm_lead(read_silver_tables(spark, extracts["realistic"]))
    relabeled_df = derive(
        leads,
        is_converted="is_converted OR created_at >= TIMESTAMP_NTZ '2025-01-01 00:00:00'",
    )
    assert collect_probabilities(
        models.predict_lead_conversion(relabeled_df)
    ) == pytest.approx(collect_probabilities(models.predict_lead_conversion(leads)))


def test_outcomes_affect_dropout_risk_only_after_outcome_delay(spark, extracts):
    enrollments = build_enrollment_facts(
        read_silver_tables(spark, extracts["realistic"])
    )
    holdout_condition = "enrolled_at >= TIMESTAMP_NTZ '2025-01-01 00:00:00'"
    relabeled_df = derive(
        enrollments,
        enrollment_status=f"if({holdout_condition}, 'dropped', enrollment_status)",
        normalized_grade=f"if({holdout_condition}, 1, normalized_grade)",
    )
    before, after = (
        collect_probabilities(models.predict_dropout_risk(df))
        for df in (enrollments, relabeled_df)
    )
    changed_ids = {key for key in before if after[key] != pytest.approx(before[key])}
    rows_after_delay = enrollments.where(
        f"{holdout_condition} + INTERVAL {models.OUTCOME_DELAY_DAYS} DAYS"
    ).collect()
    assert changed_ids and changed_ids <= {
        row.enrollment_id for row in rows_after_delay
    }
