"""Tests that saved report packs contain the same rows as the standalone report queries."""

import pytest

from campuslake.marts.registry import build_mart_views
from campuslake.plans.queries import kpi_report, quality_findings_report
from campuslake.plans.reports import save_dashboard, save_scores
from campuslake.sources.extract import read_silver_tables
from tests.comparison import assert_matches_sql
from tests.crosscheck import load_statement


@pytest.mark.parametrize(
    ("pack", "size"), [(kpi_report, 15), (quality_findings_report, 12)]
)
def test_saved_reports_match_reference_sql(spark, extracts, lake, pack, size):
    report_names = [
        row.report_name for row in pack(spark, extracts["awkward"], lake).collect()
    ]
    assert len(report_names) == size
    for name in report_names:
        assert_matches_sql(
            lake.reports.read(name), load_statement(name), extracts["awkward"]
        )


def test_dashboard_and_scores_are_saved_from_published_marts(spark, extracts, lake):
    silver = read_silver_tables(spark, extracts["awkward"])
    marts = {
        name: lake.exports.write(name, df)
        for name, df in build_mart_views(silver).items()
    }
    report_names = {
        row.report_name
        for row in save_dashboard(lake.marts(), silver, lake.reports).collect()
    }
    assert len(report_names) == 12
    for name in report_names - {"measures_any_slice"}:
        assert_matches_sql(
            lake.reports.read(name), load_statement(name), extracts["awkward"]
        )

    scored_row_counts = {
        row.report_name: row.row_count
        for row in save_scores(marts, lake.reports).collect()
    }
    assert scored_row_counts == {
        "lead_conversion_model": silver["leads"].count(),
        "dropout_risk_model": silver["enrollments"].count(),
    }
