"""Measures, KPI reports, breakdowns and scoring models over the marts."""
