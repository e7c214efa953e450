"""Declarative data quality rules, the quality gate that evaluates them, and reports on source data issues."""
