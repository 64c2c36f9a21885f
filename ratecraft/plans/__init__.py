"""Analyses built from the operators: effect models, regressions, evaluation and reports."""
