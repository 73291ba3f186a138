"""Compositions of operators: run builds, the merged history and reports."""
