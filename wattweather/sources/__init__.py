"""Inputs and outputs: the landed tables, response bodies and CSV files."""
