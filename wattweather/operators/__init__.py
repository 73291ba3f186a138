"""Reusable DataFrame operators: filters, joins, aggregates, fits and bands."""
