"""Reusable DataFrame operators: filters, joins, aggregates and merges."""
