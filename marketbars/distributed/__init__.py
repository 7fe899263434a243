"""Skew-resistant window functions, joins and aggregations."""
