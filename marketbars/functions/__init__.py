"""Formulas as Spark column expressions, shared by batch operators and streaming jobs."""
