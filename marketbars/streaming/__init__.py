"""Structured Streaming jobs that incrementally update tables as bars and corrections arrive."""
