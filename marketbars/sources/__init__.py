"""Readers for input tables and price files, and writers for results."""
