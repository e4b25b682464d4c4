"""Readers for the petition tables and the raw CSV export files."""
