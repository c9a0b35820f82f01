"""Operators on DataFrames: prefix scans, running aggregates, windows, lateness, joins, text, ingest, reports."""
