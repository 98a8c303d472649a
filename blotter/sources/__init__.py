"""Readers for source tables, CSV exports and ad hoc SQL queries."""
