"""Spark jobs for analyzing geolocated, timestamped incident records."""

__version__ = "0.1.0"
