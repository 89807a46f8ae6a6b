"""Spark jobs that turn landed files, feeds and change logs into clean, queryable data lake tables."""

__version__ = "0.1.0"
