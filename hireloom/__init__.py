"""Spark jobs that turn job search API responses into a warehouse of postings, salary marts and models."""

__version__ = "0.1.0"
