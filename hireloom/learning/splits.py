"""Time-based train/test splits, so that models are always evaluated on postings newer than their training data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_FROM = date(2026, 7, 1)


def is_posted_on_or_after(cutoff: date) -> Column:
    """Return whether the posting date is on or after ``cutoff``, or null if the date is missing."""
    return F.expr(f"job_posted_date >= TIMESTAMP_NTZ '{cutoff}'")


def time_split(test_from: date) -> Column:
    """Label postings on or after ``test_from`` as ``test``, and earlier or undated postings as ``train``."""
    return F.when(is_posted_on_or_after(test_from), "test").otherwise("train")
