"""Column expressions for salary range midpoints and average salaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_midpoint(min_col: str = "salary_min", max_col: str = "salary_max") -> Column:
    """Return the unrounded midpoint of the range; null if either bound is null."""
    return (F.col(min_col) + F.col(max_col)) / 2


def midpoint(min_col: str = "salary_min", max_col: str = "salary_max") -> Column:
    """Return the midpoint used by the marts, rounded to a whole number (half away from zero)."""
    return F.round(exact_midpoint(min_col, max_col))


def tolerant_midpoint(
    min_col: str = "salary_min", max_col: str = "salary_max"
) -> Column:
    """Return the exact midpoint, falling back to whichever bound is non-null."""
    return F.coalesce(exact_midpoint(min_col, max_col), min_col, max_col)


def has_positive_range(
    min_col: str = "salary_min", max_col: str = "salary_max"
) -> Column:
    """Check that both bounds are positive, as required for log transforms and training labels."""
    return (F.col(min_col) > 0) & (F.col(max_col) > 0)


def rounded_average(salary: Column | str) -> Column:
    """Aggregate non-null salaries to their mean, rounded to a whole number (half away from zero)."""
    return F.round(F.avg(salary))


def rounded_quotient(total: Column | str, count: Column | str) -> Column:
    """Compute ``rounded_average`` from a pre-aggregated total and count; null if the count is 0."""
    return F.round(F.try_divide(total, count))
