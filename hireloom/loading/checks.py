"""Data quality checks that newly written rows must pass before they are published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.errors import CheckFailed


def check_primary_key(
    written: DataFrame, key: str = "id", expected_rows: int | None = None
) -> int:
    """Return the row count. Raise ``CheckFailed`` on a null or duplicate key, or an unexpected row count."""
    row_count, non_null_count, distinct_count = written.agg(
        F.count("*"), F.count(key), F.count_distinct(key)
    ).first()
    if non_null_count < row_count:
        raise CheckFailed(
            f"{row_count - non_null_count} of {row_count} written rows have a null {key}"
        )
    if distinct_count < row_count:
        raise CheckFailed(
            f"{row_count - distinct_count} of {row_count} written rows repeat another row's {key}"
        )
    if expected_rows is not None and row_count != expected_rows:
        raise CheckFailed(
            f"{row_count} rows were written, but the input has {expected_rows} distinct values of {key}"
        )
    return row_count


def check_one_row_per_id(
    written: DataFrame, source: DataFrame, group_cols: Sequence[str]
) -> None:
    """Raise ``CheckFailed`` unless each group's written row count matches its distinct id count in ``source``."""
    count_diffs = (
        written.select(*group_cols, F.lit(1).alias("surplus_rows"))
        .union(
            source.select(*group_cols, "id").distinct().select(*group_cols, F.lit(-1))
        )
        .groupBy(*group_cols)
        .agg(F.sum("surplus_rows").alias("surplus_rows"))
    )
    mismatches = count_diffs.filter("surplus_rows != 0").orderBy(*group_cols).take(5)
    if mismatches:
        raise CheckFailed(
            f"written rows differ from distinct ids in {[row.asDict() for row in mismatches]}"
        )
