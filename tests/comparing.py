"""Helpers for running DuckDB SQL over a data directory and comparing results regardless of row order."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest

from tests.builders import DATASETS


def run_sql(sql, data_dir, datasets=DATASETS):
    """Run ``sql`` in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for dataset in datasets:
            path = Path(dataset.path(data_dir))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(dataset.name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, data_dir):
    return run_sql(sql, data_dir).to_pylist()


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted scalars if there is only one column."""
    selected = df.select(*columns) if columns else df
    rows = _sort_rows(selected.collect())
    return [row[0] for row in rows] if len(selected.columns) == 1 else rows


def get_executed_plan(df):
    """Return the physical plan as text, running the query first so that AQE has finalized it."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def assert_same_rows(actual, expected):
    """Assert that two iterables of tuples are equal, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(df, sql, data_dir, datasets=DATASETS):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir, datasets)
    assert actual.column_names == expected.column_names
    assert [_normalize_arrow_type(column.type) for column in actual.schema] == [
        _normalize_arrow_type(column.type) for column in expected.schema
    ]
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )


def _normalize_arrow_type(arrow_type):
    return (
        [_normalize_arrow_type(arrow_type.value_type)]
        if hasattr(arrow_type, "value_type")
        else str(arrow_type)
    )


def _sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=_sort_key)


def _sort_key(value):
    if isinstance(value, tuple | list):
        return False, [_sort_key(part) for part in value]
    return value is None, round(value, 6) if isinstance(value, float) else value
