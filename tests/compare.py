"""Assertion helpers that compare results ignoring row order, with a floating-point tolerance."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_frames(actual, expected):
    assert_same_rows(
        collect_rows(actual.select(*expected.columns)), collect_rows(expected)
    )


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(_values, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.1000} differs from {expected_row!r:.1000}"
    assert len(actual) == len(expected)


def _values(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_values, value)) if isinstance(value, list | tuple) else value


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return type(got) is type(wanted) and got == wanted
