"""Helpers for comparing DataFrames with expected rows and reference SQL results."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from topicmill.schemas import TABLES


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_tables(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return sort_rows(conn.sql(sql).fetchall())


def collect_df_and_sql_rows(
    df: DataFrame, data_dir: str, sql: str
) -> tuple[list[tuple], list[tuple]]:
    """Return the DataFrame rows and SQL rows for comparison, tolerating floating-point rounding."""
    exact_columns = [name for name, dtype in df.dtypes if dtype != "double"]
    columns = exact_columns + [name for name in df.columns if name not in exact_columns]
    actual = collect_sorted(df, *columns)
    select_list = ", ".join(f'"{name}"' for name in columns)
    expected = query_tables(data_dir, f"SELECT {select_list} FROM ({sql})")
    return actual, [tuple(map(_approx_if_float, row)) for row in expected]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
