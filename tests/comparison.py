"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from stockwright.statements import load_statement


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as plain tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(table: pa.Table | DataFrame | list) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(table if isinstance(table, list) else to_tuples(table))


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement_name: str
) -> None:
    """Assert that the schema and rows match the named SQL statement's, with a tolerance for floats."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, load_statement(statement_name))
    assert _get_column_types(actual) == _get_column_types(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = to_multiset(actual.drop_columns(float_columns))
    expected_rows = to_multiset(expected.drop_columns(float_columns))
    unexpected = list((actual_rows - expected_rows).items())[:5]
    missing = list((expected_rows - actual_rows).items())[:5]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"
    sort_keys = [
        (column, "ascending")
        for column in actual.column_names
        if column not in float_columns
    ]
    for column in float_columns:
        values = [
            table.sort_by(sort_keys)[column].to_pylist() for table in (actual, expected)
        ]
        assert values[0] == pytest.approx(values[1], rel=1e-9, abs=1e-9), column


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).replace("Etc/", "")) for field in table.schema]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
