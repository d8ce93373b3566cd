"""Compare a DataFrame with the result of a DuckDB query over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkmart.sql_definitions import load_sql_definition


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(load_sql_definition(name), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
