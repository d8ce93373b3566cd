"""Run a catalog query on handwritten input tables and compare its output with the expected rows."""

from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sparkmart.catalog import ready_made_queries
from sparkmart.schemas import TABLES
from tests.builders import to_multiset, write_table
from tests.prefetch import prefetch


class Case:
    """A test case with the ``expected`` values of ``columns`` for rows matching ``where``. Omitted tables are empty."""

    def __init__(
        self,
        columns: str,
        expected: list[tuple],
        where: str = "true",
        **tables: list[dict]
    ):
        self.columns = columns.split()
        self.expected = expected
        self.where = where
        self.tables = tables


def check_cases(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    cases: Mapping[str, Case],
    root: Path,
) -> Iterator:
    """Run ``cases``, keyed by query name, concurrently. Use with ``yield from`` in a fixture."""

    def check_case(session: SparkSession, name: str) -> None:
        case = cases[name]
        for table_name in TABLES:
            write_table(root / name, table_name, case.tables.get(table_name, []))
        actual_df = (
            ready_made_queries()[name](session, str(root / name))
            .filter(case.where)
            .selectExpr(*case.columns)
        )
        assert to_multiset(_round_rows(actual_df.collect())) == to_multiset(
            _round_rows(case.expected)
        )

    yield from prefetch(request, spark, check_case)


def _round_rows(rows: Iterable[tuple]) -> Iterator[list]:
    return (
        [
            round(float(value), 5) if isinstance(value, float | Decimal) else value
            for value in row
        ]
        for row in rows
    )
