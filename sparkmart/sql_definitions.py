"""Reference implementations of the queries in DuckDB SQL.

Each ``<name>.sql`` is stored next to the Spark code it describes. It defines the expected result as simply as
possible, without optimising for scale, so that tests can compare the two. An ``{{other}}`` placeholder expands
to ``other.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` with all includes expanded. The statement expects views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
