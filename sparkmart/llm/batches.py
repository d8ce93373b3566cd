"""Arrow batches of bounded size, for the functions that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

_OUTPUT_BATCH_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 256
_CONVERSION_BATCH_ROWS = 64


def iter_chunks(
    items: Iterable[Item], max_size: int, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Consecutive lists of ``items``, each closed by the item that takes it to ``max_size``."""
    chunk, filled = [], 0
    for item in items:
        chunk.append(item)
        filled += size(item) + 1
        if filled >= max_size:
            yield chunk
            chunk, filled = [], 0
    if chunk:
        yield chunk


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CONVERSION_BATCH_ROWS):
            yield from batch.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def map_rows(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``, which takes and yields rows as dictionaries."""
    columns = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            transform(iter_rows(batches)), _OUTPUT_BATCH_BYTES, row_bytes
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(run, columns)


def row_bytes(row: dict) -> int:
    """Roughly the memory that a row takes."""
    return _ROW_OVERHEAD_BYTES + sum(
        len(value) for value in row.values() if hasattr(value, "__len__")
    )
