"""Test data builders that supply realistic defaults for the fields a test does not set."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from sparkmart.schemas import FEEDS, TABLES
from sparkmart.sources.messages import ENVELOPE_NAMES
from sparkmart.sources.tables import create_local_df

DAY = date(2023, 7, 30)
MORNING = datetime(2023, 7, 28, 6, 0, tzinfo=timezone.utc)
MORNING_MS = int(MORNING.timestamp() * 1000)


def to_arrow(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the input table ``name``.

    Missing columns are null, and decimal columns accept any numeric type.
    """
    decimal_columns = {
        field.name for field in TABLES[name] if isinstance(field.dataType, DecimalType)
    }
    converted_rows = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_columns and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        converted_rows, to_arrow_schema(TABLES[name].toNullable())
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow(name, rows), TABLES[name].toNullable())


def write_table(
    folder: Path, name: str, rows: Iterable[Mapping], file_name: str | None = None
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(name, rows), folder / f"{file_name or name}.parquet")


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def sale(**values) -> dict:
    return {
        "trans_id": 1,
        "store_key": 1,
        "prod_key": 1,
        "trans_dt": DAY,
        "sales_qty": 1,
        "sales_amt": 10,
    } | values


def stock(**values) -> dict:
    return {
        "cal_dt": DAY,
        "store_key": 1,
        "prod_key": 1,
        "inventory_on_hand_qty": 5,
        "out_of_stock_flg": 0,
    } | values


def report(record_id: int, **values) -> dict:
    """Build a ``bus_status`` row."""
    return {
        "record_id": record_id,
        "id": 1,
        "route_id": 1,
        "direction_id": "north",
        "predictable": 1,
        "secs_since_report": 0,
        "kph": 20,
        "heading": 0,
        "lat": 45.0,
        "lon": 9.0,
        "leading_vehicle_id": None,
        "event_time": MORNING_MS,
    } | values


def to_envelope_names(row: Mapping | None) -> dict | None:
    return row and {
        ENVELOPE_NAMES.get(name, name): value for name, value in row.items()
    }


def envelope(
    op: str, after: Mapping | None = None, before: Mapping | None = None, **source
) -> dict:
    source = {"file": "log.000001", "pos": 1, "row": 0, "ts_ms": MORNING_MS} | source
    return {
        "payload": {
            "before": to_envelope_names(before),
            "after": to_envelope_names(after),
            "source": source,
            "op": op,
        }
    }


def messages(
    *values: Mapping | str | bytes | None, first_offset: int = 0
) -> list[dict]:
    """Build ``bus_changes`` rows with the given message values, all in one partition."""
    rows = []
    for offset, value in enumerate(values, start=first_offset):
        payload = json.dumps(value) if isinstance(value, Mapping) else value
        rows.append(
            {
                "msg_offset": offset,
                "msg_partition": 0,
                "msg_ts": MORNING + timedelta(seconds=20 * offset),
                "msg_value": payload.encode() if isinstance(payload, str) else payload,
            }
        )
    return rows


def make_poll(poll_id: int, body: object, **values) -> dict:
    """Build a ``bus_polls`` row. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "poll_id": poll_id,
        "route_id": 1,
        "fetched_at": MORNING,
        "status_code": 200,
        "body": text,
    } | values


def make_vehicle_record(**values) -> dict:
    """Build a vehicle record in the position service's response format."""
    return {
        "id": "7",
        "routeId": "1",
        "secsSinceReport": 3,
        "kph": 20,
        "lat": 45.5,
        "lon": 9.25,
    } | values


def header(feed: str) -> str:
    return ",".join(FEEDS[feed].names).upper()


def to_csv_line(feed: str, row: Mapping) -> str:
    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value).lower()

    return ",".join(format_field(row.get(name)) for name in FEEDS[feed].names)


def feed_lines(file_name: str, *lines: str) -> list[dict]:
    """Build the ``feed_lines`` rows for one file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
