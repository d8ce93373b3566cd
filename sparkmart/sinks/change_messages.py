"""Serialize new ``bus_status`` rows as change data capture (CDC) messages."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkmart.functions.dates import epoch_ms_to_timestamp
from sparkmart.schemas import BUS_STATUS
from sparkmart.sources.messages import ENVELOPE_NAMES

# Maps Spark SQL types to the Kafka Connect types used in the message schema.
_CONNECT_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "smallint": "int16",
    "double": "double",
    "string": "string",
}


def create_messages(df: DataFrame) -> DataFrame:
    """Build one CDC create message per row, in the ``bus_changes`` schema.

    ``record_id`` serves as both the source log position and the message offset.
    """
    row_image = F.struct(
        *(
            F.col(name).alias(ENVELOPE_NAMES.get(name, name))
            for name in BUS_STATUS.names
        )
    )
    source_metadata = {
        "connector": F.lit("sparkmart"),
        "table": F.lit("bus_status"),
        "ts_ms": F.col("event_time"),
        "file": F.lit("polls"),
        "pos": F.col("record_id"),
        "row": F.lit(0),
    }
    payload = F.struct(
        F.when(F.lit(False), row_image).alias("before"),
        row_image.alias("after"),
        F.struct(*(value.alias(name) for name, value in source_metadata.items())).alias(
            "source"
        ),
        F.lit("c").alias("op"),
        F.col("event_time").alias("ts_ms"),
        F.lit(None).cast("string").alias("transaction"),
    )
    schema_json = json.dumps(
        _to_connect_schema(df.select(payload.alias("payload")).schema["payload"]),
        separators=(",", ":"),
    )
    envelope_prefix = F.lit(f'{{"schema":{schema_json},"payload":')
    value = F.concat(
        envelope_prefix, F.to_json(payload, {"ignoreNullFields": "false"}), F.lit("}")
    )
    return df.select(
        F.col("record_id").alias("msg_offset"),
        F.lit(0).alias("msg_partition"),
        epoch_ms_to_timestamp("event_time").alias("msg_ts"),
        F.to_json(F.struct("record_id")).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def _to_connect_schema(field: StructField) -> dict:
    field_schema = {"field": field.name, "optional": field.nullable}
    if isinstance(field.dataType, StructType):
        return field_schema | {
            "type": "struct",
            "fields": [_to_connect_schema(subfield) for subfield in field.dataType],
        }
    return field_schema | {"type": _CONNECT_TYPES[field.dataType.simpleString()]}
