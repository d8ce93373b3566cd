"""Read change data capture (CDC) messages for the ``bus_status`` table and parse their JSON envelope."""

from functools import reduce
from operator import or_
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from sparkmart.functions.json_values import variant_string, variant_string_or_digits
from sparkmart.operators.json_documents import with_json_object
from sparkmart.schemas import BIGINT, BUS_CHANGES, BUS_STATUS, INT, TEXT, build_schema
from sparkmart.sources.tables import stream_files

# Maps ``bus_status`` column names to envelope field names, where they differ.
ENVELOPE_NAMES = {
    "route_id": "routeId",
    "direction_id": "directionId",
    "secs_since_report": "secsSinceReport",
    "leading_vehicle_id": "leadingVehicleId",
}

# Changes are ordered by database log position, then by stream position. Nulls sort first.
LOG_POSITION = {
    "log_file": TEXT,
    "log_pos": BIGINT,
    "log_row": INT,
    "msg_offset": BIGINT,
    "msg_partition": INT,
}
LOG_ORDER = tuple(LOG_POSITION)
DATABASE_POSITION = LOG_ORDER[:3]
STREAM_POSITION = LOG_ORDER[3:]

# The upsert key, and the ordering that determines the latest row image for a key.
ROW_KEY = ("route_id", "record_id")
EVENT_ORDER = ("event_time", *LOG_ORDER)

MAX_BATCH_MESSAGES = 100_000_000


def is_kafka_source(source: str) -> bool:
    return source.startswith("kafka://")


def build_kafka_options(source: str, from_latest: bool) -> dict[str, str]:
    """Build the Kafka reader options for ``kafka://<host:port,...>/<topic>``."""
    url = urlsplit(source)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"Expected kafka://<host:port,...>/<topic>, not {source!r}.")
    return {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": topic,
        "startingOffsets": "latest" if from_latest else "earliest",
        "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
        # Split a high-volume topic partition across several tasks.
        "maxRecordsPerPartition": "200000",
    }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``bus_changes`` schema."""
    return kafka_df.select("offset", "partition", "timestamp", "key", "value").toDF(
        *BUS_CHANGES.names
    )


def read_message_stream(
    spark: SparkSession, source: str, from_latest: bool = False
) -> DataFrame:
    """Stream binary messages from a Kafka topic, or from a Parquet path with the ``bus_changes`` schema.

    ``from_latest`` applies only to Kafka; see ``sparkmart.streaming.runner.skip_backlog`` for file sources.
    """
    if is_kafka_source(source):
        reader = spark.readStream.format("kafka").options(
            **build_kafka_options(source, from_latest)
        )
        return from_kafka_records(reader.load())
    return stream_files(spark, source, "bus_changes")


def decode_message_value() -> Column:
    """Decode ``msg_value`` as a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def infer_image_schema(spark: SparkSession, sample_path: str) -> StructType:
    """Infer the after-image schema for ``parse_messages`` from a sample JSON message, keeping its field names.

    Integers are inferred as bigint, fractional numbers as double, and strings and nulls as string.
    """
    sample_df = spark.read.json(sample_path, multiLine=True, mode="FAILFAST")
    image_schema = sample_df.select("payload.after.*").schema
    if missing := {"record_id", ENVELOPE_NAMES["route_id"], "event_time"} - set(
        image_schema.names
    ):
        raise ValueError(
            f"The sample's after image lacks {', '.join(sorted(missing))}."
        )
    return image_schema


def route_column(image_schema: StructType) -> str:
    return "route_id" if image_schema == BUS_STATUS else ENVELOPE_NAMES["route_id"]


def _envelope_field_name(image_schema: StructType, column: str) -> str:
    return ENVELOPE_NAMES.get(column, column) if image_schema == BUS_STATUS else column


def envelope_schema(image_schema: StructType = BUS_STATUS) -> StructType:
    """Build the schema of the envelope fields that the jobs use. The rest, most of each message, is not parsed.

    String fields are read as variants, because Spark would otherwise coerce a value of any type to a string.
    """
    dtypes = {
        _envelope_field_name(image_schema, field.name): field.dataType
        for field in image_schema
    }
    row_schema = build_schema(
        **{
            name: VariantType() if dtype == TEXT else dtype
            for name, dtype in dtypes.items()
        }
    )
    source_schema = build_schema(file=VariantType(), pos=BIGINT, row=INT, ts_ms=BIGINT)
    return build_schema(
        payload=build_schema(
            before=row_schema, after=row_schema, source=source_schema, op=VariantType()
        )
    )


def parse_messages(
    messages_df: DataFrame, image_schema: StructType = BUS_STATUS
) -> DataFrame:
    """Parse each message's envelope into columns. Missing or wrongly typed fields become null.

    Adds ``is_json`` (the value is a complete JSON object), ``has_payload``, ``op``, the row images ``before``
    and ``after`` (``image_schema`` structs, or null), ``log_file``, ``log_pos``, ``log_row`` and ``commit_ms``.
    String columns from ``infer_image_schema`` also accept integers, since their type may come from a null sample.
    """
    parsed_df = with_json_object(
        messages_df, "envelope", decode_message_value(), envelope_schema(image_schema)
    )
    return parsed_df.select(
        *messages_df.columns,
        F.isnotnull("envelope").alias("is_json"),
        F.isnotnull("envelope.payload").alias("has_payload"),
        variant_string(F.col("envelope.payload.op")).alias("op"),
        _row_image("envelope.payload.before", image_schema).alias("before"),
        _row_image("envelope.payload.after", image_schema).alias("after"),
        variant_string(F.col("envelope.payload.source.file")).alias("log_file"),
        F.col("envelope.payload.source.pos").alias("log_pos"),
        F.col("envelope.payload.source.row").alias("log_row"),
        F.col("envelope.payload.source.ts_ms").alias("commit_ms"),
    )


def _row_image(path: str, image_schema: StructType) -> Column:
    to_string = (
        variant_string if image_schema == BUS_STATUS else variant_string_or_digits
    )
    values = []
    for field in image_schema:
        value = F.col(f"{path}.`{_envelope_field_name(image_schema, field.name)}`")
        values.append(
            (to_string(value) if field.dataType == TEXT else value).alias(field.name)
        )
    return F.when(F.isnotnull(path), F.struct(*values))


def has_row_key(image_schema: StructType = BUS_STATUS) -> Column:
    """Check that a parsed message's after image has a non-null record ID and route ID."""
    return F.isnotnull("after.record_id") & F.isnotnull(
        f"after.{route_column(image_schema)}"
    )


def message_outcome(image_schema: StructType = BUS_STATUS) -> Column:
    """Classify a parsed message as ``good`` if its after image is complete, otherwise by the first failed check."""
    null_checks = (
        F.col("after")[field.name].isNull()
        for field in image_schema
        if not field.nullable
    )
    return (
        F.when(F.isnull("msg_value"), "tombstone")
        .when(~F.col("is_json"), "malformed")
        .when(~F.col("has_payload"), "no_payload")
        .when(F.col("op") == "d", "delete")
        .when(~has_row_key(image_schema), "no_key")
        .when(reduce(or_, null_checks, F.lit(False)), "incomplete")
        .otherwise("good")
    )


def extract_after_images(
    parsed_df: DataFrame, image_schema: StructType = BUS_STATUS
) -> DataFrame:
    """Flatten the after images with a non-null key into ``image_schema`` columns plus their log position."""
    return parsed_df.filter(has_row_key(image_schema)).select("after.*", *LOG_ORDER)


def changed_record_id() -> Column:
    """Return the record ID of a parsed create, update, snapshot read or delete, or null for any other message."""
    return F.when(_is_write(), F.col("after.record_id")).when(
        F.col("op") == "d", F.col("before.record_id")
    )


def _is_write() -> Column:
    return F.col("op").isin("c", "u", "r")


def extract_row_changes(parsed_df: DataFrame) -> DataFrame:
    """Extract the creates, updates, snapshot reads and deletes that have a record ID.

    Returns the ``bus_status`` columns (only ``record_id`` for a delete), ``op``, ``commit_ms`` and the log position.
    """
    return (
        parsed_df.withColumns(
            {
                "record_id": changed_record_id(),
                "after": F.when(_is_write(), F.col("after")),
            }
        )
        .filter(F.isnotnull("record_id"))
        .select(
            "record_id",
            *(f"after.{name}" for name in BUS_STATUS.names[1:]),
            "op",
            "commit_ms",
            *LOG_ORDER,
        )
    )
