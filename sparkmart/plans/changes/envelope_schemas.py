"""Schema drift in the CDC stream: inferred schemas, declared schemas, and values dropped during parsing."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, VariantType

from sparkmart.functions.json_values import (
    is_object,
    mark_strings,
    get_member,
    members,
    token_text,
    variant_string,
)
from sparkmart.functions.numbers import total
from sparkmart.operators.json_documents import with_json_object
from sparkmart.operators.projection import compute_once
from sparkmart.schemas import BOOLEAN, BUS_STATUS, TEXT, build_schema
from sparkmart.sources.messages import (
    ENVELOPE_NAMES,
    decode_message_value,
    parse_messages,
)
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize, materialize_and_count

# Maps the type names in a message's schema block to Spark SQL types.
COLUMN_TYPES = {
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "double": "double",
    "string": "string",
}


def infer_payload_schema(messages: DataFrame) -> DataFrame:
    """Infer the type of each leaf path under ``payload``, both from all messages and from a single sample.

    The sample is the earliest create event. Its null fields are inferred as ``string``, which shows the risk
    of inferring a schema from one message.

    Messages with the same schema have the same leaf fields, so only one per schema is flattened, to any depth.
    """
    payload_schemas = materialize(_aggregate_payload_schemas(messages))
    sample_position = payload_schemas.agg(F.min("first_create")).scalar()
    roots = payload_schemas.select(
        F.sha2("shape", 256).alias("shape"),
        "messages",
        (F.col("first_create") == sample_position).alias("is_sample"),
        F.lit(None).cast("string").alias("field_path"),
        get_member(mark_strings(F.btrim("example", F.lit(" \t\r\n"))), "payload").alias(
            "node"
        ),
    )
    # Field names containing dots can produce duplicate leaf paths within a message.
    kind = F.col("kind")
    type_bounds = (
        _flatten_to_leaves(roots)
        .groupBy("field_path", "shape", "messages", "is_sample")
        .agg(F.min(kind).alias("low"), F.max(kind).alias("high"))
    )
    sample_bounds = {
        name: F.when(F.col("is_sample"), F.col(name)) for name in ("low", "high")
    }
    return type_bounds.groupBy("field_path").agg(
        total(F.when(F.isnotnull("low"), F.col("messages"))).alias("non_null_count"),
        _common_type(F.col("low"), F.col("high")).alias("full_type"),
        F.when(F.bool_or("is_sample"), _common_type(**sample_bounds)).alias(
            "sample_type"
        ),
    )


def _aggregate_payload_schemas(messages: DataFrame) -> DataFrame:
    parsed = with_json_object(
        messages,
        "envelope",
        decode_message_value(),
        build_schema(payload=VariantType()),
    )
    payload = F.col("envelope.payload")
    is_create = variant_string(F.try_variant_get(payload, "$.op", "variant")) == "c"
    return (
        compute_once(parsed, shape=F.schema_of_variant(payload))
        .filter(F.col("shape").startswith("OBJECT"))
        .groupBy("shape")
        .agg(
            F.count("*").alias("messages"),
            F.min(
                F.when(is_create, F.struct("msg_ts", "msg_partition", "msg_offset"))
            ).alias("first_create"),
            F.any_value(F.col("msg_value").cast("string")).alias("example"),
        )
    )


# Leaf type codes, ordered so that the minimum and maximum of a set determine its common type.
_INTEGER, _FRACTION, _OTHER, _BOOLEAN = range(4)


def _flatten_to_leaves(objects: DataFrame) -> DataFrame:
    """Flatten the JSON objects in ``node`` one level at a time; ``kind`` is null for a JSON null."""
    node = F.col("node")
    levels, has_nested = [], True
    while has_nested:
        exploded = objects.select("*", F.explode(members(node))).withColumns(
            {
                "field_path": F.concat_ws(".", "field_path", token_text(F.col("key"))),
                "node": F.col("value"),
            }
        )
        level, has_nested = materialize_and_count(
            exploded.drop("key", "value"), is_object(node)
        )
        levels.append(level.filter(~is_object(node)))
        objects = level.filter(is_object(node))

    kind = (
        F.when(node.rlike(r"\A-?[0-9]+\z"), _INTEGER)
        .when(node.rlike(r"\A-?[0-9]"), _FRACTION)
        .when(node.isin("true", "false"), _BOOLEAN)
        .when(node.isNotNull(), _OTHER)
    )
    return reduce(DataFrame.unionByName, levels).withColumn("kind", kind)


def _common_type(low: Column, high: Column) -> Column:
    return (
        F.when(F.max(high) == _INTEGER, "bigint")
        .when(F.max(high) == _FRACTION, "double")
        .when(F.min(low) == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def extract_declared_fields(messages: DataFrame) -> DataFrame:
    """Return each distinct row field declaration in the embedded schemas, with its first and last seen times."""
    field_schema = build_schema(field=TEXT, type=TEXT, optional=BOOLEAN)
    schema = build_schema(
        schema=build_schema(
            fields=ArrayType(build_schema(field=TEXT, fields=ArrayType(field_schema)))
        )
    )
    after = F.get(
        F.filter("envelope.schema.fields", lambda field: field["field"] == "after"), 0
    )
    column_type = F.coalesce(
        *(
            F.when(F.col("declared.type") == name, dtype)
            for name, dtype in COLUMN_TYPES.items()
        )
    )
    return (
        with_json_object(messages, "envelope", decode_message_value(), schema)
        .select("msg_ts", F.posexplode(after["fields"]).alias("place", "declared"))
        .groupBy(
            (F.col("place") + 1).alias("field_no"),
            F.col("declared.field").alias("field_name"),
            F.col("declared.type").alias("declared_type"),
            F.col("declared.optional").alias("is_optional"),
        )
        .agg(
            column_type.alias("column_type"),
            F.count("*").alias("message_count"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )


def rescue_fields(messages: DataFrame) -> DataFrame:
    """Return values dropped from the typed after image as strings, with a ``reason``: unknown field or wrong type."""
    untyped_schema = build_schema(payload=build_schema(after=MapType(TEXT, TEXT)))
    fields = with_json_object(
        parse_messages(messages), "untyped", decode_message_value(), untyped_schema
    ).select(
        "msg_partition",
        "msg_offset",
        "after",
        F.explode("untyped.payload.after").alias("field_name", "value"),
    )
    typed_columns = {
        ENVELOPE_NAMES.get(name, name): F.col("after")[name]
        for name in BUS_STATUS.names
    }
    reason = F.when(~F.col("field_name").isin(*typed_columns), "unknown_field")
    for field_name, typed_column in typed_columns.items():
        reason = reason.when(
            (F.col("field_name") == field_name) & typed_column.isNull(), "wrong_type"
        )
    return (
        fields.withColumn("reason", reason)
        .drop("after")
        .dropna(subset=["value", "reason"])
    )


def cdc_schema_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema inferred from one sample message with the schema inferred from all messages."""
    return infer_payload_schema(read_table(spark, data_dir, "bus_changes"))


def cdc_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row schema declared in the messages and when each field appeared."""
    return extract_declared_fields(read_table(spark, data_dir, "bus_changes"))


def cdc_rescued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the upsert silently drops, so they can be backfilled after schema evolution."""
    return rescue_fields(read_table(spark, data_dir, "bus_changes"))
