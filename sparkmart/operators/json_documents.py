"""Strict JSON parsing that accepts only a single complete document.

``from_json`` stops after the first value and returns partial results for malformed input. Appending a sentinel
forces it to parse the entire input: the sentinel appears at the expected position only if the input held exactly
one value.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sparkmart.functions.json_values import STRICT_JSON_OPTIONS, mark_strings
from sparkmart.operators.projection import compute_once
from sparkmart.schemas import TEXT, build_schema, extend

_JSON_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}

# The sentinel is random so that producers cannot forge it.
_END_SENTINEL = uuid.uuid4().hex


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` with ``schema`` into the struct ``output_col``, which is null unless it is a valid JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_end":"' + _END_SENTINEL + '"}]}')
    )
    wrapper_schema = build_schema(
        items=ArrayType(extend(schema, _end=TEXT)), fault=TEXT
    )
    parsed = compute_once(
        df, _frame=F.from_json(wrapped, wrapper_schema, _JSON_OPTIONS)
    )

    # A corrupt record has a type mismatch or a syntax error. Reparse only those rare records, untyped, to tell which.
    syntax_error = F.from_json(
        wrapped, build_schema(_end=TEXT, fault=TEXT), _JSON_OPTIONS
    )["fault"]
    is_well_formed = F.col("_frame.fault").isNull() | syntax_error.isNull()
    items = F.col("_frame.items")
    is_complete = (F.size(items) == 2) & (F.get(items, 1)["_end"] == _END_SENTINEL)
    document = F.when(is_complete & is_well_formed, F.get(items, 0).dropFields("_end"))
    return compute_once(parsed, **{output_col: document}).drop("_frame")


def with_json_records(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse a JSON array or a single object into ``output_col``, an array with one token per record.

    The result is null for any other input. See ``sparkmart.functions.json_values`` for the token format.
    """
    is_object = text.rlike(r"\A\s*\{")
    opening, closing = (F.when(is_object, bracket).otherwise("") for bracket in "[]")
    wrapped = F.concat(
        F.lit("["),
        opening,
        mark_strings(text),
        closing,
        F.lit(f',["{_END_SENTINEL}"]]'),
    )
    parsed = compute_once(
        df, _frame=F.from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS)
    )

    records = F.get("_frame", 0)
    is_complete = (F.get("_frame", 1) == F.array(F.lit(_END_SENTINEL))) & (
        ~is_object | (F.size(records) == 1)
    )
    return parsed.withColumn(output_col, F.when(is_complete, records)).drop("_frame")
