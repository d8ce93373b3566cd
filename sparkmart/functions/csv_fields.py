"""Strict CSV parsing for landed feeds: comma-separated, with quotes escaped as ``""`` inside quoted fields.

Spark's CSV reader trims numbers, rounds excess decimal places and accepts several date formats. A warehouse load
must reject those values and report the invalid field, so fields are validated here before they are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from sparkmart.functions.dates import ISO_DATE_PATTERN

# The quantifiers are possessive so that a very long field needs no backtracking stack.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN})?+[^,"]*+(?:"[^,"]*+"[^,"]*+)*+'


def has_valid_quoting(line: Column) -> Column:
    """Check that quotes are balanced within each field. Only a quote that opens a field can enclose commas."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Fields that are not fully quoted are left unchanged."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(field)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or not strictly valid for that type."""
    if isinstance(data_type, StringType):
        return F.nullif(text, F.lit(""))
    return F.when(
        text.rlike(rf"\A(?:{_value_pattern(data_type)})\z"), text.try_cast(data_type)
    )


def _value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DecimalType):
        return "-?[0-9]+" + (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if isinstance(data_type, DateType):
        return ISO_DATE_PATTERN
    if isinstance(data_type, BooleanType):
        return "true|false"
    raise ValueError(f"Feeds have no text form for {data_type.simpleString()} columns.")
