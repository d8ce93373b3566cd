"""Parse schemaless JSON values as *tokens*: strings whose first character identifies the JSON type.

Spark can return any JSON value as a string, but drops the quotes that distinguish ``"7"`` from ``7``, or the string
``"{}"`` from an object. Prefixing every string with a marker before parsing preserves the type. Unlike variants,
tokens also preserve the order of an object's members.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "'"


def mark_strings(json_text: Column) -> Column:
    """Prefix every string in the JSON text, including object keys, with the string marker."""
    return F.regexp_replace(json_text, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1"')


def is_object(token: Column) -> Column:
    return token.isNotNull() & token.startswith("{")


def is_string(token: Column) -> Column:
    return token.startswith(_STRING_MARKER)


def token_text(token: Column) -> Column:
    """Strip the marker from a string token; return other tokens unchanged."""
    return F.when(is_string(token), F.substr(token, F.lit(2))).otherwise(token)


def members(token: Column) -> Column:
    """Parse an object token into a map of key tokens to value tokens, in source order; null for other tokens."""
    return F.when(is_object(token), F.from_json(token, "map<string,string>"))


def get_member(token: Column, key: str) -> Column:
    """Return the value token for ``key`` in an object token."""
    return F.try_element_at(members(token), F.lit(_STRING_MARKER + key))


def variant_string(value: Column) -> Column:
    """Return a variant's value if it is a string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def variant_string_or_digits(value: Column) -> Column:
    """Cast a string or integer variant to a string; return null for other types."""
    is_string_or_int = F.schema_of_variant(value).rlike(
        r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))\z"
    )
    return F.when(is_string_or_int, value.cast("string"))
