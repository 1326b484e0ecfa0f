"""JSON object parsers that distinguish well-formed from malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING_MARKER = "s"

# Spark round-trips numbers with a fraction or exponent through a double. To preserve the original
# text, they are masked as strings prefixed with Unicode noncharacters (reserved for internal use).
_NUMBER_MARKER = "﷐﷑"
_MAY_HAVE_FRACTION = r"[0-9][.eE][-+0-9eE]*+\s*+[,\]}]"
_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def _mask_numbers(text: Column) -> Column:
    masked = regexp_replace(text, _NEXT_FRACTION, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike(_MAY_HAVE_FRACTION), masked).otherwise(text)


def field_text(field: Column) -> Column:
    """Return a ``parse_json_object`` field as text: strings unescaped, others as compact JSON."""
    unmasked = regexp_replace(
        field, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*+)"', "$1"
    )
    return when(field.contains(_NUMBER_MARKER), unmasked).otherwise(field)


def json_entries(text: Column) -> Column:
    """Return an object's top-level (key, value) pairs as strings, or null for a non-object."""
    entries = map_entries(
        from_json(_mask_numbers(text), "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    return transform(
        entries, lambda entry: entry.withField("value", field_text(entry["value"]))
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the ``schema`` fields for ``field_text``; all are null unless ``is_object`` is true."""
    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return from_json(_mask_numbers(text), parse_schema, options)


def is_object(parsed: Column) -> Column:
    """Check that ``parse_json_object`` got an object, not an array or malformed or empty input."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def infer_field_types(text: Column) -> Column:
    """Return an object's top-level fields as an array of (field_name, position, json_type).

    Parsing an object as a map of strings loses the difference between ``"5"`` and ``5``, so a
    marker is inserted after the opening quote of every JSON string. The first character of a value
    then identifies its type. The result is null for anything but a well-formed object.
    """
    marked = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    entries = map_entries(from_json(marked, "map<string,string>", _STRICT_JSON_OPTIONS))
    return transform(
        entries,
        lambda entry, position: struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            position.alias("position"),
            _infer_type_from_first_char(substring(entry["value"], 1, 1)).alias(
                "json_type"
            ),
        ),
    )


def _infer_type_from_first_char(first_char: Column) -> Column:
    return (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
