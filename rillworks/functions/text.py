"""Helpers to decode message bytes and split text into words and CSV fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Match a field (group 1) and its comma. Possessive quantifiers keep matching linear on long lines.
_QUOTED_FIELD = r'(?<=")[^"]*+(?:""[^"]*+)*+(?=")'
_UNQUOTED_FIELD = r'(?<!")[^,]*+'
_CSV_FIELD = f'"?({_QUOTED_FIELD}|{_UNQUOTED_FIELD})"?,'


def decode_utf8(raw: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD.

    A plain cast keeps invalid bytes, so identical-looking strings could be different grouping keys.
    """
    return make_valid_utf8(raw.cast("string"))


def words(text: Column) -> Column:
    """Split text on single spaces, keeping empty tokens. Other whitespace is not a delimiter."""
    return split(text, " ")


def word_count(raw: Column) -> Column:
    """Count the ``words`` in UTF-8 bytes without decoding or splitting them."""
    text = raw.cast("string")
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def apply_regex_replacements(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply (regex pattern, replacement) pairs in order."""
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes, and strip the quotes around fields.

    Unlike ``from_csv``, this accepts any number of fields and preserves the field count.
    """
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def parse_csv_field(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_csv_line``; return null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))
