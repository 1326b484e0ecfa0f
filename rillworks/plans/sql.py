"""DuckDB SQL fragments shared across the plan packages."""

# Regexes over hex-encoded bytes that match valid UTF-8 sequences and truncated or invalid ones.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_CONTINUATION_BYTE})"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_CONTINUATION_BYTE})"
_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_SEQUENCE = (
    f"{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_PREFIX}|.."
)


def decode_utf8_sql(column: str) -> str:
    """Return SQL that decodes a binary column as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"""coalesce(try(decode({column})), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex({column}), '{_VALID_SEQUENCE}|{_INVALID_SEQUENCE}'),
        lambda piece: if(regexp_full_match(piece, '{_VALID_SEQUENCE}'), piece, 'EFBFBD')), ''))))"""


def _decode_topic_sql(table: str) -> str:
    return f"""
    SELECT *, {decode_utf8_sql("key")} AS sender, {decode_utf8_sql("value")} AS text,
           make_timestamp(epoch_us("timestamp")) AS event_at,
           make_timestamp(epoch_us(arrived_at)) AS arrival_at
    FROM {table}"""


# Each topic's records with key and value decoded, and event and arrival times as naive UTC.
DECODED_MESSAGES_SQL = _decode_topic_sql("text_messages")
DECODED_PEOPLE_SQL = _decode_topic_sql("person_messages")
