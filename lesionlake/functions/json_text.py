"""SQL expressions for JSON documents and pointer files stored in a column."""

from lesionlake.functions.expressions import literal

WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` would leave line breaks."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def parse_json(text: str, schema: str) -> str:
    """Parse strict JSON with a schema, also allowing unquoted ``NaN``. Missing or mistyped fields are null."""
    return f"from_json({text}, {literal(schema)}, map('allowSingleQuotes', 'false'))"


def is_object(text: str) -> str:
    """Check that the text is exactly one JSON object. Never returns null.

    ``from_json`` stops after the first value, so trailing content is detected by parsing the text as
    the first element of an array, followed by a sentinel.
    """
    elements = parse_json(
        f"""concat('[', {text}, ',{{"_is_end": true}}]')""",
        "array<struct<_is_end: boolean>>",
    )
    sentinel_follows = f"slice({elements}._is_end, 2, 2) = array(true)"
    return rf"coalesce(startswith(trim(LEADING ' \t\r\n' FROM {text}), '{{') AND {sentinel_follows}, false)"


def blank_string_values(text: str) -> str:
    """Replace string values in valid JSON with empty strings, so that ``"1"`` is not parsed as the number 1."""
    return rf"""regexp_replace({text}, r'"({_STRING_BODY})"(?=\s*+:)|"{_STRING_BODY}"', '"$1"')"""


def number(value: str) -> str:
    """Cast a value parsed as a string to double, or null if invalid. The parser quotes ``NaN`` and infinities."""
    return f"""try_cast(btrim({value}, '"') AS DOUBLE)"""


def deduplicate_entries(map_expr: str) -> str:
    """Return a parsed object's ``(key, value)`` entries sorted by key, keeping the last value for duplicate keys."""
    entries = f"reverse(map_entries({map_expr}))"
    keys = f"reverse(map_keys({map_expr}))"
    return f"sort_array(filter({entries}, (e, i) -> array_position({keys}, e.key) = i + 1))"


def to_pretty_json(value: str) -> str:
    """Serialize a struct or map as indented JSON, including null fields."""
    return f"to_json({value}, map('pretty', 'true', 'ignoreNullFields', 'false'))"
