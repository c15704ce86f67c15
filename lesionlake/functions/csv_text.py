"""SQL expressions for parsing CSV content stored in a column.

Spark's CSV source requires standalone files, skips hidden files and validates row by row. These jobs
accept or reject each file as a whole, regardless of its source, so they parse the text themselves.
"""

# An opening quote is only recognised at the start of a field. Possessive quantifiers avoid stack overflows on long fields.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_CLOSED_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+'
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(CAST({content} AS STRING))"


def strip_bom(content: str) -> str:
    return f"IF(substring({content}, 1, 3) = X'EFBBBF', substring({content}, 4), {content})"


def lines(text: str) -> str:
    """Split text on LF or CRLF and drop empty lines."""
    return rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"


def first_line(text: str) -> str:
    """Return the first non-empty line, or null, without splitting the whole text."""
    return rf"nullif(regexp_extract({text}, r'^(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)', 1), '')"


def records(text: str) -> str:
    """Split text like ``lines``, but preserve quoted line breaks. An unclosed quote consumes the remaining text."""
    pattern = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
    return f"array_remove(regexp_extract_all({text}, r'{pattern}', 1), '')"


def has_unclosed_quote(record: str) -> str:
    pattern = rf"^{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    return f"""(contains({record}, '"') AND NOT {record} RLIKE r'{pattern}')"""


def ends_inside_quotes(text: str) -> str:
    return (
        f"coalesce({has_unclosed_quote(f'try_element_at({records(text)}, -1)')}, false)"
    )


def fields(record: str) -> str:
    """Split a record into unquoted fields. Records without quotes use a plain comma split."""
    raw_fields = f"""regexp_extract_all(concat(',', {record}), r',((?:{_QUOTED_FIELD_PREFIX}")?+[^,]*+)', 1)"""
    unescaped = f"""replace(substring(regexp_extract(f, r'^{_QUOTED_FIELD_PREFIX}', 0), 2), '""', '"')"""
    unquoted = f"""IF(startswith(f, '"'), concat({unescaped}, regexp_replace(f, r'^{_QUOTED_FIELD_PREFIX}"?', '')), f)"""
    return f"""IF(contains({record}, '"'), transform({raw_fields}, f -> {unquoted}), split({record}, ','))"""


def field(field_array: str, index: str | int) -> str:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return f"nullif(get({field_array}, {index}), '')"


def is_integer(text: str) -> str:
    return rf"({text} RLIKE r'^[+-]?[0-9]++\z')"


def is_decimal(text: str) -> str:
    """Check for a decimal number. Unlike a cast, this rejects padding, ``inf`` and type suffixes such as ``1d``."""
    return rf"({text} RLIKE r'^{_DECIMAL}\z')"


def number(text: str, keep_nan: bool) -> str:
    """Parse a decimal number as a double, returning null if invalid. ``NaN`` is accepted if ``keep_nan`` is set."""
    is_valid = is_decimal(text) + (f" OR {text} = 'NaN'" if keep_nan else "")
    return f"CAST(IF({is_valid}, {text}, NULL) AS DOUBLE)"


def value_kind(text: str) -> str:
    """Return a value's type code: 0 for int, 1 for bigint, 2 for double, 3 for boolean, 4 for string, null if empty."""
    return rf"""CASE
        WHEN {is_integer(text)} THEN
            CASE try_cast({text} AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1}
                WHEN true THEN 0 WHEN false THEN 1 ELSE 2 END
        WHEN {is_decimal(text)} OR {text} = 'NaN' THEN 2
        WHEN {text} RLIKE r'^(?i:true|false)\z' THEN 3
        WHEN {text} != '' THEN 4 END"""


def infer_type_name(min_kind: str, max_kind: str) -> str:
    """Infer the SQL type name from a range of ``value_kind`` codes. Mixed booleans and numbers widen to string."""
    return f"""CASE {max_kind} WHEN 0 THEN 'int' WHEN 1 THEN 'bigint' WHEN 2 THEN 'double'
        WHEN 3 THEN IF({min_kind} = 3, 'boolean', 'string') ELSE 'string' END"""
