"""Parse and validate the fields of a CSV line.

A field that starts with a double quote extends to the closing quote, or to the end of the line if
unterminated. Inside it, a backslash escapes only a quote; with ``escaped_backslashes`` it also
escapes a backslash. Comment lines are not supported, and whitespace in fields is preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from narrowest to widest: each type can hold all values of the preceding types.
FIELD_TYPES = ("int", "bigint", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_QUOTED_CONTENT = r'(?:[^"\\]++|\\"?+)*+'
_QUOTED_CONTENT_WITH_BACKSLASHES = r'(?:[^"\\]++|\\["\\]?+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
_LOCAL_TIME = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def has_content(line: Column) -> Column:
    """Check whether the line contains anything other than whitespace and control characters."""
    return line.rlike(r"[^\x00-\x20]")


def extract_raw_fields(line: Column, escaped_backslashes: bool = False) -> Column:
    """Extract all fields from the line without removing their quotes."""
    content_pattern = (
        _QUOTED_CONTENT_WITH_BACKSLASHES if escaped_backslashes else _QUOTED_CONTENT
    )
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f',((?:"{content_pattern})?+[^,]*+)'), 1
    )


def unquote(field: Column, escaped_backslashes: bool = False) -> Column:
    """Unquote and unescape a field from :func:`extract_raw_fields`. Empty values become null."""
    content_pattern = (
        _QUOTED_CONTENT_WITH_BACKSLASHES if escaped_backslashes else _QUOTED_CONTENT
    )
    escape_pattern = r'\\(["\\])' if escaped_backslashes else r'\\(")'
    unquoted = F.regexp_replace(
        F.regexp_replace(field, rf'\A"({content_pattern})"?', "$1"),
        escape_pattern,
        "$1",
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def split_fields(line: Column, n_fields: int = 2) -> Column:
    """Parse the leading fields into a ``_c0, _c1, ...`` struct; empty or missing ones are null."""
    fields = extract_raw_fields(line)
    return F.struct(
        *(unquote(F.get(fields, i)).alias(f"_c{i}") for i in range(n_fields))
    )


def is_well_formed(line: Column) -> Column:
    """Check whether the line has exactly two fields, each either unquoted or fully quoted.

    Splitting a malformed line can shift part of the URL into the label.
    """
    return _matches(line, f"{_FIELD},{_FIELD}")


def parse_label(field: Column) -> Column:
    """Parse the field as a 32-bit integer, ignoring surrounding spaces. Return null if invalid."""
    trimmed = F.trim(field)
    return F.when(_matches(trimmed, _INTEGER), trimmed.try_cast("int"))


def parse_time(field: Column) -> Column:
    """Parse the field as an ISO 8601 timestamp, defaulting to UTC. Return null if invalid."""
    with_zone = F.when(
        _matches(field, _LOCAL_TIME), F.concat(field, F.lit("Z"))
    ).otherwise(field)
    return F.when(
        _matches(with_zone, _LOCAL_TIME + _ZONE), with_zone.try_cast("timestamp")
    )


def type_rank(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest compatible type, or null for null input."""
    is_integer = _matches(field, _INTEGER)
    return (
        F.when(is_integer & field.try_cast("int").isNotNull(), FIELD_TYPES.index("int"))
        .when(
            is_integer & field.try_cast("bigint").isNotNull(),
            FIELD_TYPES.index("bigint"),
        )
        .when(_matches(F.trim(field), _DECIMAL), FIELD_TYPES.index("double"))
        .when(field.isNotNull(), FIELD_TYPES.index("string"))
    )


def type_name(rank: Column) -> Column:
    """Return the type name for a rank from :func:`type_rank`, or ``string`` for a null rank."""
    return F.coalesce(F.get(F.lit(list(FIELD_TYPES)), rank), F.lit("string"))


def inferred_type(field: Column) -> Column:
    """Aggregate all values to infer the narrowest type among ``FIELD_TYPES`` and ``timestamp``."""
    all_timestamps = F.bool_and(
        F.when(field.isNotNull(), parse_time(field).isNotNull())
    )
    return F.when(all_timestamps, "timestamp").otherwise(
        type_name(F.max(type_rank(field)))
    )
