"""Strict JSON parsing and serialization.

``from_json`` alone is too permissive: it accepts single quotes, coerces numbers to
strings and ignores trailing content after the first value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    sha2,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from puzzleshelf.functions import ColumnLike, as_column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def _array_pattern(element: str) -> str:
    return rf"\[{_WHITESPACE_PATTERN}(?:{element}(?:{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}{element})*+)?+{_WHITESPACE_PATTERN}\]"


def _matches_pattern(text: ColumnLike, pattern: str) -> Column:
    return as_column(text).rlike(
        rf"\A{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\z"
    )


def _extract_member_json(text: ColumnLike, member: str) -> Column:
    """Extract one member's JSON, or return null unless the text is a single JSON object.

    The text is parsed as the first element of a two-element array. The second is a sentinel that
    the parser reaches only if the text is exactly one value. The sentinel contains a hash of the
    text, so the input cannot forge it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped, f"array<struct<`{member}` string, _seal string>>", _READ_OPTIONS
    )

    def extract_if_valid(pair: Column) -> Column:
        return when(get(pair, 1)["_seal"] == sentinel, get(pair, 0)[member])

    return transform(array(parsed), extract_if_valid)[0]


def string_array(text: ColumnLike) -> Column:
    """Parse a JSON array of strings. Return null for any other input."""
    return when(
        _matches_pattern(text, _array_pattern(_STRING_PATTERN)),
        from_json(text, "array<string>"),
    )


def parse_string_grid(text: ColumnLike, member: str) -> Column:
    """Parse a JSON object member as an array of string arrays. Return null for any other input."""
    is_grid = _matches_pattern(
        _extract_member_json(text, member),
        _array_pattern(_array_pattern(_STRING_PATTERN)),
    )
    return when(is_grid, from_json(text, f"`{member}` array<array<string>>")[member])


def to_json(value: ColumnLike) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return F.to_json(value, _WRITE_OPTIONS)


def encode_json_value(value: ColumnLike) -> Column:
    """Serialize a value of any type, including null, to JSON."""
    return regexp_replace(to_json(array(value)), r"\A\[|\]\z", "")


def digest(value: ColumnLike) -> Column:
    """Return a 16-byte hash of a struct or array, for use as a join or grouping key."""
    return unhex(substring(sha2(to_json(value), 256), 1, 32))
