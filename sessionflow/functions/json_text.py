"""Strict JSON parsing.

``from_json`` is permissive in ways that hide malformed lines: it ignores text after the first
value, coerces numbers into string fields and cannot distinguish missing fields from null ones. To
avoid this, every string in a line (key or value) is prefixed with a marker, and the line is parsed
as a map of *tokens*. Marked tokens are JSON strings; all others hold the JSON text of another type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    substr,
    to_json,
    when,
)

from sessionflow.functions.json_limits import fit_to_parser_limits

_STRING_MARKER = "s"
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def encode_json(record: Column) -> Column:
    """Serialize the struct ``record`` as a JSON object, preserving field order and nulls."""
    return to_json(record, {"ignoreNullFields": "false", "timeZone": "UTC"})


def parse_strictly(text: Column) -> Column:
    """Parse ``text`` for :func:`member_tokens`. Store the result in a column to avoid reparsing."""
    marked = regexp_replace(fit_to_parser_limits(text), _STRING, f'"{_STRING_MARKER}$1')
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":0}]}'))
    return from_json(
        wrapped, "items array<map<string,string>>, corrupt string", _STRICT_JSON_OPTIONS
    )


def member_tokens(parsed: Column) -> tuple[Column, Column]:
    """Return the top-level names and values; null unless the text is exactly one valid JSON object.

    Both arrays are reversed, so looking up a duplicate name finds its last value.
    """
    # The unmarked sentinel key "end" cannot come from the input, so finding it right after the
    # first value proves that there is no trailing content.
    first_item = get(parsed["items"], 0)
    next_item = get(parsed["items"], 1)
    members = when(
        parsed["corrupt"].isNull() & next_item["end"].isNotNull(), first_item
    )
    return reverse(map_keys(members)), reverse(map_values(members))


def name_token(name: str) -> str:
    """Return the token for the field name ``name``."""
    return _STRING_MARKER + name


def value_token(names: Column, values: Column, name: Column | str) -> Column:
    """Return the last value token for the name token ``name``; null if it is null or missing."""
    return get(values, array_position(names, name).cast("int") - 1)


def token_type(token: Column) -> Column:
    """Return the token's type.

    One of ``string``, ``integer``, ``decimal``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def extract_string(token: Column) -> Column:
    """Return the decoded value of a string token, or null for any other token."""
    return when(
        token.startswith(_STRING_MARKER), substr(token, lit(len(_STRING_MARKER) + 1))
    )


def extract_number_text(token: Column) -> Column:
    """Return text that can be cast to a number only if the token is numeric."""
    # The parser returns a quoted "Infinity" for numbers that overflow a double.
    return btrim(token, lit('"'))
