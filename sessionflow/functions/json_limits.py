"""Rewrite JSON text to fit the size limits of Spark's parser without changing its validity.

The parser treats a line as malformed if a number has over 1,000 digits, a field name has over
50,000 characters, or nesting exceeds 1,000 levels. Standard JSON has no such limits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    format_string,
    left,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    when,
)

_MAX_NUMBER_LENGTH = 500
_MAX_NAME_LENGTH = 10_000
_MAX_NESTING_DEPTH = 900

_SPACE = r"[ \t\r\n]*+"
_ANY_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_NUMBER = rf"{_INTEGER}(?:\.\d++)?(?:[eE][+-]?\d++)?"
_LEAF_VALUE = rf"{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null|\[{_SPACE}\]|\{{{_SPACE}\}}){_SPACE}"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_LEAF_VALUE}"

# Group 1 preserves strings and the outermost opening brace. The other groups capture the brackets
# of a valid array or object that contains only leaf values.
_INNERMOST_CONTAINER = (
    rf"({_ANY_STRING}|\A{_SPACE}\{{)"
    rf"|(\[){_LEAF_VALUE}(?:,{_LEAF_VALUE})*+(\])|(\{{){_MEMBER}(?:,{_MEMBER})*+(\}})"
)


def fit_to_parser_limits(text: Column) -> Column:
    """Shrink valid but oversized parts of ``text``, leaving invalid parts unchanged.

    Numbers keep their value as doubles, field names are hashed, and deeply nested containers are
    emptied.
    """
    tokens = regexp_extract_all(
        text, lit(rf"(?s){_ANY_STRING}(?:{_SPACE}:)?|[\w.+-]++|."), 0
    )
    shortened = array_join(transform(tokens, _shrink_oversized_token), "")
    container_count = regexp_count(regexp_replace(text, _ANY_STRING, ""), lit(r"[\[{]"))
    depth_limited = aggregate(
        array_repeat(lit(0), container_count - _MAX_NESTING_DEPTH),
        shortened,
        lambda acc, _: regexp_replace(acc, _INNERMOST_CONTAINER, "$1$2$3$4$5"),
    )
    return when(octet_length(text) > _MAX_NESTING_DEPTH, depth_limited).otherwise(text)


def _shrink_oversized_token(token: Column) -> Column:
    double_text = regexp_replace(
        token.try_cast("double").cast("string"), "Infinity", "1e999"
    )
    is_long_name = (octet_length(token) > _MAX_NAME_LENGTH) & token.rlike(
        rf"\A{_STRING}{_SPACE}:\z"
    )
    return (
        when(octet_length(token) <= _MAX_NUMBER_LENGTH, token)
        .when(token.rlike(rf"\A{_INTEGER}\z"), left(token, lit(_MAX_NUMBER_LENGTH)))
        .when(token.rlike(rf"\A{_NUMBER}\z"), double_text)
        .when(is_long_name, format_string('"%s":', sha2(token, 256)))
        .otherwise(token)
    )
