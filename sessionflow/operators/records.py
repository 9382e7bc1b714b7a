"""Parse JSON lines into typed records and validate them against a schema."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    btrim,
    col,
    explode,
    lit,
    size,
    split,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from sessionflow.functions import json_text
from sessionflow.functions.values import holds
from sessionflow.operators.barriers import evaluate_once

# Supported field types and the regex for their values in a canonical line. Flat alternations
# match faster than nested optional groups.
_CANONICAL_VALUE_PATTERNS = {
    StringType(): r'"[^"\\\x00-\x1f]*"',
    LongType(): r"(?:[1-9]\d{0,17}|0|-[1-9]\d{0,17}|null)",
    DoubleType(): r"(?:[1-9]\d*\.\d+|-[1-9]\d*\.\d+|-?0\.\d+|0|-?[1-9]\d*|null)",
}


def decode_records(lines: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Add the fields of ``schema``, parsed from ``json_col``, and a ``reason`` column.

    ``reason`` is null if the line is one standard JSON object with exactly the declared fields, each
    null or of its type. Otherwise it is the first of ``blank``, ``malformed``, ``missing_field``,
    ``extra_field`` and ``wrong_type`` that applies. Missing and wrongly typed fields are null.

    Nearly all lines of a machine-generated feed are canonical: fields in schema order, no escapes.
    These take a fast path that validates with one regex and extracts values by splitting on quotes.
    The remaining lines fall back to a full parse, which costs about four times as much.
    """
    line = col(json_col)
    is_canonical = col("_ordinary")
    names = col("_names")
    rows = _with_tokens(
        lines.withColumn("_ordinary", is_canonical_record(line, schema)),
        line,
        ~is_canonical,
    )
    expected_names = [json_text.name_token(name) for name in schema.names]
    value_tokens = (
        json_text.value_token(names, col("_values"), name) for name in expected_names
    )
    rows = evaluate_once(rows, "_tokens", when(~is_canonical, array(*value_tokens)))

    tokens = [col("_tokens")[i] for i in range(len(schema))]
    values = list(map(_cast_token, tokens, schema))
    type_mismatches = (
        token.isNotNull() & value.isNull() for token, value in zip(tokens, values)
    )
    reason = (
        when(is_canonical, None)
        .when(~holds(line.rlike(r"[^ \t]")), "blank")
        .when(names.isNull(), "malformed")
        .when(size(array_except(lit(expected_names), names)) > 0, "missing_field")
        .when(size(array_distinct(names)) > len(schema), "extra_field")
        .when(reduce(or_, type_mismatches), "wrong_type")
    )
    rows = evaluate_once(rows, "reason", reason)

    rows = rows.withColumn("_pieces", when(is_canonical, split(line, '"')))
    raw_values = extract_canonical_values(col("_pieces"), schema)
    fields = (
        when(is_canonical, raw_value.try_cast(field.dataType))
        .otherwise(value)
        .alias(field.name)
        for field, raw_value, value in zip(schema, raw_values, values)
    )
    return rows.select(*lines.columns, "reason", *fields)


def explode_json_fields(
    lines: DataFrame, json_col: str, expected_fields: Sequence[str] = ()
) -> DataFrame:
    """Return one row per top-level field of each line that is a JSON object, regardless of schema.

    Adds ``field_name``, ``json_type``, ``string_value`` and ``number_value``. Duplicate keys use
    the last value. Any ``expected_fields`` missing from a line get the type ``absent``.
    """
    names = col("_names")
    name = col("_name")
    token = col("_token")
    expected_names = lit(
        [json_text.name_token(field) for field in expected_fields]
    ).cast("array<string>")
    exploded = (
        _with_tokens(lines, col(json_col), lit(True))
        .withColumn("_name", explode(array_union(names, expected_names)))
        .withColumn("_token", json_text.value_token(names, col("_values"), name))
    )
    json_type = when(
        array_contains(names, name), json_text.token_type(token)
    ).otherwise("absent")
    number_text = when(
        json_type.isin("integer", "decimal"), json_text.extract_number_text(token)
    )
    return exploded.select(
        *lines.columns,
        json_text.extract_string(name).alias("field_name"),
        json_type.alias("json_type"),
        json_text.extract_string(token).alias("string_value"),
        number_text.try_cast("double").alias("number_value"),
    )


def is_canonical_record(line: Column, schema: StructType) -> Column:
    """Return whether ``line`` is a valid record in canonical form. Never null."""
    if unsupported := [
        field.name
        for field in schema
        if field.dataType not in _CANONICAL_VALUE_PATTERNS
    ]:
        raise TypeError(f"{unsupported} must be declared as string, bigint or double")

    def build_pattern(space: str) -> str:
        return f",{space}".join(
            f'"{re.escape(field.name)}":{space}{_CANONICAL_VALUE_PATTERNS[field.dataType]}'
            for field in schema
        )

    return holds(
        line.rlike(r"\A\{(?:" + build_pattern(" ") + "|" + build_pattern("") + r")\}\z")
    )


def extract_canonical_values(parts: Column, schema: StructType) -> list[Column]:
    """Extract each field's text, or null, from the ``parts`` of a canonical line split on quotes."""
    values, name_index = [], 1
    for field in schema:
        if field.dataType == StringType():
            values.append(parts[name_index + 2])
            name_index += 4
        else:
            part = parts[name_index + 1]
            values.append(when(~part.contains("null"), btrim(part, lit(": ,}"))))
            name_index += 2
    return values


def _with_tokens(lines: DataFrame, line: Column, should_parse: Column) -> DataFrame:
    parsed = lines.withColumn(
        "_parsed", when(should_parse, json_text.parse_strictly(line))
    )
    names, values = json_text.member_tokens(col("_parsed"))
    return parsed.withColumns({"_names": names, "_values": values}).drop("_parsed")


def _cast_token(token: Column, field: StructField) -> Column:
    """Cast the token to the field's type, returning null on a type mismatch."""
    if field.dataType == StringType():
        return json_text.extract_string(token)
    return json_text.extract_number_text(token).try_cast(field.dataType)
