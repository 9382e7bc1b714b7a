"""Helpers for adding computed columns to DataFrames with arbitrary existing column names."""

import json
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    transform,
    xxhash64,
)

from sessionflow.llm.arrays import lengths_to_offsets, list_lengths, run_starts
from sessionflow.llm.memory import SLICE_BYTES, releasing_memory

_BYTES_PER_ELEMENT = 8


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute ``struct`` once per row, and add each of its fields as a column."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of type ``data_type`` as a single plan node, regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Inline a small table in the query plan, so reading it does not start a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key(*content_cols: str) -> Column:
    """Build a document key from ``doc_id`` and a hash of ``content_cols``.

    Keys are never null, distinguish different documents that share an id, and sort by id with
    nulls last.
    """
    hashes = [xxhash64(name) for name in content_cols]
    return F.struct(
        col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        xxhash64(*hashes).alias("content"),
    )


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to the :func:`slices` of ``column`` as an Arrow UDF of ``return_type``."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with releasing_memory():
            yield from (
                func(batch_slice) for batch in batches for batch_slice in slices(batch)
            )

    return arrow_udf(map_slices, return_type)(column)


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or list array at row boundaries into slices of about ``SLICE_BYTES``."""
    if pa.types.is_list(values.type):
        sizes = list_lengths(values).astype(np.int64) * _BYTES_PER_ELEMENT
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_starts = run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    return (values[start:end] for start, end in pairwise([*slice_starts, len(values)]))
