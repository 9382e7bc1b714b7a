"""Test helpers for building small DataFrames and temporarily overriding Spark configuration."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionflow.rides.points import get_valid_points
from tests.awkward import ARROW_SCHEMAS, to_deliveries


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows``, with timestamps given as epoch microseconds."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema=arrow_schema))


def make_lines_df(spark: SparkSession, points: list[dict | str]) -> DataFrame:
    """Build a DataFrame of points as JSON lines, passing strings through unchanged."""
    rows = [
        (point if isinstance(point, str) else json.dumps(point),) for point in points
    ]
    return make_df(spark, "line_text string", rows)


def make_deliveries_df(spark: SparkSession, points: list[dict]) -> DataFrame:
    """Build a DataFrame of feed deliveries from ``points``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(to_deliveries(points), ARROW_SCHEMAS["ride_points"])
    )


def make_points_df(spark: SparkSession, points: list[dict]) -> DataFrame:
    """Build a DataFrame of valid deliveries with a parsed event time."""
    return get_valid_points(make_deliveries_df(spark, points))


def make_progress_df(
    spark: SparkSession, watermarks: dict[int, int | None]
) -> DataFrame:
    """Build a DataFrame of progress reports with the given watermark after each batch."""
    schema = "batch_no long, delivered_at timestamp, watermark_time timestamp"
    return make_df(
        spark,
        schema,
        [(batch_no, 0, watermark) for batch_no, watermark in watermarks.items()],
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override the Spark config ``key``, restoring its original value on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
