"""Readers for the built-in queries' input tables, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright
from pyspark.sql.types import StructType

from sessionflow import schemas
from sessionflow.sources.storage import Folder

_BYTES_PER_CORE = 2 << 20


def ride_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's capture files, one row per raw line.

    Lines compress so well that Spark's input splits underestimate the parsing cost, so a table
    too small to be split across all cores is repartitioned.
    """
    lines = _table(spark, data_dir, "ride_lines", schemas.CAPTURED_LINE_SCHEMA)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, f"{data_dir}/ride_lines.parquet").size()
        >= num_cores * _BYTES_PER_CORE
    ):
        return lines
    return lines.repartition(num_cores, "file_name", shiftright("line_no", 10))


def ride_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read decoded messages from the live feed, one row per delivery."""
    return _table(spark, data_dir, "ride_points", schemas.DELIVERY_SCHEMA)


def feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed's progress reports, one row per delivery batch."""
    return _table(spark, data_dir, "feed_batches", schemas.FEED_PROGRESS_SCHEMA)


def stage_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records captured from other jobs' stages, with their assigned timestamp and window."""
    return _table(spark, data_dir, "stage_elements", schemas.TAPPED_ELEMENT_SCHEMA)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user event log, used to demonstrate the same analysis on another dataset."""
    return spark.read.parquet(f"{data_dir}/events.parquet")


def _table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
