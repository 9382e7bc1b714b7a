"""Batch and streaming I/O for newline-delimited text files."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sessionflow.functions.json_text import encode_json
from sessionflow.sources.storage import Folder, materialize

_CAPTURE_PREFIX = "file_name="
_BYTE_ORDER_MARK = "\ufeff"

# Metadata and temporary files that writers and file managers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_(SUCCESS|FINISHED|temporary|spark_metadata|draft-.*)|\.(.*\.crc|spark-staging-.*|DS_Store)"
)


def read_lines(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Recursively read the paths matching ``pattern`` as ``file_name`` and ``line_text`` rows.

    Spark skips files whose names start with "_" or ".". To avoid silent data loss, this raises an
    error if ``pattern`` matches such a file or its parent directory.
    """
    _reject_hidden_files(spark, pattern)
    return _select_lines_with_file_name(
        spark.read.text(pattern, recursiveFileLookup=True)
    )


def read_numbered_lines(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_no`` within each file.

    A task only knows the line order within its own file blocks, so lines are counted per block
    and each block's numbering is offset by the line count of the preceding blocks.
    The lines are materialized first because a second scan might split the files differently.
    """
    _reject_hidden_files(spark, pattern)
    block = struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    raw_lines = spark.read.text(pattern, recursiveFileLookup=True)
    lines = materialize(
        _select_lines_with_file_name(
            raw_lines, block, monotonically_increasing_id().alias("serial")
        )
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = lines.groupBy("file_name", "block").agg(
        (cumulative_count - F.max("serial")).alias("shift")
    )
    lines_with_offset = lines.join(
        materialize(block_offsets.drop("file_name")), "block"
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines_with_offset.select("file_name", line_no, "line_text")


def stream_lines(
    spark: SparkSession,
    pattern: str,
    files_per_step: int | None = None,
    bytes_per_step: int | None = None,
) -> DataFrame:
    """Stream lines like :func:`read_lines`, picking up new files as they arrive.

    Each micro-batch reads all pending files, up to the file or byte limit if one is set, but
    always at least one file.
    """
    _reject_hidden_files(spark, pattern)
    limits = {
        "maxFilesPerTrigger": files_per_step,
        "maxBytesPerTrigger": bytes_per_step,
    }
    reader = spark.readStream.options(
        **{name: limit for name, limit in limits.items() if limit}
    )
    # By default, Spark silently skips newly discovered files that were written over a week ago.
    reader = reader.option("maxFileAge", "36500d")
    return _select_lines_with_file_name(reader.text(pattern, recursiveFileLookup=True))


def write_captures(lines: DataFrame, folder: str) -> None:
    """Write ``line_text``, unchanged and in ``line_no`` order, as one capture per ``file_name``.

    A capture is a directory of part files, so large captures can be written in parallel. Readers
    in this module report the capture's name as ``file_name``, as if it were a single file.
    """
    sort_keys = ("file_name", "line_no")
    partitioned_lines = lines.select(*sort_keys, "line_text").repartitionByRange(
        *sort_keys
    )
    sorted_lines = partitioned_lines.sortWithinPartitions(*sort_keys)
    if lines.filter(col("line_text").startswith(_BYTE_ORDER_MARK)).count():
        sorted_lines = _escape_leading_bom(sorted_lines).sortWithinPartitions(
            *sort_keys
        )
    with Folder(lines.sparkSession, folder).appearing_whole() as staging_dir:
        sorted_lines.select("file_name", "line_text").write.partitionBy(
            "file_name"
        ).text(staging_dir.path)


def capture_pattern(folder: str, name_pattern: str) -> str:
    """Build a glob pattern for the captures in ``folder`` whose names match ``name_pattern``."""
    return f"{folder}/{_CAPTURE_PREFIX}{name_pattern}"


def to_json_lines(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each record to a JSON ``value``, leaving ``passthrough_cols`` as separate columns."""
    fields = [name for name in records.columns if name not in passthrough_cols]
    return records.select(
        *passthrough_cols, encode_json(struct(*fields)).alias("value")
    )


def write_json_lines(records: DataFrame, folder: str, *partition_by: str) -> None:
    """Write one JSON object per line to an unused ``folder``. ``_SUCCESS`` marks completion."""
    Folder(records.sparkSession, folder).require_unused()
    to_json_lines(records, *partition_by).write.mode("append").partitionBy(
        *partition_by
    ).text(folder)


def json_lines_sink(records: DataFrame, folder: str) -> DataStreamWriter:
    """Build a streaming sink that appends each record to ``folder`` exactly once as a JSON line."""
    return to_json_lines(records).writeStream.format("text").option("path", folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit ``schema``, failing on malformed records."""
    return spark.read.json(folder, schema=schema, mode="FAILFAST")


def _reject_hidden_files(spark: SparkSession, patterns: str | list[str]) -> None:
    for pattern in [patterns] if isinstance(patterns, str) else patterns:
        glob_path = Folder(spark, pattern)
        for path in (*glob_path.matches(), *(glob_path / "[_.]*").matches()):
            name = path.rsplit("/", 1)[1]
            if name.startswith(("_", ".")) and not _METADATA_FILE_PATTERN.fullmatch(
                name
            ):
                raise ValueError(
                    f"Spark would skip {path} because of its name; rename it"
                )


def _escape_leading_bom(sorted_lines: DataFrame) -> DataFrame:
    """Double any byte order mark at the start of a part file, since readers strip the first one."""
    bom = _BYTE_ORDER_MARK

    def escape_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_file_name = pa.array([None], pa.string())
        for batch in batches:
            file_names, line_numbers, texts = batch.columns
            is_first_line = pc.not_equal(
                file_names, pa.concat_arrays([previous_file_name, file_names[:-1]])
            ).fill_null(True)
            needs_escape = pc.and_(is_first_line, pc.starts_with(texts, bom))
            texts = pc.if_else(
                needs_escape, pc.binary_join_element_wise(bom, texts, ""), texts
            )
            previous_file_name = file_names[-1:]
            yield pa.record_batch(
                [file_names, line_numbers, texts], schema=batch.schema
            )

    return sorted_lines.mapInArrow(escape_batches, sorted_lines.schema)


def _select_lines_with_file_name(
    raw_lines: DataFrame, *extra_cols: Column
) -> DataFrame:
    path = col("_metadata.file_path")
    parent = substring_index(substring_index(path, "/", -2), "/", 1)

    # Capture names are escaped twice: once as a partition directory name and once in the path URI.
    capture_name = _unescape(substr(parent, lit(len(_CAPTURE_PREFIX) + 1)))
    file_name = when(parent.startswith(_CAPTURE_PREFIX), capture_name).otherwise(
        substring_index(path, "/", -1)
    )
    text = col("value").alias("line_text")
    return raw_lines.select(_unescape(file_name).alias("file_name"), text, *extra_cols)


def _unescape(text: Column) -> Column:
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)
