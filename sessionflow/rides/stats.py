"""Core transform that aggregates JSON lines into one summary per ride session."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, timestamp_micros, when
from pyspark.sql.types import StructType

from sessionflow.operators.measures import min_measure
from sessionflow.operators.summary import summary_records
from sessionflow.operators.watermarks import Watermark
from sessionflow.operators.windows import Sessions
from sessionflow.rides.lines import (
    accepted,
    validate_lines,
    format_error_message,
    is_valid,
    rejected,
    require_valid,
)
from sessionflow.rides.points import RIDE_KEY, RIDE_LOG, TIME_COLUMN
from sessionflow.rides.sifting import (
    extract_invalid_lines,
    preaggregate_lines,
    build_summaries,
)
from sessionflow.schemas import CAPTURED_LINE_SCHEMA, SESSION_GAP, SUMMARY_SCHEMA
from sessionflow.sources.storage import materialize
from sessionflow.sources.text_files import read_json_lines, write_json_lines


def ride_stats(
    lines: DataFrame,
    *,
    quarantine: Callable[[DataFrame], object] | None = None,
    gap: timedelta = SESSION_GAP,
    free_form_times: bool = False,
    watermark: Watermark | None = None,
) -> DataFrame:
    """Summarize the sessions in ``lines``, a batch or streaming DataFrame with a ``line_text`` column.

    An invalid line fails the job unless a ``quarantine`` callback is given. It is called once with a
    DataFrame of invalid lines and their rejection reasons, and should write them to a sink. With
    ``free_form_times``, timestamps such as "November 4 2023 1pm" are also accepted. Streaming input
    requires a ``watermark`` to close its sessions.
    """
    if lines.isStreaming and watermark is None:
        raise ValueError("a stream of lines needs a watermark to close its sessions")
    validated = validate_lines(lines, free_form_times)
    if quarantine is None:
        points = require_valid(validated)
    elif lines.isStreaming:
        quarantine(rejected(validated))
        points = accepted(validated)
    else:
        preaggregated = materialize(preaggregate_lines(validated, Sessions(gap)))
        quarantine(extract_invalid_lines(preaggregated))
        return build_summaries(preaggregated)

    if lines.isStreaming:
        points = watermark.attach(points, TIME_COLUMN)
    return summary_records(points, RIDE_LOG, Sessions(gap))


def ride_stats_per_file(
    lines: DataFrame, output_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Summarize each ``file_name`` independently with strict validation, and return its status.

    Summaries for a valid file are written to ``<output_dir>/file_name=<name>``; a file with any
    invalid line produces no output. Errors are aggregated with the sessions, so all files are
    processed in a single pass.
    """
    validated = validate_lines(lines)
    timestamped = validated.withColumn(
        TIME_COLUMN, coalesce(TIME_COLUMN, timestamp_micros(lit(0)))
    )
    measures = {
        **RIDE_LOG.measures(),
        "error": min_measure(when(~is_valid(), format_error_message(validated))),
    }
    sessions = materialize(
        Sessions(gap).aggregate(
            timestamped, ["file_name", *RIDE_KEY], TIME_COLUMN, measures
        )
    )
    file_statuses = materialize(
        sessions.groupBy("file_name").agg(F.min("error").alias("error"))
    )

    valid_sessions = sessions.join(
        file_statuses.filter(col("error").isNotNull()), "file_name", "left_anti"
    )
    summaries = RIDE_LOG.records(valid_sessions, extra=["file_name"]).hint(
        "rebalance", "file_name"
    )
    write_json_lines(summaries, output_dir, "file_name")

    output_schema = StructType([*SUMMARY_SCHEMA, CAPTURED_LINE_SCHEMA["file_name"]])
    output_by_file = read_json_lines(
        lines.sparkSession, output_dir, output_schema
    ).groupBy("file_name")
    totals = output_by_file.agg(
        count("*").alias("sessions"), F.sum("count").alias("points")
    )
    return file_statuses.join(totals, "file_name", "left").select(
        "file_name",
        col("error").isNull().alias("succeeded"),
        "sessions",
        "points",
        "error",
    )
