"""Pre-aggregate lines in a single pass for both the summary and quarantine outputs.

Parsing and validation dominate the job's cost, so they run only once. Valid lines are aggregated
into one span per ride and cell (time bucket). Invalid lines keep their source location, reason and
text in the ``bad`` struct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from sessionflow.functions.times import floor_time
from sessionflow.operators.measures import partial_aggregates
from sessionflow.operators.sessions import CELL_COLUMN, span_bounds
from sessionflow.operators.watermarks import Watermark
from sessionflow.operators.windows import Sessions, sessionize_spans
from sessionflow.rides.lines import is_valid, rejected
from sessionflow.rides.points import RIDE_KEY, RIDE_LOG, TIME_COLUMN

_MAX_COPIES_PER_CHUNK = 1 << 16


def preaggregate_lines(validated: DataFrame, session_spec: Sessions) -> DataFrame:
    """Pre-aggregate validated lines. Each output row represents ``count`` input lines."""
    invalid_line = when(~is_valid(), struct(*rejected(validated).columns)).alias("bad")
    cells = validated.groupBy(
        *RIDE_KEY,
        floor_time(TIME_COLUMN, session_spec.gap).alias(CELL_COLUMN),
        invalid_line
    )
    return cells.agg(
        *span_bounds(TIME_COLUMN, session_spec.gap),
        *partial_aggregates(RIDE_LOG.measures())
    ).drop(CELL_COLUMN)


def build_summaries(
    preaggregated: DataFrame, watermark: Watermark | None = None
) -> DataFrame:
    """Build session summaries from the valid rows. Streaming input requires a ``watermark``."""
    spans = preaggregated.filter(col("bad").isNull()).drop("bad")
    watermarked = watermark.attach(spans, "window_start") if watermark else spans
    return RIDE_LOG.records(
        sessionize_spans(watermarked, RIDE_KEY, RIDE_LOG.measures())
    )


def extract_invalid_lines(preaggregated: DataFrame) -> DataFrame:
    """Return the invalid lines, expanded back to one row per occurrence."""
    line_count = col("count")
    chunk_offset = explode(
        sequence(lit(0), line_count - 1, lit(_MAX_COPIES_PER_CHUNK))
    ).alias("written")
    chunk_size = least(line_count - col("written"), lit(_MAX_COPIES_PER_CHUNK)).cast(
        "int"
    )
    chunks = preaggregated.filter(col("bad").isNotNull()).select(
        "bad", line_count, chunk_offset
    )
    return chunks.select(inline(array_repeat("bad", chunk_size)))


def collect_counters(preaggregated: DataFrame) -> dict[str, int]:
    """Compute the job's counters. The timestamp counters exclude lines rejected for other reasons."""
    reason = col("bad.reason")
    conditions = {
        "correct_timestamps": reason.isNull(),
        "wrong_timestamps": reason == "bad_timestamp",
        "bad_lines": reason.isNotNull(),
    }
    totals = preaggregated.agg(
        *(F.sum(when(condition, col("count"))) for condition in conditions.values())
    )
    return {name: total or 0 for name, total in zip(conditions, totals.first())}
