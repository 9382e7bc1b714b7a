"""Row counts for session, tumbling and global windows in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, unix_micros

from sessionflow.operators.sessions import (
    BOUND_COLUMNS,
    with_session_number,
    span_bounds,
)
from sessionflow.operators.windows import Sessions, Tumbling


def count_in_all_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    sessions: Sessions,
    tumbling: Tumbling,
) -> DataFrame:
    """Return the ``count`` per ``window_kind`` ("session", "tumbling" or "global"), key and window.

    The input is scanned once and pre-aggregated by tumbling window. Rows in a window no longer than
    the gap belong to a single session, so session and global counts are sums of the partial counts.
    """
    if tumbling.size > sessions.gap:
        raise ValueError("the tumbling windows must not be longer than the session gap")
    tumbling_window = struct(*tumbling.bounds(time)).alias("_period")
    grouped = df.filter(col(time).isNotNull()).groupBy(*keys, tumbling_window)
    partial_counts = grouped.agg(
        *span_bounds(time, sessions.gap), count("*").alias("count")
    )
    spans = with_session_number(partial_counts, keys)

    def build_assignment(kind: str, window_id: Column, bounds: Column) -> Column:
        window_fields = window_id.alias("_no"), bounds.alias("_bounds")
        return struct(lit(kind).alias("window_kind"), *window_fields)

    assignments = array(
        build_assignment("session", col("session_no"), struct(*BOUND_COLUMNS)),
        build_assignment(
            "tumbling", unix_micros("_period.window_start"), col("_period")
        ),
        build_assignment("global", lit(0), lit(None)),
    )
    windows = spans.select(*keys, "count", inline(assignments)).groupBy(
        "window_kind", *keys, "_no"
    )
    return windows.agg(
        F.min("_bounds.window_start").alias("window_start"),
        F.max("_bounds.window_end").alias("window_end"),
        F.sum("count").alias("count"),
    ).drop("_no")
