"""A session rule that downsamples a track by enforcing a minimum interval between kept points.

Each decision depends on the previous one, which would force a large session into a single task.
Such sessions are therefore split into time blocks. Each block computes a transition from every
possible entry point to its exit state. Chaining these transitions gives each block's actual entry
point, so the rule can run on all blocks in parallel with the same result as a sequential pass.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_micros, when
from pyspark.sql.types import LongType, StructField, StructType

from sessionflow.functions.times import floor_time, micros
from sessionflow.operators.rules import (
    SessionContext,
    apply_session_rule,
    to_epoch_micros,
)
from sessionflow.operators.sessions import BOUND_COLUMNS, tag_sessions
from sessionflow.sources.storage import materialize

CROWDED_ROWS = 5_000
SPACINGS_PER_BLOCK = 20

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def downsample_sessions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gap: timedelta,
    spacing: timedelta,
) -> DataFrame:
    """Keep each session's first row, and each row ``spacing`` or more after the last kept one.

    Rows are sorted by ``order``: the time column, then at least one tie-breaker. The result has the
    keys, the session bounds, a 1-based ``kept_no``, the ``order`` columns, and ``stands_for``,
    which counts the kept row and those skipped after it.
    """
    time, *tie_breakers = order
    sessionized = tag_sessions(
        rows.select(*keys, *order), keys, time, gap, size="_size"
    )
    sessionized = materialize(sessionized.drop("session_no"))
    is_large = col("_size") > CROWDED_ROWS
    small_sessions = sessionized.filter(~is_large).withColumns(
        {"_weight": lit(1), "_kept_before": lit(0)}
    )

    # Deduplicate by timestamp: only the first row can be kept; the others just add to its weight.
    by_timestamp = sessionized.filter(is_large).groupBy(*keys, *BOUND_COLUMNS, time)
    first_rows = by_timestamp.agg(
        F.min(struct(*tie_breakers)).alias("it"), count("*").alias("_weight")
    )
    deduplicated = materialize(
        first_rows.select(*keys, *BOUND_COLUMNS, time, "it.*", "_weight")
    )
    segmented = _with_segment_offsets(deduplicated, keys, time, spacing).unionByName(
        small_sessions.drop("_size")
    )

    schema = StructType(
        [
            *_long_schema("kept_no"),
            *sessionized.select(*order).schema,
            *_long_schema("stands_for"),
        ]
    )
    rule = partial(_downsample_rows, order=order, spacing=micros(spacing))
    return apply_session_rule(segmented, keys, order, rule, schema, col("_kept_before"))


def _downsample_rows(
    session: SessionContext,
    batches: Iterator[pa.RecordBatch],
    order: Sequence[str],
    spacing: int,
) -> Iterator[tuple]:
    sample_no = session.part
    sample = None
    weight = 0
    next_time = session.window_start
    for batch in batches:
        times = to_epoch_micros(batch, order[0]).tolist()
        weights = batch["_weight"].to_numpy().tolist()
        tie_breakers = [batch[name] for name in order[1:]]
        offset = 0
        while (index := bisect_left(times, next_time, offset)) < len(times):
            if sample:
                yield sample_no, *sample, weight + sum(weights[offset:index])
            sample = (times[index], *(column[index].as_py() for column in tie_breakers))
            sample_no = sample_no + 1
            weight = 0
            offset = index
            next_time = times[index] + spacing
        weight += sum(weights[offset:])
    yield sample_no, *sample, weight


def _with_segment_offsets(
    sessionized: DataFrame, keys: Sequence[str], time: str, spacing: timedelta
) -> DataFrame:
    """Add ``_kept_before``, the number of samples that precede the row's segment in its session."""
    block = unix_micros(floor_time(time, SPACINGS_PER_BLOCK * spacing))
    transitions = apply_session_rule(
        sessionized.select(*keys, *BOUND_COLUMNS, time),
        keys,
        [time],
        partial(_compute_block_transitions, time=time, spacing=micros(spacing)),
        _long_schema("_block", "entry", "due", "kept"),
        block,
    )
    entry_states = apply_session_rule(
        transitions,
        keys,
        ["_block", "entry"],
        _chain_block_transitions,
        _long_schema("_block", "_due", "_earlier", "_later"),
    )
    prev_offset = when(unix_micros(time) < col("_due"), col("_earlier"))
    joined = sessionized.withColumn("_block", block).join(
        entry_states, [*keys, *BOUND_COLUMNS, "_block"]
    )
    return joined.select(
        *sessionized.columns, coalesce(prev_offset, "_later").alias("_kept_before")
    )


def _compute_block_transitions(
    session: SessionContext, batches: Iterator[pa.RecordBatch], time: str, spacing: int
) -> Iterator[tuple]:
    """Yield the next eligible time after the block and the sample count for each entry point.

    Adjacent entry points converge quickly, so only the last of each run of equal results is emitted.
    """
    times = np.concatenate([to_epoch_micros(batch, time) for batch in batches])
    entry_times = times[: np.searchsorted(times, session.part + spacing) + 1]
    next_times = entry_times.copy()
    sample_counts = np.zeros_like(entry_times)
    while (in_block := next_times <= times[-1]).any():
        next_times[in_block] = (
            times[np.searchsorted(times, next_times[in_block])] + spacing
        )
        sample_counts += in_block
    is_run_end = np.append(
        (np.diff(next_times) != 0) | (np.diff(sample_counts) != 0), True
    )
    for transition in np.column_stack([entry_times, next_times, sample_counts])[
        is_run_end
    ].tolist():
        yield session.part, *transition


def _chain_block_transitions(
    session: SessionContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each block's first eligible time, and the segment offsets before and from that time."""
    next_time = session.window_start
    total_samples = 0
    prev_offset = 0
    current_block = None
    applied = False
    for batch in batches:
        columns = (
            batch[name].to_numpy().tolist()
            for name in ("_block", "entry", "due", "kept")
        )
        for block, entry_time, exit_time, block_samples in zip(*columns):
            if block != current_block:
                yield block, next_time, prev_offset, total_samples
                current_block, applied = block, False
            if not applied and entry_time >= next_time:
                next_time = exit_time
                prev_offset = total_samples
                total_samples = total_samples + block_samples
                applied = True


def _long_schema(*names: str) -> StructType:
    return StructType([StructField(name, LongType()) for name in names])
