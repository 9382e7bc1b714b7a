"""Apply a user-defined Python function to each session, for logic that measures cannot express."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionflow.operators.sessions import BOUND_COLUMNS

ROWS_PER_BATCH = 10_000

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SessionContext(NamedTuple):
    """Session metadata passed to a rule. The bounds are in epoch microseconds."""

    key: tuple
    window_start: int
    window_end: int
    part: int


SessionRule = Callable[[SessionContext, Iterator[pa.RecordBatch]], Iterable[tuple]]


def apply_session_rule(
    sessionized: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: SessionRule,
    schema: StructType,
    segment_id: Column | None = None,
) -> DataFrame:
    """Call ``rule`` for each session and return its rows, prefixed with the keys and bounds.

    ``sessionized`` comes from :func:`~sessionflow.operators.sessions.tag_sessions`. The rule gets
    the session's rows as Arrow batches sorted by ``order``, and yields tuples matching ``schema``.
    A session is streamed rather than held in memory, but one task reads all of it. If the rule can
    restart at known boundaries, pass ``segment_id`` to number the segments and run them in parallel.
    """
    group_cols = [*keys, *BOUND_COLUMNS, "_part"]
    output_schema = StructType(
        [*sessionized.select(*keys, *BOUND_COLUMNS).schema, *schema]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (*session.key, session.window_start, session.window_end, *row)
            for session, slices in groupby(
                _split_by_session(batches, group_cols), key=itemgetter(0)
            )
            for row in rule(session, map(itemgetter(1), slices))
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    segmented = sessionized.withColumn(
        "_part", lit(0) if segment_id is None else segment_id
    )
    return (
        segmented.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *order)
        .mapInArrow(process_partition, output_schema)
    )


def to_epoch_micros(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a non-null timestamp column to epoch microseconds."""
    return batch[column].cast(pa.int64()).to_numpy()


def _split_by_session(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[tuple[SessionContext, pa.RecordBatch]]:
    """Split sorted batches into zero-copy slices wherever any of ``group_cols`` changes."""
    *keys, start_col, end_col, segment_col = group_cols
    for batch in filter(len, batches):
        change_masks = [
            pc.not_equal(batch[name][1:], batch[name][:-1]) for name in group_cols
        ]
        is_boundary = np.any(
            [mask.to_numpy(zero_copy_only=False) for mask in change_masks], axis=0
        )
        start_indices = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        first_rows = batch.select(group_cols).take(start_indices)
        sessions = map(
            SessionContext,
            zip(*(first_rows[name].to_pylist() for name in keys)),
            to_epoch_micros(first_rows, start_col).tolist(),
            to_epoch_micros(first_rows, end_col).tolist(),
            first_rows[segment_col].to_pylist(),
        )
        for session, (start, stop) in zip(
            sessions, pairwise([*start_indices, len(batch)])
        ):
            yield session, batch.slice(start, stop - start)
