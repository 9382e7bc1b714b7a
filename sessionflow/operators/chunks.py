"""Collect each session's records into ordered chunks of bounded size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from sessionflow.functions.times import shift
from sessionflow.functions.values import integer_divide
from sessionflow.operators.ordered import SLICE, SlicedRows, slice_in_order
from sessionflow.operators.sessions import (
    BOUND_COLUMNS,
    span_bounds,
    with_session_totals,
)
from sessionflow.sources.storage import materialize


def session_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gap: timedelta,
    fields: Sequence[str],
    size: int = 1000,
) -> DataFrame:
    """Split each session into ``records`` arrays of ``size`` structs built from ``fields``.

    Records are sorted by the ``order`` columns, the first of which is the timestamp. ``chunk_no``
    numbers a session's chunks from 1, and the last chunk may be shorter. Rows are shuffled once and
    collected into partial chunks of at most ``size`` rows. Nearly every session is then a single
    complete chunk, so only the rest need rechunking.
    """
    passthrough_cols = [name for name in fields if name not in (*keys, *order)]
    sliced = slice_in_order(
        rows.filter(col(order[0]).isNotNull()), keys, [*order, *passthrough_cols]
    )
    partials_df = materialize(_pieces(sliced, gap, fields, size))
    first_chunk_no = lit(1).cast("long").alias("chunk_no")
    complete_df = partials_df.filter("_finished").select(
        *keys, *BOUND_COLUMNS, first_chunk_no, "records"
    )
    return complete_df.union(
        _rechunk(partials_df.filter(~col("_finished")), keys, size)
    )


def _pieces(
    sliced: SlicedRows, gap: timedelta, fields: Sequence[str], size: int
) -> DataFrame:
    """Group consecutive session rows into partial chunks with bounds, ``records`` and ``copies``."""
    keys, time_col = sliced.keys, sliced.order[0]
    runs_df = sliced.with_local_runs(
        col(time_col) < shift(col("previous")[time_col], gap)
    )
    run_window = Window.partitionBy(*keys, SLICE, "_run").orderBy(*sliced.order)
    numbered_df = runs_df.withColumn("_row", row_number().over(run_window) - 1)
    partial_index = integer_divide(col("_row"), size).alias("_piece")
    entry = struct("_row", "copies", struct(*fields).alias("record"))
    partials_df = numbered_df.groupBy(*keys, SLICE, "_run", partial_index).agg(
        *span_bounds(time_col, gap),
        F.sum("copies").alias("_size"),
        F.max("_ends").alias("_ends"),
        sort_array(collect_list(entry)).alias("_entries"),
    )
    is_complete = (
        (col("_run") > 0) & ~col("_ends") & (col("_piece") == 0) & (col("_size") < size)
    )
    return partials_df.withColumns(
        {
            "_finished": is_complete & (col("_size") == F.size("_entries")),
            "records": col("_entries.record"),
            "copies": col("_entries.copies"),
        }
    ).drop("_entries", "_ends")


def _rechunk(partials_df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Regroup partial chunks into final chunks using each record's offset within its session."""
    id_cols = [SLICE, "_run", "_piece"]
    session_window = Window.partitionBy(*keys, "session_no").orderBy(*id_cols)
    partial_offset = (F.sum("_size").over(session_window) - col("_size")).alias(
        "_skipped"
    )
    offsets_df = with_session_totals(partials_df, keys).select(
        *keys, *id_cols, *BOUND_COLUMNS, partial_offset
    )

    entries = posexplode(arrays_zip("records", "copies")).alias("_row", "_entry")
    exploded_df = (
        partials_df.drop(*BOUND_COLUMNS)
        .join(offsets_df, [*keys, *id_cols])
        .select(*offsets_df.columns, entries)
    )
    partial_window = Window.partitionBy(*keys, *id_cols).orderBy("_row")
    indexed_df = exploded_df.withColumn(
        "_beyond", col("_skipped") + F.sum("_entry.copies").over(partial_window)
    )

    # A row that represents several duplicates can span multiple chunks.
    end_offset = col("_beyond")
    chunk_index = col("_chunk")
    start_offset = end_offset - col("_entry.copies")
    chunk_indices = sequence(
        integer_divide(start_offset, size), integer_divide(end_offset - 1, size)
    )
    copies_in_chunk = least(end_offset, (chunk_index + 1) * size) - greatest(
        start_offset, chunk_index * size
    )
    record = col("_entry.records").alias("record")
    entry = struct(start_offset, copies_in_chunk.cast("int").alias("share"), record)
    repeated_records = transform(
        sort_array(collect_list(entry)), lambda x: array_repeat(x["record"], x["share"])
    )
    return (
        indexed_df.withColumn("_chunk", explode(chunk_indices))
        .groupBy(*keys, *BOUND_COLUMNS, (chunk_index + 1).alias("chunk_no"))
        .agg(flatten(repeated_records).alias("records"))
    )
