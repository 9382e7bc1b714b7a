"""Order-dependent processing per key, without sending all of a skewed key's rows to one task.

A small random sample of rows provides *split points*. Each one ends a *slice* of its key, so keys
are range-partitioned according to their size and row density, and window functions run per slice.
A split point is the last row of its slice, so it also supplies the next slice's preceding row.
Duplicate rows cannot be split; when the sample shows many, they are collapsed into counts instead.
The sample also estimates the row count, so larger inputs get more tasks rather than larger ones.
Sampling only affects how work is partitioned, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    lag,
    lead,
    lit,
    min_by,
    rand,
    sort_array,
    struct,
    transform,
    when,
)

from sessionflow.operators.lookup import with_count_below
from sessionflow.operators.measures import Measures, finish, merges, partial_aggregates
from sessionflow.operators.salting import BROADCAST_BYTES, get_shuffle_partitions
from sessionflow.sources.storage import cached

SLICE = "_slice"

SMALLEST_MEAN_SLICE = 2_000
SLICES_PER_PARTITION = 16
ROWS_PER_TASK = 250_000
MAX_SPLIT_POINTS = 500_000


@dataclass(frozen=True)
class SlicedRows:
    """Rows assigned to slices. The ``copies`` column counts the identical rows each represents."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    tasks: int

    @property
    def dealt(self) -> DataFrame:
        """The input for :attr:`window`, partitioned by key and slice across at least ``tasks`` tasks.

        By default, Spark sizes tasks by compressed bytes, a fraction of the memory needed to sort
        and group the rows, and never creates more tasks than there are shuffle partitions.
        """
        if self.tasks <= 1:
            return self.rows
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return self.rows.repartition(max(self.tasks, parallelism), *self.keys, SLICE)

    @property
    def window(self) -> WindowSpec:
        """The window spec partitioned by key and slice, and sorted by ``order``."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def with_previous(self) -> DataFrame:
        """Add ``previous``, the key's preceding row as a struct, or null for its first row."""
        previous_in_slice = lag(struct(*self.order)).over(self.window)
        return self.dealt.withColumn(
            "previous", coalesce(previous_in_slice, "_before")
        ).drop("_before")

    def with_local_runs(self, continues_run: Column) -> DataFrame:
        """Add ``_run``, numbered per slice, and ``_ends``, marking the row at the slice boundary.

        ``continues_run`` is true when a row is in the same run as ``previous``. Run 0 continues from
        the previous slice, and only a run marked ``_ends`` can continue into the next.
        """
        new_run_flag = when(col("previous").isNotNull() & continues_run, 0).otherwise(1)
        cumulative_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_slice_end = col("_is_cut") & lead(SLICE).over(self.window).isNull()
        return self.with_previous().withColumns(
            {"_run": F.sum(new_run_flag).over(cumulative_window), "_ends": is_slice_end}
        )

    def runs(
        self,
        continues_run: Column,
        measures: Measures,
        run_filter: Column | None = None,
    ) -> DataFrame:
        """Return the keys and ``measures`` for each maximal run of consecutive rows.

        See :meth:`with_local_runs` for ``continues_run``. ``run_filter`` selects runs by their
        partial aggregates and is applied before the shuffle wherever that is safe.
        """
        local_runs_df = self.with_local_runs(continues_run)
        partials_df = local_runs_df.groupBy(*self.keys, SLICE, "_run").agg(
            F.max("_ends").alias("_ends"), *partial_aggregates(measures)
        )

        # Run 0 continues from the previous slice. Only that run and the one ending the slice, at
        # most two per slice, need to be merged with the key's partials from other slices.
        run_filter = lit(True) if run_filter is None else run_filter
        is_complete = (col("_run") > 0) & ~col("_ends")
        candidates_df = partials_df.filter(run_filter | ~is_complete).withColumn(
            "_lane", when(is_complete, col(SLICE))
        )
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy(SLICE, "_run")
        renumbered_df = candidates_df.withColumn(
            "_run", count_if(col("_run") > 0).over(merge_window)
        )
        runs_df = renumbered_df.groupBy(*self.keys, "_lane", "_run").agg(
            *merges(measures)
        )
        return finish(runs_df.filter(run_filter).drop("_lane", "_run"), measures)


def slice_in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicedRows:
    """Split each key's rows into slices by the ``order`` columns, ascending with nulls first.

    Only the ``keys`` columns, which must not be null, and the ``order`` columns are kept. Append
    any passthrough columns to the end of ``order``.
    """
    rows = rows.select(*keys, *order)
    sort_key = struct(*order)
    with cached(rows.sample(1 / SMALLEST_MEAN_SLICE, seed=0)) as sample_df:
        num_tasks = math.ceil(sample_df.count() * SMALLEST_MEAN_SLICE / ROWS_PER_TASK)
        num_buckets = SLICES_PER_PARTITION * max(
            num_tasks, get_shuffle_partitions(rows)
        )
        split_points = _sample_split_points(
            sample_df, keys, sort_key, min(num_buckets, MAX_SPLIT_POINTS)
        )
    if any(split_points["repeats"].to_pylist()):
        rows = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    else:
        rows = rows.withColumn("copies", lit(1).cast("long"))

    split_points_df = rows.sparkSession.createDataFrame(
        split_points.select([*keys, "_cuts"])
    )
    max_length = max(split_points["length"].to_pylist(), default=0)
    rows = rows.join(broadcast(split_points_df), list(keys), "left")
    rows = with_count_below(rows, SLICE, col("_cuts"), max_length, sort_key)
    boundary_cols = {
        "_before": get("_cuts", col(SLICE) - 1),
        "_is_cut": get("_cuts", col(SLICE)).isNotNull(),
    }
    return SlicedRows(
        rows.withColumns(boundary_cols).drop("_cuts"), keys, order, num_tasks
    )


def _sample_split_points(
    sample_df: DataFrame, keys: Sequence[str], sort_key: Column, num_buckets: int
) -> pa.Table:
    """Return each key's sorted split points (``_cuts``), their count and a ``repeats`` flag.

    One row of ``sample_df`` is picked from each of ``num_buckets`` random buckets, which bounds the
    number of split points regardless of sample size. If the result is still too large to broadcast,
    sampling is retried with fewer buckets.
    """
    random_value = col("_ticket")
    split_points = col("_cuts")
    split_points_df = (
        sample_df.filter(lit(num_buckets > 0))
        .withColumn("_ticket", rand(seed=1))
        .groupBy(floor(random_value * num_buckets))
        .agg(
            min_by(struct(*keys, sort_key.alias("_cut")), random_value).alias("winner")
        )
        .select("winner.*")
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("_cut")).alias("_cuts"), count("*").alias("length")
        )
    )
    equals_next = transform(
        split_points, lambda point, i: point == get(split_points, i + 1)
    )
    table = split_points_df.withColumn(
        "repeats", array_contains(equals_next, True)
    ).toArrow()
    can_broadcast = table.nbytes <= BROADCAST_BYTES or not num_buckets
    return (
        table
        if can_broadcast
        else _sample_split_points(sample_df, keys, sort_key, num_buckets // 4)
    )
