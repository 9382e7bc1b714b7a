"""Quantiles, medians and ranks, without sorting any large group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, percentile_approx, row_number

from sessionflow.functions.values import long_array
from sessionflow.operators.barriers import evaluate_once
from sessionflow.operators.ordered import SLICE, slice_in_order

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def quantile_columns(
    value_col: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return aggregates that estimate the named quantiles from a single mergeable sketch."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Return each group's ``size`` and ``median`` of ``value_col``, ignoring nulls.

    Values must be finite. A histogram with ``bin_width`` locates the median bins, and only their
    distinct values are ranked. A task processes one group's bins, or one bin's distinct values.
    """
    value_counts = rows.dropna(subset=value_col).groupBy(*keys, value_col).count()
    value_counts = value_counts.withColumn("_bin", floor(col(value_col) / bin_width))
    bins = value_counts.groupBy(*keys, "_bin").agg(F.sum("count").alias("count"))
    bins_with_size = bins.withColumn(
        "_size", F.sum("count").over(Window.partitionBy(*keys))
    )
    median_bins = _select_median_rows(bins_with_size, keys, "_bin", lit(0)).drop(
        "count"
    )

    candidates = value_counts.join(median_bins, [*keys, "_bin"])
    median_rows = _select_median_rows(
        candidates, [*keys, "_bin"], value_col, col("_before")
    )
    return median_rows.groupBy(*keys).agg(
        F.max("_size").alias("size"), avg(value_col).alias("median")
    )


def _select_median_rows(
    counts: DataFrame, keys: Sequence[str], order: str, offset: Column
) -> DataFrame:
    """Return the one or two rows of ``counts`` that cover the median of ``_size`` ordered items."""
    cumulative_count = offset + F.sum("count").over(
        Window.partitionBy(*keys).orderBy(order)
    )
    with_offsets = counts.withColumn("_before", cumulative_count - col("count"))
    preceding, size = col("_before"), col("_size")
    return with_offsets.filter(
        (2 * preceding <= size) & (2 * (preceding + col("count")) >= size)
    )


def with_rank(rows: DataFrame, rank_col: str, order: Sequence[str]) -> DataFrame:
    """Add a 1-based global rank, ascending by ``order``, which must uniquely identify each row."""
    other_cols = [column for column in rows.columns if column not in order]

    # Spark would drop a plain literal from the window's keys, and shuffle the rows a second time.
    keyed = evaluate_once(rows, "_all", lit(0))
    sliced = slice_in_order(keyed, ["_all"], [*order, *other_cols])

    # Safe to collect: one count per slice, and the slice count is bounded regardless of input size.
    slice_sizes = dict(sliced.rows.groupBy(SLICE).count().collect())
    ordered_sizes = (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0)))
    offset = long_array(accumulate(ordered_sizes, initial=0))[col(SLICE)]
    rank = offset + row_number().over(sliced.window)
    return sliced.dealt.select(*rows.columns, rank.alias(rank_col))
