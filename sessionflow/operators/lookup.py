"""As-of lookups without range joins, such as the watermark in effect when a row arrived."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    greatest,
    least,
    lit,
    try_add,
    when,
)

from sessionflow.functions.times import MINUTE, floor_time
from sessionflow.functions.values import long_array, integer_divide
from sessionflow.operators.barriers import evaluate_once

MAX_INLINE_STEPS = 4096


def with_count_below(
    df: DataFrame,
    output_col: str,
    sorted_array: Column,
    max_length: int,
    target: Column,
) -> DataFrame:
    """Add the number of elements in ``sorted_array`` that are less than ``target``.

    This is a binary search unrolled for arrays of up to ``max_length`` elements, so it stays within
    generated code. A higher-order function would copy the array for every row.
    """
    index = col("_found")
    df = df.withColumns({"_probe": target, "_found": lit(0)})
    for bit in reversed(range(max_length.bit_length())):
        stride = 1 << bit
        should_advance = get(sorted_array, index + (stride - 1)) < col("_probe")
        df = df.withColumn("_found", index + when(should_advance, stride).otherwise(0))
    return evaluate_once(df, output_col, index).drop("_probe", "_found")


def with_max_before(
    df: DataFrame,
    output_col: str,
    position: Column,
    steps_df: DataFrame,
    max_inline_steps: int = MAX_INLINE_STEPS,
) -> DataFrame:
    """Add the maximum ``value`` in ``steps_df`` whose ``position`` is below the row's, or null.

    Positions and values are integers. A lookup table of at most ``max_inline_steps`` rows is
    inlined in the plan, so ``df`` is not shuffled. A larger one is ranked on the cluster and joined.
    """
    steps_df = steps_df.select("position", "value").dropna()
    collected_steps = steps_df.limit(max_inline_steps + 1).collect()
    if len(collected_steps) <= max_inline_steps:
        return _max_before_inline(df, output_col, position, collected_steps)
    return _max_before_by_join(df, output_col, position, steps_df)


def _max_before_inline(
    df: DataFrame, output_col: str, position: Column, steps: list[tuple[int, int]]
) -> DataFrame:
    if not steps:
        return df.withColumn(output_col, lit(None).cast("long"))
    positions, values = zip(*sorted(steps))
    indexed_df = with_count_below(
        df, "_passed", long_array(positions), len(steps), position
    )
    running_max = get(long_array(accumulate(values, max)), col("_passed") - 1)
    return indexed_df.withColumn(output_col, running_max).drop("_passed")


def _max_before_by_join(
    df: DataFrame, output_col: str, position: Column, steps_df: DataFrame
) -> DataFrame:
    """Compute running maxima in a bounded number of range buckets, and inline the bucket maxima."""
    min_pos, max_pos = steps_df.agg(F.min("position"), F.max("position")).first()
    clamped_pos = least(greatest("position", lit(min_pos)), lit(max_pos))
    bucket = integer_divide(clamped_pos, (max_pos - min_pos) // MAX_INLINE_STEPS + 1)

    # All positions after the last step have the same result, so they share a single join key.
    join_key = when(
        position > max_pos, try_add(lit(max_pos), lit(1).cast("long"))
    ).otherwise(greatest(position, lit(min_pos)))
    join_keys_df = df.select(join_key.alias("position")).distinct()
    bucket_window = Window.partitionBy(bucket).orderBy(
        "position", col("value").asc_nulls_first()
    )
    local_max_df = (
        steps_df.unionByName(join_keys_df, allowMissingColumns=True)
        .withColumn("in_block", F.max("value").over(bucket_window))
        .filter(col("value").isNull())
    )
    bucket_maxima = steps_df.groupBy(bucket).agg(F.max("value")).collect()
    lookup_df = _max_before_inline(
        local_max_df, "before_block", bucket, bucket_maxima
    ).select(
        col("position").alias("_asked"),
        greatest("in_block", "before_block").alias(output_col),
    )
    return (
        df.withColumn("_asked", join_key)
        .join(lookup_df, "_asked", "left")
        .drop("_asked")
    )


def with_next_event(
    df: DataFrame, output_col: str, keys: Sequence[str], time: str, event: Column
) -> DataFrame:
    """Add the key's first ``event`` at or after each row's ``time``, or null if there is none.

    ``event`` is a struct whose first field is ``time``, or null for non-event rows. Each row
    searches its own minute bucket first, then later buckets, pre-aggregated to one row each.
    """
    df = df.withColumn("_minute", floor_time(time, MINUTE))
    bucket_keys = [*keys, "_minute"]
    key_window = Window.partitionBy(*keys).orderBy(desc("_minute"))
    next_after_bucket = F.min(F.min(event)).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = df.groupBy(*bucket_keys).agg(next_after_bucket.alias(output_col))
    next_in_bucket = F.min(event).over(
        Window.partitionBy(*bucket_keys).orderBy(desc(time))
    )
    return (
        df.join(buckets_df, bucket_keys)
        .withColumn(output_col, coalesce(next_in_bucket, output_col))
        .drop("_minute")
    )
