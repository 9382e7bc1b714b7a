"""Mergeable aggregates for two-phase aggregation.

A skewed key is never aggregated in a single step. Its rows are first partially aggregated in many
small groups, and only the partial results are merged in one task. A :class:`Measure` defines both
phases, so the same definition serves batch jobs, streams and incrementally loaded tables.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide, unix_micros, when


class Measure(NamedTuple):
    """``partial`` aggregates rows, ``merge`` combines partials, and ``finish`` finalizes them."""

    partial: Column
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column] | None = None


Measures = Mapping[str, Measure]


def count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    return Measure(F.count("*") if condition is None else count_if(condition), F.sum)


def total(value: Column | str) -> Measure:
    """Return a measure for the sum of ``value``."""
    return Measure(F.sum(value), F.sum)


def min_measure(value: Column | str) -> Measure:
    """Return a measure for the minimum of ``value``."""
    return Measure(F.min(value), F.min)


def highest(value: Column | str) -> Measure:
    """Return a measure for the maximum of ``value``."""
    return Measure(F.max(value), F.max)


def mean(value: Column | str) -> Measure:
    """Return a measure for the mean of ``value``."""
    return Measure(
        struct(F.sum(value).alias("sum"), F.count(value).alias("n")),
        lambda partial: struct(
            F.sum(partial["sum"]).alias("sum"), F.sum(partial["n"]).alias("n")
        ),
        lambda partial: try_divide(partial["sum"], partial["n"]),
    )


def spread(value: Column | str) -> Measure:
    """Return a measure for the range (maximum minus minimum) of ``value``."""
    return Measure(
        struct(F.min(value).alias("low"), F.max(value).alias("high")),
        lambda partial: struct(
            F.min(partial["low"]).alias("low"), F.max(partial["high"]).alias("high")
        ),
        lambda partial: partial["high"] - partial["low"],
    )


def earliest_measure(
    time: str, *fields: Column | str, among: Column | None = None
) -> Measure:
    """Return a measure for a struct of ``time`` and ``fields`` from the earliest row.

    If ``among`` is given, only matching rows are considered. Ties are broken by the highest
    ``fields``, compared left to right with nulls lowest, so the result is independent of row order.
    """
    row = struct((-unix_micros(time)).alias("earliness"), time, *fields)
    return highest(row if among is None else when(among, row))


def latest(time: str, *fields: Column | str, among: Column | None = None) -> Measure:
    """Like :func:`earliest_measure`, with the same tie-breaking, but for the latest row."""
    row = struct(time, *fields)
    return highest(row if among is None else when(among, row))


def partial_aggregates(measures: Measures) -> list[Column]:
    """Return the expressions that reduce rows to partial aggregates."""
    return [measure.partial.alias(name) for name, measure in measures.items()]


def merges(measures: Measures) -> list[Column]:
    """Return the expressions that merge partial aggregates."""
    return [measure.merge(col(name)).alias(name) for name, measure in measures.items()]


def finish(df: DataFrame, measures: Measures) -> DataFrame:
    """Replace each partial aggregate in ``df`` with its final value."""
    final_cols = {
        name: measure.finish(col(name))
        for name, measure in measures.items()
        if measure.finish
    }
    return df.withColumns(final_cols) if final_cols else df
