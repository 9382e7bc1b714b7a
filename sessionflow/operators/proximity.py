"""Spatiotemporal proximity join that links ends to later starts without comparing all pairs.

Ends and starts are grouped by grid cell and time bucket. In a dense group nearly all pairs may be
links, but far fewer are needed to preserve connectivity. A group is resolved in one of three ways:

* If its two sides are beyond the maximum distance from each other, it has no links.
* If one side has only a few rows, each row of the other side is compared with those rows.
* If all pairs are within the maximum distance, only time matters. Within a group the time condition
  is one-sided, so any row with a link also links to the other side's row with the highest timing.

Any other group is split on the side with the larger bounding box, and its subgroups reclassified.
"""

import math
from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    unix_micros,
    when,
)

from sessionflow.functions.geo import EARTH_RADIUS_M, cartesian_m, distance_m
from sessionflow.functions.times import floor_time, micros, micros_between
from sessionflow.operators.measures import Measure, count, highest, min_measure
from sessionflow.operators.salting import with_group_totals
from sessionflow.sources.storage import materialize

FEW_ROWS = 16

_AXES = ("x", "y", "z")
_SIDES = ("end", "start")

# Well above coordinate rounding error, and well below the resolution of any GPS receiver.
_TOLERANCE_M = 1e-7


def connecting_links(
    ends: DataFrame, starts: DataFrame, max_gap: timedelta, max_distance_m: float
) -> DataFrame:
    """Return a subset of end-to-start links with the same connected components as the full set.

    Both inputs need ``node``, ``time``, ``latitude`` and ``longitude``, with valid coordinates.
    An end links to a start that is at most ``max_gap`` later and ``max_distance_m`` metres away.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(max_distance_m / (2 * EARTH_RADIUS_M))
    pending = _initial_groups(ends, starts, max_gap, chord_m + _TOLERANCE_M)
    candidates = []
    while True:
        classified = materialize(_classify_groups(pending, chord_m))
        candidates.append(_candidate_pairs(classified.filter("settled")))
        unresolved = classified.filter(~col("settled"))
        if unresolved.isEmpty():
            break
        octant = explode(
            coalesce("own_part", sequence(lit(0), lit(2 ** len(_AXES) - 1)))
        )
        pending = unresolved.withColumn("part", octant).select(
            concat_ws("/", "group", "part").alias("group"), "side", "site", "timing"
        )

    end, start = col("end"), col("start")
    within_gap = micros_between(end["time"], start["time"]).between(0, micros(max_gap))
    links = reduce(DataFrame.union, candidates).filter(
        within_gap & (distance_m(end, start) <= max_distance_m)
    )
    return links.select(end["node"].alias("end"), start["node"].alias("start"))


def _initial_groups(
    ends: DataFrame, starts: DataFrame, max_gap: timedelta, radius_m: float
) -> DataFrame:
    """Assign each start to its own cell and time bucket, and each end to all those in range.

    Ends in the start's bucket only need an upper time bound, and ends in the previous bucket only a
    lower one, so they form separate groups. A higher ``timing`` satisfies the bound more easily.
    """

    def assign_groups(rows: DataFrame, side: str, buffer_m: float) -> DataFrame:
        site, lag = col("site"), col("lag")
        rows = rows.select(
            struct("node", "time", "latitude", "longitude").alias("site"),
            explode(lit([0, 1])).alias("lag"),
        )
        for axis, coord in zip(_AXES, cartesian_m(site)):
            low, high = (
                floor((coord + offset) / (2 * radius_m))
                for offset in (-buffer_m, buffer_m)
            )
            rows = rows.withColumn(axis, explode(sequence(low, high)))
        time_bucket = unix_micros(floor_time(site["time"], max_gap))
        timing = unix_micros(site["time"]) * (1 - 2 * lag)
        if side == "end":
            time_bucket = time_bucket + lag.cast("long") * micros(max_gap)
            timing = -timing
        group = concat_ws("/", time_bucket, lag, *_AXES)
        return rows.select(group, lit(side), site, timing).toDF(
            "group", "side", "site", "timing"
        )

    return assign_groups(ends, "end", radius_m).union(
        assign_groups(starts, "start", 0.0)
    )


def _classify_groups(rows: DataFrame, chord_m: float) -> DataFrame:
    """Prune groups that cannot contain links, and flag the remaining rows.

    ``settled`` marks resolved groups, and ``tried`` marks rows to compare with the other side.
    ``own_part`` is the row's octant in a split, or null if it is replicated to every octant.
    """
    rows = with_group_totals(rows, ["group"], _side_summary_measures(), ["site"])
    min_distance, max_distance = _bounding_box_distances()
    end_diagonal, start_diagonal = (
        _euclidean_norm(
            [col(f"{side}_{axis}_high") - col(f"{side}_{axis}_low") for axis in _AXES]
        )
        for side in _SIDES
    )

    def side_stat(name: str) -> Column:
        return when(col("side") == "end", col(f"end_{name}")).otherwise(
            col(f"start_{name}")
        )

    def is_on_side(is_end: Column) -> Column:
        return (col("side") == "end") == is_end

    min_count = least("end_rows", "start_rows")
    all_in_range = (max_distance < chord_m - _TOLERANCE_M) | (
        end_diagonal + start_diagonal <= _TOLERANCE_M
    )
    is_candidate = when(
        min_count <= FEW_ROWS, is_on_side(col("end_rows") == min_count)
    ).otherwise(struct("timing", "site") == side_stat("best"))
    octant_bits = [
        (2 * coord > side_stat(f"{axis}_low") + side_stat(f"{axis}_high")).cast("int")
        * 2**bit
        for bit, (axis, coord) in enumerate(zip(_AXES, cartesian_m(col("site"))))
    ]
    return rows.filter(
        (min_count > 0) & (min_distance <= chord_m + _TOLERANCE_M)
    ).select(
        "group",
        "side",
        "site",
        "timing",
        ((min_count <= FEW_ROWS) | all_in_range).alias("settled"),
        is_candidate.alias("tried"),
        when(
            is_on_side(end_diagonal >= start_diagonal), array(reduce(add, octant_bits))
        ).alias("own_part"),
    )


def _side_summary_measures() -> dict[str, Measure]:
    """Return measures for each side's row count, highest-``timing`` row and bounding box."""
    measures = {}
    for side in _SIDES:
        is_on_side = col("side") == side
        measures[f"{side}_rows"] = count(is_on_side)
        measures[f"{side}_best"] = highest(when(is_on_side, struct("timing", "site")))
        for axis, coord in zip(_AXES, cartesian_m(col("site"))):
            measures[f"{side}_{axis}_low"] = min_measure(when(is_on_side, coord))
            measures[f"{side}_{axis}_high"] = highest(when(is_on_side, coord))
    return measures


def _bounding_box_distances() -> tuple[Column, Column]:
    """Return the minimum and maximum distance between the two sides' bounding boxes."""
    min_deltas, max_deltas = [], []
    for axis in _AXES:
        forward_gap = col(f"start_{axis}_low") - col(f"end_{axis}_high")
        backward_gap = col(f"end_{axis}_low") - col(f"start_{axis}_high")
        min_deltas.append(greatest(forward_gap, backward_gap, lit(0.0)))
        max_deltas.append(least(forward_gap, backward_gap))
    return _euclidean_norm(min_deltas), _euclidean_norm(max_deltas)


def _euclidean_norm(vector: list[Column]) -> Column:
    return sqrt(reduce(add, (F.pow(component, 2) for component in vector)))


def _candidate_pairs(resolved: DataFrame) -> DataFrame:
    candidates = resolved.filter("tried").select(
        "group",
        when(col("side") == "end", "start").otherwise("end").alias("side"),
        col("site").alias("other"),
    )
    is_end = col("side") == "end"
    return resolved.join(candidates, ["group", "side"]).select(
        when(is_end, col("site")).otherwise(col("other")).alias("end"),
        when(is_end, col("other")).otherwise(col("site")).alias("start"),
    )
