"""Approximate maximum inner product search using shifted space-filling curves.

Based on Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves"
(2001). Every item is indexed on every curve. The keys of sampled items serve as split points
(``marks``), and each interval between them is divided evenly into positions (``place``), about one
per item. Consecutive positions form the ranges that Spark partitions by. A query scores the items
in a window around its own position, which may cross range boundaries, and the top results from all
its windows are merged.

The required window size depends on the data, so it is calibrated: exact neighbours of sampled
queries are computed by brute force, and the smallest window that meets the target recall is used.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from sessionflow.llm.arrays import to_list_array
from sessionflow.llm.hilbert import ShiftedCurves
from sessionflow.llm.shipping import broadcast_with_code
from sessionflow.llm.vectors import rank_top_k, to_padded_matrix, deduplicate_vectors
from sessionflow.operators.salting import salted_join
from sessionflow.sources.storage import materialize

_LOG = logging.getLogger(__name__)
_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 64
_RANGE_KEYS = ["curve", "range"]


@dataclass(frozen=True)
class CurveSearch:
    """Approximate top-k search and its configuration.

    The grids and split points are fitted on at most ``sample_items`` items, and the window size is
    calibrated to the target ``recall`` on at most ``sample_queries`` queries. Each task processes a
    range of about ``range_rows`` items (or a single position, if that holds more) and up to about
    ``batch_queries`` queries.
    """

    k: int = 20
    curves: int = 32
    recall: float = 0.95
    sample_items: int = 8_192
    sample_queries: int = 256
    range_rows: int = 16_384
    batch_queries: int = 16_384

    def nearest(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Find the approximate top ``k`` items for each query, excluding the query's own id.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product summed from left
        to right in doubles; ties go to the smaller ``vec_id``. Rows with a null id or a null, zero
        or non-finite vector are ignored. Rows are deduplicated by id, keeping the greatest vector.
        Shorter vectors are zero-padded.
        """
        queries = materialize(_filter_nonzero_vectors(queries))
        items = materialize(self._contenders(_filter_nonzero_vectors(items)))
        if queries.isEmpty() or items.isEmpty():
            return rank_top_k(
                items.sparkSession.createDataFrame([], _SCORES_SCHEMA), self.k
            )
        index, window_radius = self._fit(queries, items)
        results = self._search(queries, items, index, window_radius)

        # Each split point is an item, so a window this wide contains k other items if they exist.
        fallback_radius = (self.k + 1) * index.value.places_per_mark
        if window_radius >= fallback_radius:
            return results
        results = materialize(results)
        complete_ids = results.where(col("rank") == self.k).select(
            col("query_id").alias("vec_id")
        )
        retry_queries = materialize(queries.join(complete_ids, "vec_id", "left_anti"))
        if retry_queries.isEmpty():
            return results
        complete_results = results.join(
            retry_queries.select(col("vec_id").alias("query_id")),
            "query_id",
            "left_anti",
        )
        return complete_results.union(
            self._search(retry_queries, items, index, fallback_radius)
        )

    def _search(
        self, queries: DataFrame, items: DataFrame, index: Broadcast, window_radius: int
    ) -> DataFrame:
        """Return the top items within ``window_radius`` positions of each query on any curve."""
        k = self.k
        width = index.value.width
        last_position = index.value.last_place
        position = col("place")
        window = greatest(position - window_radius, lit(0)), least(
            position + window_radius, lit(last_position)
        )
        overlapping_ranges = explode(
            sequence(*(floor(bound / self.range_rows) for bound in window))
        )
        indexed_queries = _with_curve_positions(
            queries, index, as_queries=True
        ).withColumn("range", overlapping_ranges)
        indexed_items = _with_curve_positions(items, index).withColumn(
            "range", floor(position / self.range_rows)
        )

        def search(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
            return _top_k_in_windows(query_table, item_table, width, window_radius, k)

        scores = self._tiles(indexed_queries, indexed_items).applyInArrow(
            search, _SCORES_SCHEMA
        )
        return rank_top_k(scores.repartition("query_id").distinct(), k)

    def _tiles(self, queries: DataFrame, items: DataFrame) -> PandasCogroupedOps:
        """Cogroup queries and items by range, salting ranges that have too many queries."""
        query_counts = queries.groupBy(_RANGE_KEYS).count()
        hot_ranges = materialize(query_counts.where(col("count") > self.batch_queries))
        if hot_ranges.isEmpty():
            return queries.groupBy(_RANGE_KEYS).cogroup(items.groupBy(_RANGE_KEYS))
        num_batches = ceil(coalesce("count", lit(1)) / self.batch_queries)
        salt = pmod(F.hash("vec_id"), num_batches)
        all_salts = explode(sequence(lit(0), num_batches - 1))
        salted_queries = salted_join(
            queries, hot_ranges, _RANGE_KEYS, "count", how="left"
        ).withColumn("batch", salt)
        replicated_items = items.join(hot_ranges, _RANGE_KEYS, "left").withColumn(
            "batch", all_salts
        )
        return salted_queries.groupBy(*_RANGE_KEYS, "batch").cogroup(
            replicated_items.groupBy(*_RANGE_KEYS, "batch")
        )

    def _contenders(self, items: DataFrame) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct vector; no others can rank in a top k."""
        row_number = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        return (
            items.withColumn("copy", row_number)
            .where(col("copy") <= self.k + 1)
            .drop("copy")
        )

    def _fit(
        self, queries: DataFrame, items: DataFrame
    ) -> tuple[Broadcast["_Index"], int]:
        """Fit and broadcast the curve index, and return it with the calibrated window radius."""
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        max_width = F.max(size("embedding"))
        max_norm, width, num_items = items.agg(
            F.max(norm), max_width, count("*")
        ).first()
        width = max(width, *queries.agg(max_width).first())
        query_sample = _sample(queries, self.sample_queries).sort_by("vec_id")
        ground_truth = _exact_neighbours(query_sample, items, width, self.k)
        median_norm = (
            np.median(_l2_norms(to_padded_matrix(ground_truth["embedding"], width)))
            if len(ground_truth)
            else max_norm
        )

        item_sample = _sample(items, self.sample_items)
        points = _project_to_unit_sphere(
            to_padded_matrix(item_sample["embedding"], width), max_norm
        )
        curves = ShiftedCurves.fit(points, self.curves)
        split_points = np.sort(curves.keys(item_sample["vec_id"].to_numpy(), points))
        index = _Index(
            width,
            max_norm,
            median_norm,
            curves,
            split_points,
            math.ceil(num_items / len(item_sample)),
        )
        window_radius = self._measured_reach(query_sample, ground_truth, index)
        return broadcast_with_code(items.sparkSession, index), window_radius

    def _measured_reach(
        self, query_sample: pa.Table, ground_truth: pa.Table, index: "_Index"
    ) -> int:
        """Estimate the window radius needed for the target recall, at least ``k + 1`` positions."""
        query_indices = np.searchsorted(
            query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        query_positions = index.places(
            query_sample["vec_id"], query_sample["embedding"], as_queries=True
        )[query_indices]
        distances = np.abs(
            index.places(ground_truth["vec_id"], ground_truth["embedding"])
            - query_positions
        ).min(axis=1)
        window_radius = max(
            math.ceil(np.quantile(distances, self.recall)) if len(distances) else 0,
            self.k + 1,
        )
        _LOG.info(
            "windows reach %d of %d places on either side",
            window_radius,
            index.last_place + 1,
        )
        return window_radius


@dataclass(frozen=True)
class _Index:
    """Maps vectors to curve positions.

    A query's norm does not affect its ranking, so queries are rescaled to ``query_length``, the
    median norm of the sampled queries' exact neighbours.
    """

    width: int
    radius: float
    query_length: float
    curves: ShiftedCurves
    marks: np.ndarray
    places_per_mark: int

    @property
    def last_place(self) -> int:
        return (self.marks.shape[1] + 1) * self.places_per_mark - 1

    def places(
        self, ids: pa.Array, vectors: pa.Array, as_queries: bool = False
    ) -> np.ndarray:
        """Return each vector's position on each curve."""
        matrix = to_padded_matrix(vectors, self.width)
        if as_queries:
            matrix = matrix / _l2_norms(matrix) * self.query_length
        keys = self.curves.keys(
            ids.to_numpy(), _project_to_unit_sphere(matrix, self.radius)
        )
        splits_and_keys = zip(self.marks, keys)
        return np.stack(
            [
                keys_to_positions(*curve, self.places_per_mark)
                for curve in splits_and_keys
            ],
            axis=1,
        )


def keys_to_positions(
    split_points: np.ndarray, keys: np.ndarray, positions_per_interval: int
) -> np.ndarray:
    """Map ``keys`` monotonically to positions. Each sorted split point closes an interval."""
    bounds = np.concatenate([np.uint64([0]), split_points, ~np.uint64([0])])
    interval = np.searchsorted(split_points, keys)
    remaining_fraction = (bounds[interval + 1] - keys) / np.diff(bounds).clip(min=1)[
        interval
    ]
    offset_from_end = (
        (remaining_fraction * positions_per_interval)
        .astype(np.int64)
        .clip(max=positions_per_interval - 1)
    )
    return (interval + 1) * positions_per_interval - 1 - offset_from_end


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(np.abs(vectors), axis=1, keepdims=True)


def _project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map to unit vectors that are close only if the inputs have similar direction and norm.

    Vectors are divided by ``max_norm``, and an extra component brings each to unit norm
    (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / max_norm
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))])


def _exact_neighbours(
    query_sample: pa.Table, items: DataFrame, width: int, k: int
) -> pa.Table:
    """Return the exact top ``k`` items, with their vectors, for each query in a small sample."""

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = (
                _with_zero_position(table) for table in (query_sample, pa.table(batch))
            )
            yield from _top_k_in_windows(*tables, width, 0, k).to_batches()

    return (
        rank_top_k(items.mapInArrow(brute_force, _SCORES_SCHEMA), k)
        .join(items, "vec_id")
        .toArrow()
    )


def _top_k_in_windows(
    queries: pa.Table, items: pa.Table, width: int, window_radius: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` items within ``window_radius`` of its position."""
    query_ids, query_positions, query_vectors = _to_arrays_by_position(queries, width)
    item_ids, item_positions, item_vectors = _to_arrays_by_position(items, width)
    window_starts = np.searchsorted(item_positions, query_positions - window_radius)
    window_ends = np.searchsorted(
        item_positions, query_positions + window_radius, side="right"
    )
    # Matrix product rounding varies by row, so use it only to select candidates, with a tolerance.
    tolerances = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(query_vectors)
        @ np.abs(item_vectors).max(axis=0, initial=0)
    )

    results = [(query_ids[:0], item_ids[:0], np.zeros(0))]
    for offset in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = slice(offset, offset + _QUERY_BATCH_SIZE)
        start = window_starts[batch].min()
        end = window_ends[batch].max()
        item_indices = np.arange(start, end)
        is_candidate = (item_indices >= window_starts[batch, None]) & (
            item_indices < window_ends[batch, None]
        )
        is_candidate &= item_ids[start:end] != query_ids[batch, None]
        if len(item_indices) > k:
            approx_scores = np.where(
                is_candidate, query_vectors[batch] @ item_vectors[start:end].T, -np.inf
            )
            is_candidate &= (
                approx_scores
                >= (np.partition(approx_scores, -k)[:, -k] - tolerances[batch])[:, None]
            )

        rows, columns = np.nonzero(is_candidate)
        rows, columns = rows + offset, columns + start
        scores = np.zeros(len(rows))
        for dimension in range(width):
            scores += query_vectors[rows, dimension] * item_vectors[columns, dimension]
        order = np.lexsort((item_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append(
            (query_ids[rows[top_k]], item_ids[columns[top_k]], scores[top_k])
        )
    return pa.table(
        [*map(np.concatenate, zip(*results))], names=["query_id", "vec_id", "score"]
    )


def _to_arrays_by_position(
    table: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = table.sort_by("place")
    return (
        table["vec_id"].to_numpy(),
        table["place"].to_numpy(),
        to_padded_matrix(table["embedding"], width),
    )


def _with_zero_position(table: pa.Table) -> pa.Table:
    return table.append_column("place", pa.array(np.zeros(table.num_rows, np.int32)))


def _with_curve_positions(
    df: DataFrame, index: Broadcast, as_queries: bool = False
) -> DataFrame:
    """Explode each row into one row per ``curve``, with its position in ``place``."""

    def compute_positions(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        positions = index.value.places(ids, vectors, as_queries)
        return to_list_array(
            np.arange(len(positions) + 1) * positions.shape[1], positions.ravel()
        )

    positions_col = arrow_udf(compute_positions, "array<long>")("vec_id", "embedding")
    return df.select("*", posexplode(positions_col).alias("curve", "place"))


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return deduplicate_vectors(df.where(exists("embedding", lambda x: x != 0)))


def _sample(df: DataFrame, max_rows: int) -> pa.Table:
    return df.orderBy(xxhash64("vec_id")).limit(max_rows).toArrow()
