"""Exact top-k search by integer inner product, using block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(2024). Each dimension is treated as two terms, one per sign. A block's term maxima give an upper
bound on its scores, so a query scans blocks in descending order of bound and stops at the first
bound below its k-th score.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from sessionflow.llm.arrays import list_lengths
from sessionflow.llm.vectors import (
    rank_top_k,
    complete_vectors,
    to_padded_matrix,
    deduplicate_vectors,
)

_LONG = np.iinfo(np.int64)
_RANGE_BITS = 8
_MAX_BLOCKS_PER_BATCH = 128


def quantize(df: DataFrame, scale: int = 256) -> DataFrame:
    """Keep complete vectors and quantize each component ``x`` to the long ``floor(scale * x)``."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return complete_vectors(df).withColumn("embedding", quantized)


def exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    block_rows: int = 16,
    shard_rows: int = 16_384,
    batch_queries: int = 8_192,
) -> DataFrame:
    """Find each query's top ``k`` items by integer inner product, excluding the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    Rows with a null id, vector or component are ignored. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range.
    Each task searches about ``shard_rows`` items for about ``batch_queries`` queries.
    """
    num_shards = math.ceil(items.count() / shard_rows) or 1
    num_batches = math.ceil(queries.count() / batch_queries) or 1
    id_range = shiftright("vec_id", _RANGE_BITS)
    sharded_items = deduplicate_vectors(items).select(
        "*", _hash_bucket(num_shards, id_range, "shard"), _each(num_batches, "batch")
    )
    batched_queries = deduplicate_vectors(queries).select(
        "*",
        _hash_bucket(num_batches, col("vec_id"), "batch"),
        _each(num_shards, "shard"),
    )

    def search(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_batch, shard, k, block_rows)

    cogrouped = batched_queries.groupBy("shard", "batch").cogroup(
        sharded_items.groupBy("shard", "batch")
    )
    return rank_top_k(
        cogrouped.applyInArrow(search, "query_id long, vec_id long, score long"), k
    )


class BlockIndex:
    """Items sorted by id and split into blocks, each with a forward index and term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        order = np.argsort(ids)
        # Pad the last block by repeating the last item, which leaves its maxima unchanged.
        slots = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        item_indices = order[slots.clip(max=len(ids) - 1)]
        self._ids = ids[item_indices]
        self._is_item = slots < len(ids)
        self._forward = vectors[item_indices]
        self._maxima = np.hstack(
            [self._forward.max(axis=1), (-self._forward).max(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, scanning blocks in batches that double in size."""
        upper_bounds = _as_long(
            self._maxima @ np.maximum(np.hstack([query, -query]), 0)
        )
        pending = np.argsort(upper_bounds)[::-1]
        batch_size = 1
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        threshold = _LONG.min
        while len(
            blocks := pending[:batch_size][
                upper_bounds[pending[:batch_size]] >= threshold
            ]
        ):
            new_ids = self._ids[blocks].ravel()
            new_scores = _as_long(
                self._forward[blocks].reshape(len(new_ids), -1) @ query
            )
            is_candidate = (
                (new_scores >= threshold)
                & (new_ids != query_id)
                & self._is_item[blocks].ravel()
            )
            ids = np.concatenate([ids, new_ids[is_candidate]])
            scores = np.concatenate([scores, new_scores[is_candidate]])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
            pending = pending[batch_size:]
            batch_size = min(2 * batch_size, _MAX_BLOCKS_PER_BATCH)
            self.blocks_scored += len(blocks)
        return ids, scores


def _search_shard(
    queries: pa.Table, items: pa.Table, k: int, block_rows: int
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and items.num_rows:
        embedding_columns = queries["embedding"], items["embedding"]
        width = max(1, *(list_lengths(column).max() for column in embedding_columns))
        query_vectors, item_vectors = (
            to_padded_matrix(column, width, np.int64) for column in embedding_columns
        )
        dtype = _select_exact_dtype(query_vectors, item_vectors)
        index = BlockIndex(
            items["vec_id"].to_numpy(), item_vectors.astype(dtype), block_rows
        )
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), query_vectors.astype(dtype)
        ):
            ids, scores = index.search(query_id, query, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _select_exact_dtype(query_vectors: np.ndarray, item_vectors: np.ndarray) -> type:
    """Return the fastest dtype that computes these inner products without rounding."""
    score_bound = (
        np.abs(query_vectors.astype(float)).sum(axis=1).max()
        * np.abs(item_vectors.astype(float)).max()
    )
    return (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )


def _as_long(values: np.ndarray) -> np.ndarray:
    clamped = values.clip(_LONG.min, _LONG.max) if values.dtype == object else values
    return clamped.astype(np.int64)


def _hash_bucket(num_buckets: int, key: Column, name: str) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int").alias(name)


def _each(num_buckets: int, name: str) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1))).alias(name)
