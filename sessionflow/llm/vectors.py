"""Shared helpers for vector search. Inputs have ``vec_id`` and ``embedding`` columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, row_number

from sessionflow.llm.arrays import flat, list_lengths


def complete_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and an embedding whose components are all finite."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate valid vectors by ``vec_id``, keeping the lexicographically largest embedding."""
    return (
        complete_vectors(df)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` scores per query, ranked from 1, breaking ties by lowest ``vec_id``."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scores.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack the vectors into a matrix with ``width`` columns, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < list_lengths(vectors)[:, None]] = flat(vectors)
    return matrix
