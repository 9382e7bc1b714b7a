"""Exact vector search matches brute force, and approximate search achieves high recall."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm import queries
from sessionflow.llm.curve_search import CurveSearch, keys_to_positions
from sessionflow.llm.exact_search import BlockIndex, exact_top_k, quantize
from sessionflow.llm.hilbert import hilbert_index
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import run_reference_sql, stored, with_clashing_columns

KEYS = st.integers(0, 2**64 - 1)
INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [-math.inf]),
    (None, [1.0, 1.0]),
]


def make_vectors_df(spark, rows, element_type="double"):
    df = spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )
    return with_clashing_columns(df.coalesce(2))


def brute_force_top_k(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    def inner_product(left: list, right: list):
        total = 0 * sum(left)
        for a, b in zip(left, right):
            total += a * b
        return total

    rows = []
    for query_id in query_ids:
        scored = sorted(
            (-inner_product(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    pairs = [
        {(query_id, n, score) for query_id, _, n, score in rows}
        for rows in (actual, expected)
    ]
    assert len(actual) == len(expected)
    return len(pairs[0] & pairs[1]) / len(expected)


@pytest.mark.parametrize(
    "tuning", [{}, {"block_rows": 3, "shard_rows": 40, "batch_queries": 9}]
)
def test_exact_search_with_many_ties(spark, tuning):
    matrix = np.random.default_rng(1).integers(-2, 3, (300, 4))
    vectors = {97 * n - 500: row for n, row in enumerate(matrix.tolist())}
    vectors_df = make_vectors_df(spark, vectors.items(), "long")
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, **tuning
    )
    assert_same_rows(
        result_df, brute_force_top_k(vectors, [n for n in vectors if n % 7 == 0], 5)
    )


def test_exact_search_on_edge_cases(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, []),
        (3, [1.0]),
        (4, [2.0**40 + 1, 3.0]),
    ]
    vectors_df = quantize(make_vectors_df(spark, rows + INVALID_VECTOR_ROWS))
    vectors = {1: [128, -1], 2: [], 3: [256], 4: [2**48 + 256, 768]}
    assert_same_rows(
        exact_top_k(vectors_df, vectors_df, 5), brute_force_top_k(vectors, vectors, 5)
    )
    assert exact_top_k(vectors_df.limit(0), vectors_df.limit(0), 5).collect() == []


def test_scores_are_clamped_on_long_overflow(spark):
    vectors_df = quantize(
        make_vectors_df(spark, [(1, [1e30]), (2, [1e12]), (3, [-1e30])])
    )
    result_df = exact_top_k(vectors_df.filter("vec_id = 1"), vectors_df, 5)
    assert_same_rows(result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))])


def test_blocks_are_pruned_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-50, 51, (40, 32))
    matrix = centroids.repeat(64, axis=0) + rng.integers(-3, 4, (2560, 32))
    index = BlockIndex(np.arange(2560), matrix.astype(np.float32), 16)
    ids, _ = index.search(70, matrix[70].astype(np.float32), 5)
    assert ids.tolist() == [
        row[2] for row in brute_force_top_k(dict(enumerate(matrix.tolist())), [70], 5)
    ]
    assert index.blocks_scored <= 8


def test_top_inner_products_query_matches_sql(spark, data):
    embeddings_df = queries.read_table(spark, data["large"], "embeddings")
    expected_df = run_reference_sql(
        queries.TOP_INNER_PRODUCTS_SQL, embeddings=embeddings_df
    )
    assert_same_rows(
        queries.top_inner_products(spark, data["large"]), collect_rows(expected_df)
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_give_high_recall_on_clusters_regardless_of_range_size(
    spark, caplog
):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(100, 48)).repeat(20, axis=0) + rng.normal(
        0, 0.1, (2000, 48)
    )
    vectors = dict(enumerate(points.tolist())) | dict.fromkeys(
        range(2000, 3000), points[0].tolist()
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 37 = 0")
    searches = [
        CurveSearch(10, curves=8, sample_queries=30, range_rows=n) for n in (150, 9_999)
    ]
    with caplog.at_level("INFO", "sessionflow"):
        results = [
            sorted(collect_rows(search.nearest(queries_df, vectors_df)))
            for search in searches
        ]
    assert results[0] == results[1]
    assert recall(results[0], brute_force_top_k(vectors, range(0, 3000, 37), 10)) >= 0.9
    assert all(record.args[0] < 40 for record in caplog.records)


@given(st.sets(KEYS, min_size=1), st.lists(KEYS), st.sampled_from([1, 7, 10**6]))
@settings(deadline=None, database=None)
def test_positions_preserve_key_order(boundaries, other_keys, stride):
    boundaries, keys = np.uint64(sorted(boundaries)), np.uint64(
        sorted([0, *boundaries, *other_keys, 2**64 - 1])
    )
    positions = keys_to_positions(boundaries, keys, stride)
    assert (np.diff(positions, prepend=0) >= 0).all() and positions[-1] < (
        len(boundaries) + 1
    ) * stride
    assert (
        np.diff(keys_to_positions(boundaries, boundaries, stride), prepend=-1) == stride
    ).all()


def test_windows_stay_narrow_when_table_is_much_larger_than_sample(spark, caplog):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 48)).repeat(10, axis=0) + rng.normal(
        0, 0.05, (3000, 48)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    with caplog.at_level("INFO", "sessionflow"):
        search = CurveSearch(
            5, curves=8, sample_items=30, sample_queries=20, range_rows=500
        )
        actual = collect_rows(
            search.nearest(vectors_df.filter("vec_id % 61 = 0"), vectors_df)
        )
    assert recall(actual, brute_force_top_k(vectors, range(0, 3000, 61), 5)) >= 0.9
    ((window_radius, num_positions),) = (record.args for record in caplog.records)
    assert window_radius / num_positions < 0.01


def test_queries_with_too_few_candidates_get_wider_windows(spark, monkeypatch):
    monkeypatch.setattr(CurveSearch, "_measured_reach", lambda *args: 2)
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(5).normal(size=(200, 16)).tolist())
    )
    result_df = CurveSearch(5, curves=1, sample_items=20).nearest(
        vectors_df, vectors_df
    )
    assert_same_rows(
        result_df.select("query_id", "rank"), product(range(200), range(1, 6))
    )


def test_skewed_duplicate_queries_are_batched(spark, monkeypatch):
    points = np.random.default_rng(6).normal(size=(200, 16)).tolist()
    vectors_df = make_vectors_df(spark, enumerate(points + points[:1] * 400))
    expected = collect_rows(
        CurveSearch(5, curves=2, range_rows=50).nearest(vectors_df, vectors_df)
    )

    captured_tiles = []
    original_tiles = CurveSearch._tiles

    def tiles_spy(*args):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(CurveSearch, "_tiles", tiles_spy)
    search = CurveSearch(5, curves=2, range_rows=50, batch_queries=60)
    assert_same_rows(search.nearest(vectors_df, vectors_df), expected)
    batch_sizes_df = captured_tiles[0].applyInArrow(
        lambda query_batch, _: pa.table({"n": [query_batch.num_rows]}), "n long"
    )
    assert max(collect_rows(batch_sizes_df)) < (120,)


def test_approximate_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {1: [1.0, 2.0], 2: [-3.0], 3: [1.0, 2.0], 4: [1e30, -1e-30, 5.0]}
    vectors_df = make_vectors_df(
        spark,
        [
            *vectors.items(),
            *vectors.items(),
            *INVALID_VECTOR_ROWS,
            (5, [0.0, -0.0]),
            (6, []),
        ],
    )
    assert_same_rows(
        CurveSearch().nearest(vectors_df, vectors_df),
        brute_force_top_k(vectors, vectors, 20),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_approximate_search_without_candidates(spark, rows):
    assert (
        CurveSearch()
        .nearest(make_vectors_df(spark, rows), make_vectors_df(spark, rows))
        .collect()
        == []
    )


def test_nearest_neighbours_query_meets_recall_target(spark, data):
    vectors = dict(stored(data["large"], "embeddings", "vec_id", "embedding"))
    expected = brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert (
        recall(collect_rows(queries.nearest_neighbours(spark, data["large"])), expected)
        >= 0.9
    )
