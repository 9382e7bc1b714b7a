"""SimHash clusters match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sessionflow.llm import queries
from sessionflow.llm.simhash import (
    find_pairs_within_radius,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows, collect_rows
from tests.frames import setting
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    with_clashing_columns,
)


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, unsigned fingerprint and the smallest id in its cluster."""
    fingerprints = [simhash(text) for _, text in rows]
    clusters = {value: {value} for value in fingerprints}
    for left, right in combinations(clusters, 2):
        if (left ^ right).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in rows_with_id
                    if value in clusters[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def make_near_duplicate_chains() -> list[tuple]:
    """Build texts by sliding a window one word at a time, so near-duplicates form transitive chains."""
    words = generate_text(11, 400).split()
    return [(200 - n, " ".join(words[n : n + 330])) for n in range(70)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("free", [-1, 0x0F0F_00FF_1234])
def test_masks_cover_every_bit_difference_within_radius(radius, free):
    masks = [int(mask) for mask in covering_masks(np.array([free]), radius)[0]]
    assert all(mask & free == mask != free for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if free >> bit & 1], radius
    ):
        assert any(mask & sum(bits) == sum(bits) for mask in masks)


@pytest.mark.parametrize("bucket_size", [1, 64])
def test_finds_all_pairs_in_dense_cluster(spark, bucket_size):
    rng = random.Random(3)
    bits = [1 << bit for bit in range(0, 63, 3)]
    fingerprints = {
        -77 ^ sum(rng.sample(bits, rng.randint(0, 5))) for _ in range(1_200)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = {
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= 2
    }
    assert (
        set(collect_rows(find_pairs_within_radius(fingerprints_df, 2, bucket_size)))
        == expected
    )


def test_clusters_match_brute_force_on_edge_cases_and_chains(spark):
    rows = (
        make_edge_case_rows()
        + make_near_duplicate_chains()
        + [(None, generate_text(77, 30))]
    )
    actual = collect_rows(
        near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    )
    unsigned = [
        (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in actual
    ]
    assert sorted(unsigned, key=repr) == sorted(brute_force_clusters(rows), key=repr)


def test_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (9, text_a.replace("k", "K")),
        (None, text_a),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (8, "")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    expected = [(5, text_a), (5, text_b), (None, text_c), (7, None)]
    assert_same_rows(deduplicated_df, [(*row, *CLASHING_COLUMNS) for row in expected])


def test_text_is_shuffled_once(spark, data):
    docs = queries.read_table(spark, data["small"], "documents")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = (
            drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
        )
    assert plan.split("FileScan")[0].count("Exchange") == 1


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, data):
    expected = brute_force_clusters(
        stored(data["small"], "documents", "doc_id", "text")
    )
    result_df = queries.simhash_groups(spark, data["small"])
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{value:016x}", cluster_id)
            for doc_id, value, cluster_id in expected
        ],
    )
