"""Sequence packing preserves all tokens, limits padding and follows the sum-of-squares heuristic."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm import queries
from sessionflow.llm.packing import SumOfSquares, assemble_sequences, pack
from tests.compare import collect_records
from tests.llm.corpus import stored

SCHEMA = "doc_id long, ids array<int>, offset string"


def check_contiguous_and_count_tokens(
    chunks: list[dict], group_col: str, position_col: str
) -> Counter:
    """Assert that each group's chunks are contiguous from 0 and return its token count."""
    totals = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk[position_col]):
        assert chunk[position_col] == totals[chunk[group_col]] and chunk["length"] > 0
        totals[chunk[group_col]] += chunk["length"]
    return totals


@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
@settings(deadline=None, database=None)
def test_best_level_minimizes_sum_of_squares(open_bin_counts, size):
    packer = SumOfSquares(10, 100, 0)
    packer.counts[1:10] = open_bin_counts

    def sum_of_squares_after(level: int) -> int:
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:10] ** 2).sum()

    levels = [level for level in range(11 - size) if level == 0 or packer.counts[level]]
    assert packer.best_level(size) == min(reversed(levels), key=sum_of_squares_after)


@pytest.mark.parametrize("open_windows", [2, 1024])
def test_every_token_is_packed_exactly_once(spark, open_windows):
    rng = random.Random(2)
    sizes = [0, 63, 64, 127, 5_000, *(rng.randrange(90) for _ in range(400))]
    tokens_by_doc = {
        n: [rng.randrange(3, 999) for _ in range(size)] for n, size in enumerate(sizes)
    }
    docs = spark.createDataFrame(
        [(*row, "x") for row in tokens_by_doc.items()], SCHEMA
    ).coalesce(2)
    packed_df = pack(
        docs, window=64, end_id=2, open_windows=open_windows, tolerated_gap=0
    )
    chunks = [
        chunk | {"length": len(chunk["ids"])} for chunk in collect_records(packed_df)
    ]

    for chunk in chunks:
        tokens = [*tokens_by_doc[chunk["doc_id"]], 2]
        assert chunk["ids"] == tokens[chunk["start"] :][: chunk["length"]]
        assert chunk["doc_tokens"] == len(tokens)
    assert check_contiguous_and_count_tokens(chunks, "doc_id", "start") == {
        n: s + 1 for n, s in enumerate(sizes)
    }
    sequence_lengths = check_contiguous_and_count_tokens(
        chunks, "sequence_id", "offset"
    ).values()
    assert (
        max(sequence_lengths) == 64
        and sum(length < 64 for length in sequence_lengths) <= 2
    )


def test_documents_that_fit_together_are_not_split(spark):
    rows = [(n, [n] * size, None) for n, size in enumerate([7, 6, 3, 4] * 20)]
    chunks = collect_records(
        pack(spark.createDataFrame(rows, SCHEMA).coalesce(1), window=10)
    )
    assert len(chunks) == 80 and len({chunk["sequence_id"] for chunk in chunks}) == 40


def test_null_and_duplicate_rows_are_packed_and_assembled(spark):
    rows = [(None, [5, None, 6], None), (1, [7], None), (1, [7], None), (2, None, None)]
    packed_df = pack(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), window=10, end_id=2
    )
    [sequence] = assemble_sequences(packed_df, window=10).collect()
    assert (sequence.ids, sequence.offsets) == (
        [5, 6, 2, 7, 2, 7, 2, 2, 0, 0],
        [0, 3, 5, 7],
    )


@pytest.mark.parametrize("rows", [[], [(1, [], None), (2, None, None)]])
def test_input_without_tokens_produces_no_chunks(spark, rows):
    assert pack(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_packed_sequences_query_preserves_tokens_with_little_padding(
    spark, data, tokenizer
):
    tokens_by_doc = {}
    for doc_id, text in stored(data["medium"], "documents", "doc_id", "text"):
        tokens_by_doc[doc_id] = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
    chunks = collect_records(queries.packed_sequences(spark, data["medium"]))

    for chunk in chunks:
        tokens = tokens_by_doc[chunk["doc_id"]]
        assert chunk["ids_crc32"] == zlib.crc32(
            tokens[chunk["start"] :][: chunk["length"]]
        )
        assert chunk["doc_tokens"] == len(tokens)
    assert check_contiguous_and_count_tokens(chunks, "doc_id", "start") == {
        n: len(tokens) for n, tokens in tokens_by_doc.items()
    }
    sequence_lengths = check_contiguous_and_count_tokens(
        chunks, "sequence_id", "offset"
    )
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)
