"""Suffix sorting and passage deduplication match brute-force reference implementations."""

import hashlib
import operator
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm import queries, repeats
from sessionflow.llm.arrays import flat
from sessionflow.llm.repeats import remove_duplicate_spans, deduplicate_passages
from sessionflow.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    with_clashing_columns,
)

UNITS = st.sampled_from([b"a", b"ab", b"\0", b"abc", b"\xff"])
REPETITIVE_BYTES = st.lists(
    st.builds(operator.mul, UNITS, st.integers(1, 90)), max_size=8
).map(b"".join)


def brute_force_remove_repeats(rows: list[tuple], min_bytes: int = 50) -> list[tuple]:
    """Remove windows seen in earlier documents; return each row's id, kept bytes and removed spans."""
    seen, result = set(), []
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    for doc_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        doc_windows = set()
        for _, text in group:
            data, spans = (text or "").encode(), []
            for start in range(len(data) - min_bytes + 1):
                doc_windows.add(window := data[start : start + min_bytes])
                if window in seen and spans and spans[-1]["end"] >= start:
                    spans[-1]["end"] = start + min_bytes
                elif window in seen:
                    spans.append({"start": start, "end": start + min_bytes})
            boundaries = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(data),
            ]
            kept_bytes = b"".join(
                data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
            )
            result.append((doc_id, kept_bytes, spans))
        seen |= doc_windows
    return result


def make_overlapping_rows() -> list[tuple]:
    """Build documents with a shared line and excerpts of one source, sized around the threshold."""
    rng = random.Random(7)
    source = generate_text(0, 300)
    line = generate_text(99, 12)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 41, 43, 45, 50, 200])]

    return [
        (
            rng.randrange(90),
            f"{sample_excerpt()}{generate_text(n, 3)}{line}{n}{sample_excerpt()}",
        )
        for n in range(150)
    ]


def make_self_repeating_rows() -> list[tuple]:
    """Build documents that each repeat a line many times, with part of it in an earlier document."""
    rows = []
    for n in range(8):
        line = generate_text(200 + n, 30)
        prefixes = "".join(f"{line[:-trim]}|" for trim in range(1, 60))
        rows += [
            (100 + n, line[20 : 70 + 9 * n]),
            *[(200 + n, f"{line}\n{prefixes}" * 3)] * 2,
        ]
    return rows


def test_difference_cover_generates_every_residue():
    assert set(np.subtract.outer(COVER, COVER).ravel() % PERIOD) == set(range(PERIOD))


@given(
    REPETITIVE_BYTES | st.binary(max_size=200),
    st.integers(1, 3),
    st.sampled_from([16, 100, 10_000]),
)
@settings(deadline=None, max_examples=100, database=None)
def test_buckets_partition_suffix_array_within_size_limit(text, step, max_size):
    positions = np.arange(0, len(text), step)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(positions, max_size)
    )
    assert max(map(len, buckets)) <= max_size
    assert np.concatenate(buckets).tolist() == sorted(
        positions, key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    "tuning",
    [{}, {"block_bytes": 20_000}, {"block_bytes": 20_000, "crowded_anchor": 3}],
)
def test_matches_brute_force_regardless_of_tuning(spark, tuning):
    rows = make_edge_case_rows() + make_overlapping_rows() + make_self_repeating_rows()
    assert_same_rows(
        remove_duplicate_spans(documents(spark, rows), **tuning),
        brute_force_remove_repeats(rows),
    )


@pytest.mark.parametrize("length", [8, 21, 100])
def test_matches_brute_force_with_custom_min_bytes(spark, length):
    rows = make_overlapping_rows()
    result_df = remove_duplicate_spans(
        documents(spark, rows), min_bytes=length, block_bytes=9_000
    )
    assert_same_rows(result_df, brute_force_remove_repeats(rows, length))


def test_skewed_duplicate_rows_are_distributed_across_all_blocks(spark):
    text = generate_text(5, 60)
    rows = [(1, text[100:200]), *[(2, text)] * 300, (3, text), (None, None)]
    docs = with_clashing_columns(documents(spark, rows))
    assigned_df, num_blocks = repeats._assign_blocks(docs, 20_000)
    block_sizes = [
        row["count"] for row in assigned_df.groupBy("block").count().collect()
    ]
    assert len(block_sizes) == num_blocks and max(block_sizes) < len(rows) / 3
    result_df = remove_duplicate_spans(docs, block_bytes=20_000, crowded_anchor=100)
    assert_same_rows(
        result_df.select("doc_id", "kept", "removed"), brute_force_remove_repeats(rows)
    )


def test_line_repeated_within_document_is_searched_once():
    line = generate_text(5, 15).encode()
    search = repeats._DuplicateSpanSearch(50, 1, 4, 100, False)
    block_table = pa.table({"block": [0], "id": [1], "text": [line * 20_000]})
    passages = search.send_passages(
        block_table, search.count_anchors(search.list_anchors(block_table))
    )
    assert len(flat(passages["ids"])) <= len(line)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(5, 30, "ka lo mi nu pe")[:80]
    rows = [(1, text[:40]), (2, text[40:]), (3, text), (4, text[:49]), (5, text[:50])]
    actual = remove_duplicate_spans(documents(spark, rows)).collect()
    removed_counts = {row.doc_id: len(row.removed) for row in actual}
    assert removed_counts == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1}


def test_deduplicate_passages_preserves_multibyte_characters(spark):
    shared_text = generate_text(5, 30)
    docs = documents(spark, [(1, f"©{shared_text}é"), (2, f"é{shared_text}è")])
    assert remove_duplicate_spans(docs).filter("doc_id = 2").first().kept == b"\xc3\xa8"
    assert deduplicate_passages(docs).filter("doc_id = 2").first().text == "éè"


def test_drops_only_documents_emptied_by_deduplication(spark):
    text = generate_text(5, 30)
    rows = [(1, text), (2, f"{text}\n"), (3, f"New. {text}"), (4, None), (5, "")]
    deduplicated_df = deduplicate_passages(
        with_clashing_columns(documents(spark, rows))
    )
    expected = [(1, text), (3, "New. "), (4, None), (5, "")]
    assert_same_rows(deduplicated_df, [(*row, *CLASHING_COLUMNS) for row in expected])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_input_below_min_bytes_preserves_rows_and_columns(spark, rows):
    result_df = remove_duplicate_spans(with_clashing_columns(documents(spark, rows)))
    assert set(result_df.columns) == {"doc_id", "removed", *CLASHING_COLUMNS}
    assert [(row["a.b"], row["removed"]) for row in collect_records(result_df)] == [
        ("a.b", [])
    ] * len(rows)


def test_text_is_shuffled_once(spark, data):
    result_df = queries.repeated_passages(spark, data["small"])
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_repeated_passages_query_matches_brute_force(spark, data):
    expected = []
    for doc_id, kept_bytes, spans in brute_force_remove_repeats(
        stored(data["medium"], "documents", "doc_id", "text")
    ):
        removed_length = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(kept_bytes) + removed_length,
                removed_length,
                len(spans),
                digest,
            )
        )
    assert_same_rows(queries.repeated_passages(spark, data["medium"]), expected)
