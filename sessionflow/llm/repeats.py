"""Exact substring deduplication across documents, using partitioned suffix arrays.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its
minimizer, the lowest hash of its byte n-grams, so equal windows have equal anchors and adjacent
windows usually do. A *passage* is the text of consecutive windows that share an anchor. Documents
are partitioned into blocks and anchors into shards, with one row shuffled per block and shard:

1. Shards count anchors across all blocks. A window whose anchor occurs once cannot be a duplicate.
2. Blocks send each remaining passage to its anchor's shard, which co-locates all copies of a
   window. Passages are deduplicated within the block first.
3. Each shard builds a suffix array of its windows, in which equal windows are adjacent. All
   occurrences outside the earliest document are reported to their blocks, which remove them.

Hashes only decide where bytes are compared, so a collision costs time but never changes the result.
"""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sessionflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    flat,
    list_lengths,
    to_list_array,
    concat_ranges,
    run_starts,
    splitmix64,
    sliding_uint64_view,
)
from sessionflow.llm.columns import text_or_empty
from sessionflow.llm.memory import releasing_memory
from sessionflow.llm.suffix_sort import SuffixSorter
from sessionflow.sources.storage import materialize

DEFAULT_BLOCK_BYTES = 8 << 20
HOT_ANCHOR_THRESHOLD = 20_000

_MAX_ID = np.iinfo(np.int64).max
_WINDOWS_IN_CACHE = 1 << 15
_UNIQUE, _SHARED, _CROWDED = range(3)

_ANCHORS_SCHEMA = "shard long, block long, tags array<int>, counts array<int>"
_ANCHOR_KINDS_SCHEMA = "shard long, block long, kinds array<tinyint>"

# A span with a shift of 0 is a duplicate. Any other span is a *back-reference*: it equals the span
# `shift` bytes earlier, under the same id, and inherits that span's duplicate ranges.
_SPANS_SCHEMA = "block long, starts array<int>, ends array<int>, shifts array<int>"
_PASSAGES_SCHEMA = f"shard long, {_SPANS_SCHEMA}, ids array<long>, texts binary"


def remove_duplicate_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    ``text`` is replaced by ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal
    removed spans as ``start`` and ``end`` byte offsets. Matches are computed on the original input
    and never cross document boundaries.

    Returns one row per input row. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Each task holds about ``block_bytes``
    of text, or a single longer document. To limit skew, the windows of an anchor that occurs more
    than ``crowded_anchor`` times are partitioned individually. Neither setting affects the result.
    """
    deduped_df = _cut(
        docs, min_bytes, block_bytes, crowded_anchor, whole_characters=False
    )
    other_cols = docs.drop("text", "kept", "removed").columns
    return deduped_df.select(
        *(col("carried")[name].alias(name) for name in other_cols), "kept", "removed"
    )


def deduplicate_passages(docs: DataFrame, *, min_bytes: int = 50) -> DataFrame:
    """Strip the spans found by :func:`remove_duplicate_spans` from ``text``, in whole characters.

    Documents reduced to whitespace are dropped. Documents without duplicates are left unchanged.
    """
    deduped_df = _cut(
        docs,
        min_bytes,
        DEFAULT_BLOCK_BYTES,
        HOT_ANCHOR_THRESHOLD,
        whole_characters=True,
    )
    kept_text = col("kept").cast("string")
    text = when(col("carried.text"), kept_text)
    filtered_df = deduped_df.filter((F.size("removed") == 0) | kept_text.rlike(r"\S"))
    return filtered_df.select(
        col("carried").withField("text", text).alias("row")
    ).select("row.*")


def _cut(
    docs: DataFrame,
    min_bytes: int,
    block_bytes: int,
    crowded_anchor: int,
    whole_characters: bool,
) -> DataFrame:
    """Remove duplicate spans and return the ``carried``, ``kept`` and ``removed`` columns.

    ``carried`` is the input row as a struct, with ``text`` replaced by a not-null flag.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    blocks_df, num_blocks = _assign_blocks(docs, block_bytes)
    # Anchors are much smaller than the text they cover, while passages are several times larger.
    search = _DuplicateSpanSearch(
        min_bytes,
        math.ceil(num_blocks / 3),
        3 * num_blocks,
        crowded_anchor,
        whole_characters,
    )
    output_schema = blocks_df.select(
        "carried",
        lit(None).cast("binary").alias("kept"),
        lit(None).cast("array<struct<start: long, end: long>>").alias("removed"),
    ).schema

    def apply_per_shard(
        messages_df: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        return messages_df.groupBy("shard").applyInArrow(
            lambda rows: _run(step, rows), schema
        )

    def apply_per_block(
        responses_df: DataFrame, step: Callable, schema: str | StructType
    ) -> DataFrame:
        # The responses derive from the blocks, so fresh attribute ids are needed to avoid
        # ambiguous columns. All uses of the blocks still reuse a single shuffle.
        cogrouped = (
            blocks_df.toDF(*blocks_df.columns)
            .groupBy("block")
            .cogroup(responses_df.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda rows, messages: _run(step, rows, messages), schema
        )

    anchors_df = blocks_df.groupBy("block").applyInArrow(
        lambda rows: search.list_anchors(rows), _ANCHORS_SCHEMA
    )
    anchor_kinds_df = apply_per_shard(
        anchors_df, search.count_anchors, _ANCHOR_KINDS_SCHEMA
    )
    passages_df = apply_per_block(
        anchor_kinds_df, search.send_passages, _PASSAGES_SCHEMA
    )
    spans_df = apply_per_shard(passages_df, search.find_repeats, _SPANS_SCHEMA)
    return apply_per_block(spans_df, search.cut, output_schema)


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return each row's ``block``, ``id``, ``text`` and ``carried`` struct, and the block count."""
    size, count = col("size"), col("count")
    size_counts_df = docs.groupBy("doc_id", octet_length("text").alias("size")).count()
    total_bytes, max_duplicate_bytes = size_counts_df.agg(
        F.sum(size * count), F.max(size * (count - 1))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    rows = docs.select(
        xxhash64("doc_id", "text").alias("block"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        text_or_empty().cast("binary").alias("text"),
        struct("*").withField("text", col("text").isNotNull()).alias("carried"),
    )
    if (max_duplicate_bytes or 0) > block_bytes:
        # Spreading identical rows needs unique ids. Materialize them to be stable across retries.
        rows = materialize(
            rows.withColumn("block", xxhash64(monotonically_increasing_id()))
        )
    return rows.withColumn("block", pmod("block", lit(num_blocks))), num_blocks


def _run(step: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    with releasing_memory():
        return step(*tables)


class _Block:
    """A block's texts, concatenated in a deterministic order regardless of input order."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = self.rows["id"].to_numpy()
        self.bounds, self.data = byte_view(self.rows["text"].combine_chunks())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def passages(self, window_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and anchor of each passage."""
        anchor_starts, anchors = _anchor_runs(self.data, window_size)
        start_limits = np.maximum(self.bounds[1:] - window_size + 1, self.bounds[:-1])
        splits = np.sort(
            np.concatenate([anchor_starts, self.bounds[:-1], start_limits])
        )
        splits = splits[run_starts(splits)]
        in_bounds = splits[:-1] < start_limits[self.row_at(splits[:-1])]
        starts = splits[:-1][in_bounds]
        ends = splits[1:][in_bounds] + window_size - 1
        return (
            starts,
            ends,
            splitmix64(
                anchors[np.searchsorted(anchor_starts, starts, side="right") - 1]
            ),
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        data = self.data.tobytes()
        substrings = (
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return pa.array(substrings, pa.binary(), size=len(starts))

    def split_off_copies(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's first occurrence, and the start, end and shift of its duplicates.

        The first two rows of ``passages`` must be the start offsets, ascending, and end offsets.
        """
        starts, ends = passages[:2]
        codes = self.slices(starts, ends).dictionary_encode().indices.to_numpy()
        first_idx = run_starts(np.maximum.accumulate(codes))[codes]
        ids = self.ids[self.row_at(starts)]
        distances = starts - starts[first_idx]
        duplicates = np.stack([starts, ends, distances * (ids == ids[first_idx])])
        return passages[:, distances == 0], duplicates[:, distances > 0]


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Executor-side steps of the search. Each processes the rows of one block or one shard."""

    window: int
    anchor_shards: int
    passage_shards: int
    crowded_anchor: int
    whole_characters: bool

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit the block's anchor counts per shard, identifying anchors by their low bits."""
        block = _Block(rows)
        anchors, counts = np.unique(block.passages(self.window)[2], return_counts=True)
        shards = _hash_to_shard(anchors, self.anchor_shards)
        columns = _parcels(shards, anchors.astype(np.int32), counts.astype(np.int32))
        columns.insert(1, np.full(len(columns[0]), block.number))
        return pa.table(columns, names=["shard", "block", "tags", "counts"])

    def count_anchors(self, messages: pa.Table) -> pa.Table:
        """Classify each block's anchors as unique, shared or hot by their global counts."""
        _, anchor_idx = np.unique(flat(messages["tags"]), return_inverse=True)
        totals = np.bincount(anchor_idx, flat(messages["counts"]))
        kinds = np.select(
            [totals == 1, totals > self.crowded_anchor], [_UNIQUE, _CROWDED], _SHARED
        )
        block_kinds = to_list_array(
            lengths_to_offsets(list_lengths(messages["tags"])),
            kinds.astype(np.int8)[anchor_idx],
        )
        return messages.select(["shard", "block"]).append_column("kinds", block_kinds)

    def send_passages(self, rows: pa.Table, anchor_kinds: pa.Table) -> pa.Table:
        """Route the block's candidate passages to their shards.

        A later copy of a passage in the same block needs no search: it is either a duplicate or a
        back-reference. It is sent without its text, so a heavily duplicated passage reaches a shard
        only once per block.
        """
        block = _Block(rows)
        starts, ends, anchors = block.passages(self.window)
        kinds = flat(anchor_kinds.sort_by("shard")["kinds"])[
            np.unique(anchors, return_inverse=True)[1]
        ]
        passages = np.stack(
            [starts, ends, _hash_to_shard(anchors, self.passage_shards), kinds]
        )
        distinct_passages, duplicate_passages = block.split_off_copies(
            passages[:, kinds != _UNIQUE]
        )
        is_hot = distinct_passages[3] == _CROWDED
        windows = self._single_windows(block, *distinct_passages[:2, is_hot])
        distinct_windows, duplicate_windows = block.split_off_copies(windows)
        messages = [
            _passage_rows(
                block, *np.hstack([distinct_passages[:3, ~is_hot], distinct_windows])
            ),
            _duplicate_rows(block, np.hstack([duplicate_passages, duplicate_windows])),
        ]
        return pa.concat_tables(messages, promote_options="default")

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Return, per block, the submitted spans that also occur in an earlier document."""
        counts = list_lengths(messages["starts"])
        blocks = np.repeat(messages["block"].to_numpy(), counts)
        spans = np.stack([blocks, flat(messages["starts"]), flat(messages["ends"])])
        has_text = np.repeat(messages["texts"].is_valid().to_numpy(), counts)
        blocks, starts, ends = spans[:, has_text]
        data = b"".join(
            map(zstandard.decompress, messages["texts"].drop_null().to_pylist())
        )

        passages = to_binary_array(lengths_to_offsets(ends - starts), data)
        passage_idx, rel_starts, rel_ends = _repeated_runs(
            passages, flat(messages["ids"]), self.window
        )
        duplicates = np.stack(
            [
                blocks[passage_idx],
                starts[passage_idx] + rel_starts,
                starts[passage_idx] + rel_ends,
            ]
        )
        blocks, *span_bounds = np.hstack([duplicates, spans[:, ~has_text]])
        shifts = np.pad(flat(messages["shifts"]), (len(passage_idx), 0))
        messages = _parcels(
            blocks, *(column.astype(np.int32) for column in (*span_bounds, shifts))
        )
        return pa.table(messages, names=["block", "starts", "ends", "shifts"])

    def cut(self, rows: pa.Table, spans: pa.Table) -> pa.Table:
        """Merge overlapping or adjacent spans within each document and remove them."""
        block = _Block(rows)
        starts, ends = np.sort(self._follow_echoes(spans))
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            np.diff(block.row_at(starts)) > 0
        )
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        if self.whole_characters:
            is_continuation = np.append(block.data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation[starts]
                ends = ends - is_continuation[ends]

        splits = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(block.data)]]
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(splits) - 1) % 2 == 0, np.diff(splits))
        ]
        span_offsets = np.searchsorted(starts, block.bounds)
        doc_starts = block.bounds[block.row_at(starts)]
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "carried": block.rows["carried"],
                "kept": to_binary_array(
                    block.bounds - lengths_to_offsets(ends - starts)[span_offsets],
                    kept_bytes,
                ),
                "removed": to_list_array(span_offsets, removed_spans),
            }
        )

    def _follow_echoes(self, spans: pa.Table) -> np.ndarray:
        """Resolve back-references and return the start and end offsets of all duplicate spans."""
        starts, ends, shifts = (
            flat(spans[name]) for name in ("starts", "ends", "shifts")
        )
        resolved = direct_spans = np.stack([starts, ends])[:, shifts == 0]
        starts, ends, shifts = np.stack([starts, ends, shifts])[:, shifts > 0]
        # Two passes, because the windows of a referenced passage can be back-references themselves.
        for _ in range(2):
            resolved = resolved[:, np.argsort(resolved[0], kind="stable")]
            first_idx = np.searchsorted(resolved[0], starts - shifts)
            counts = (
                np.searchsorted(resolved[0], ends - shifts - self.window, side="right")
                - first_idx
            )
            resolved = np.hstack(
                [
                    direct_spans,
                    resolved[:, concat_ranges(first_idx, counts)]
                    + np.repeat(shifts, counts),
                ]
            )
        return resolved

    def _single_windows(
        self, block: _Block, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each window's start, end and shard, partitioning by a hash of the full window."""
        starts = concat_ranges(starts, ends - starts - self.window + 1)
        data = memoryview(block.data)
        hashes = (
            zlib.crc32(data[start : start + self.window]) for start in starts.tolist()
        )
        shards = _hash_to_shard(
            splitmix64(np.fromiter(hashes, np.uint64)), self.passage_shards
        )
        return np.stack([starts, starts + self.window, shards])


def _anchor_runs(data: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor."""
    words = sliding_uint64_view(data)
    ngram_size = max(8, window_size * 3 // 5)
    word_offsets = [*range(0, ngram_size - 8, 8), ngram_size - 8]
    ngrams_per_window = window_size - ngram_size + 1
    factors = splitmix64(np.arange(1, len(word_offsets) + 1)) | 1
    anchor_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_IN_CACHE):
        chunk = words[
            chunk_start : chunk_start + _WINDOWS_IN_CACHE + window_size - 8
        ].copy()
        count = len(chunk) - word_offsets[-1]
        min_hashes = sum(
            chunk[offset : offset + count] * factor
            for offset, factor in zip(word_offsets, factors)
        )
        width = 1
        while step := min(width, ngrams_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        starts = run_starts(min_hashes)
        anchor_starts.append(chunk_start + starts)
        anchors.append(min_hashes[starts])
    return np.concatenate(anchor_starts), np.concatenate(anchors)


def _repeated_runs(
    passages: pa.BinaryArray, ids: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows that also occur under a smaller id.

    Returns each run's passage index and its start and end byte offsets within that passage.
    """
    encoded = passages.dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds, text = byte_view(encoded.dictionary)
    window_counts = np.diff(bounds) - window_size + 1
    id_ranks = np.unique(ids, return_inverse=True)[1].astype(np.int32)
    passage_min_ranks = np.full(len(window_counts), len(id_ranks), np.int32)
    np.minimum.at(passage_min_ranks, codes, id_ranks)

    sorter = SuffixSorter(text)
    suffixes = np.concatenate(
        list(sorter.buckets(concat_ranges(bounds[:-1], window_counts)))
    )
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[1:] = ~sorter.agree(suffixes[:-1], suffixes[1:], window_size)
    min_ranks = np.repeat(passage_min_ranks, np.diff(bounds))
    group_min_ranks = np.minimum.reduceat(
        min_ranks[suffixes], np.flatnonzero(is_group_start)
    )
    min_ranks[suffixes] = group_min_ranks[np.cumsum(is_group_start) - 1]

    # A False sentinel after each passage's last window stops runs from crossing passages.
    offsets = lengths_to_offsets(window_counts[codes] + 1)
    is_duplicate = min_ranks[
        concat_ranges(bounds[codes], np.diff(offsets))
    ] < np.repeat(id_ranks, np.diff(offsets))
    is_duplicate[offsets[1:] - 1] = False
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    passage_idx = np.searchsorted(offsets, starts, side="right") - 1
    return (
        passage_idx,
        starts - offsets[passage_idx],
        ends - offsets[passage_idx] + window_size - 1,
    )


def _hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes by their high bits, so shard order matches hash order."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.int64)


def _parcels(keys: np.ndarray, *columns: np.ndarray) -> list:
    """Group ``columns`` by ``keys``, returning the distinct keys and one list array per column."""
    order = np.argsort(keys, kind="stable")
    group_starts = run_starts(keys[order])
    bounds = np.append(group_starts, len(order))
    return [
        keys[order[group_starts]],
        *(to_list_array(bounds, column[order]) for column in columns),
    ]


def _passage_rows(
    block: _Block, starts: np.ndarray, ends: np.ndarray, shards: np.ndarray
) -> pa.Table:
    columns = (
        starts.astype(np.int32),
        ends.astype(np.int32),
        block.ids[block.row_at(starts)],
    )
    shards, starts, ends, ids = _parcels(shards, *columns)
    bounds, data = byte_view(block.slices(flat(starts), flat(ends)))
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = [
        compress(data[start:end])
        for start, end in pairwise(bounds[starts.offsets.to_numpy()])
    ]
    blocks = np.full(len(shards), block.number)
    return pa.table(
        [shards, blocks, starts, ends, ids, pa.array(compressed, pa.binary())],
        names=["shard", "block", "starts", "ends", "ids", "texts"],
    )


def _duplicate_rows(block: _Block, duplicates: np.ndarray) -> pa.Table:
    """Shard in-block duplicates by block number, since they only need to return to their block."""
    shards, *columns = _parcels(
        np.full(duplicates.shape[1], block.number), *duplicates.astype(np.int32)
    )
    names = ["shard", "block", "starts", "ends", "shifts"]
    return pa.table([shards, shards, *columns], names=names)
