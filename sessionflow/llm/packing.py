"""Sequence packing into training windows using sum-of-squares bin packing.

See Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006). The algorithm is
online, so each task packs its documents in input order and no tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
)

from sessionflow.llm.arrays import lengths_to_offsets, list_lengths, to_list_array
from sessionflow.llm.memory import releasing_memory

PIECES_SCHEMA = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids array<int>"
_WINDOWS_PER_BATCH = 128


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack(
    docs: DataFrame,
    *,
    window: int = 4096,
    end_id: int | None = None,
    open_windows: int = 1024,
    tolerated_gap: int = 8,
) -> DataFrame:
    """Pack each document's token ``ids``, followed by ``end_id`` if given, into sequences.

    Returns one row per piece (see ``PIECES_SCHEMA``). A sequence's pieces are contiguous from
    offset 0 and total at most ``window`` tokens. A document fills whole windows first, and its
    remainder is placed as one piece. When a task reaches ``open_windows`` partially filled windows
    or the end of its input, it splits the emptiest windows to fill any gaps larger than
    ``tolerated_gap`` in the others.

    Rows with a null or duplicate ``doc_id`` are packed too. Null arrays are treated as empty, null
    tokens are skipped, and documents with no tokens produce no pieces. Sequence IDs are unique but
    not consecutive.

    Packing depends on row order, which can change after a shuffle when a task is retried. Unless
    ``docs`` is read directly from files, write the pieces out before grouping them.
    """
    if window < 1:
        raise ValueError("window must be positive")
    end_ids = np.array([] if end_id is None else [end_id], np.int32)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquares(window, open_windows, tolerated_gap)
        sequences = packer.pack(_iter_documents(batches, end_ids))
        indexed_sequences = enumerate(sequences, TaskContext.get().partitionId() << 32)
        with releasing_memory():
            yield from map(
                _pieces_to_record_batch, batched(indexed_sequences, _WINDOWS_PER_BATCH)
            )

    tokens_df = docs.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return tokens_df.mapInArrow(pack_partition, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``window``, and piece ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = flatten("parts.ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concat(ids, array_repeat(lit(pad_id), window - F.size(ids))).alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class SumOfSquares:
    """Online bin packer that tracks partially filled windows and their counts by fill level."""

    def __init__(self, window: int, open_windows: int, tolerated_gap: int) -> None:
        self._window = window
        self._open_windows = open_windows
        self._tolerated_gap = tolerated_gap
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)
        self.counts = np.zeros(window + 1, np.int32)

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack ``documents``, yielding each sequence as soon as it is complete."""
        for remainder in documents:
            while len(remainder.ids):
                piece, remainder = remainder.cut(self._window)
                yield from self._place(piece)
            if self.counts.sum() >= self._open_windows:
                yield from self._top_up()
        yield from self._top_up()
        yield from self._take_all()

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squared counts.

        Level 0 opens a new window. Empty and full windows are not counted. Ties go to the fullest.
        """
        max_level = self._window - size
        src_counts = self.counts[: max_level + 1]
        dst_counts = self.counts[size:]
        delta = np.where(
            src_counts > 0, 2 * (dst_counts - src_counts) + 2, np.iinfo(np.int32).max
        )
        delta[0] = 2 * dst_counts[0] + 1
        delta[max_level] -= 1
        return max_level - int(delta[::-1].argmin())

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        sequence = []
        if level := self.best_level(len(piece.ids)):
            sequence = self._at_level[level].pop()
            self.counts[level] -= 1
        level += len(piece.ids)
        if level == self._window:
            yield [*sequence, piece]
        else:
            # Copy the slice so it does not keep a long document's entire array in memory.
            self._keep_open([*sequence, piece._replace(ids=piece.ids.copy())], level)

    def _top_up(self) -> Iterator[list[Piece]]:
        """Move tokens from the emptiest windows to the fullest until at most one remains open."""
        pending = self._take_all()
        while pending:
            sequence = pending.pop()
            gap = self._window - sum(len(piece.ids) for piece in sequence)
            while pending and gap > self._tolerated_gap:
                moved_piece, remainder = pending[0].pop().cut(gap)
                sequence.append(moved_piece)
                gap -= len(moved_piece.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    del pending[0]
            if gap > self._tolerated_gap:
                self._keep_open(sequence, self._window - gap)
            else:
                yield sequence

    def _keep_open(self, sequence: list[Piece], level: int) -> None:
        self._at_level[level].append(sequence)
        self.counts[level] += 1

    def _take_all(self) -> list[list[Piece]]:
        self.counts[:] = 0
        return [
            seq for level in sorted(self._at_level) for seq in self._at_level.pop(level)
        ]


def _iter_documents(
    batches: Iterable[pa.RecordBatch], end_ids: np.ndarray
) -> Iterator[Piece]:
    for batch in batches:
        values = batch["ids"].flatten()
        offsets = lengths_to_offsets(list_lengths(batch["ids"]))
        if values.null_count:
            offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids_per_doc = np.split(values.drop_null().to_numpy(), offsets[1:-1])
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), ids_per_doc):
            yield Piece(
                doc_id, 0, len(ids) + len(end_ids), np.concatenate([ids, end_ids])
            )


def _pieces_to_record_batch(
    sequences: Iterable[tuple[int, list[Piece]]],
) -> pa.RecordBatch:
    rows = [
        (*piece, sequence_id, offset)
        for sequence_id, pieces in sequences
        for piece, offset in zip(
            pieces, lengths_to_offsets([len(piece.ids) for piece in pieces]).tolist()
        )
    ]
    doc_ids, starts, doc_tokens, ids, sequence_ids, offsets = zip(*rows)
    columns = doc_ids, starts, doc_tokens, sequence_ids, offsets
    int_arrays = [pa.array(column, pa.int64()) for column in columns]
    return pa.record_batch(
        [
            *int_arrays,
            to_list_array(lengths_to_offsets(list(map(len, ids))), np.concatenate(ids)),
        ],
        names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"],
    )
