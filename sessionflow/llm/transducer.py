"""A word-to-token-ids lexicon, stored as a minimal acyclic transducer in one flat array.

Each arc consumes a byte and emits token ids. Ids are emitted as soon as the input prefix determines
them, and states with identical arcs are merged, so words share both prefixes and suffixes
(Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from sessionflow.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    to_list_array,
    concat_ranges,
)

# End-of-word sentinel. This byte never occurs in UTF-8.
_END = 0xFF


def compile_lexicon(entries: Mapping[str, Sequence[int]]) -> np.ndarray:
    """Compile a mapping of words to token ids into the array that :class:`Lexicon` reads."""
    states: dict[tuple, int] = {}

    def build_state(
        subtree: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        if subtree and depth < len(subtree[0][0]):
            for byte, group in groupby(subtree, key=lambda entry: entry[0][depth]):
                branch = list(group)
                prefix = commonprefix([ids for _, ids in branch])
                arcs.append(
                    (
                        byte,
                        prefix[num_emitted:],
                        build_state(branch, depth + 1, len(prefix)),
                    )
                )
        return states.setdefault(tuple(arcs), len(states))

    words = sorted(
        (word.encode() + bytes([_END]), tuple(ids)) for word, ids in entries.items()
    )
    start = build_state(words, 0, 0)
    arcs = [
        (state << 8 | byte, ids, target)
        for out_arcs, state in states.items()
        for byte, ids, target in out_arcs
    ]
    sections = (
        [start, len(arcs)],
        [key for key, _, _ in arcs],
        [target for _, _, target in arcs],
        lengths_to_offsets([len(ids) for _, ids, _ in arcs]),
        [token for _, ids, _ in arcs for token in ids],
    )
    return np.concatenate([np.array(section, np.int32) for section in sections])


class Lexicon:
    """Looks up words in a compiled array, which may be memory-mapped."""

    def __init__(self, compiled: np.ndarray) -> None:
        self._start, num_arcs = compiled[:2].tolist()
        sections = np.split(
            np.asarray(compiled[2:]), [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        self._keys, self._targets, self._output_bounds, self._outputs = sections

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids. Vectorized across all words."""
        offsets, data = byte_view(words)
        data = np.insert(data, offsets[1:], _END)
        lengths = np.diff(offsets) + 1
        offsets = lengths_to_offsets(lengths)
        path = np.full(len(data), -1)
        positions = offsets[:-1] if len(self._keys) else offsets[:0]
        states = np.full(len(positions), self._start, np.int32)
        while len(positions):
            keys = states << 8 | data[positions]
            arcs = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            is_match = self._keys[arcs] == keys
            path[positions[is_match]] = arcs[is_match]
            is_active = is_match & (data[positions] != _END)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        is_known = path[offsets[1:] - 1] >= 0
        arcs = path[np.repeat(is_known, lengths)]
        starts = self._output_bounds[arcs]
        counts = self._output_bounds[arcs + 1] - starts
        ids = self._outputs[concat_ranges(starts, counts)]
        return is_known, to_list_array(
            lengths_to_offsets(counts)[lengths_to_offsets(lengths[is_known])], ids
        )
