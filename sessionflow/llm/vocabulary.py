"""A BPE vocabulary with end-of-word suffixes, loaded from a ``tokenizers`` JSON definition."""

import json
from collections import defaultdict
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from sessionflow.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    list_lengths,
    to_list_array,
    run_starts,
)

_NO_MERGE = np.iinfo(np.int32).max
_LONG_WORD_BYTES = 4096
_WORD_LAYOUT = (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"])

# Visible Latin-1 behaves the same across Unicode versions and regex engines, and is NFC-invariant.
_BEYOND_LATIN_1 = "[^!-~¡-ÿ]"


class Vocabulary:
    """The tokens and merge rules of a tokenizer that lowercases text and drops whitespace."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        model = spec["model"]
        splitters = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        normalizers = (spec["normalizer"] or {}).get("normalizers", [])
        layout = (
            [step["type"] for step in normalizers],
            [step["type"] for step in splitters],
        )
        if layout != _WORD_LAYOUT or not model.get("end_of_word_suffix"):
            raise ValueError(
                "expected a lower-casing, byte-level BPE tokenizer with word ends"
            )

        vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        self._pattern = splitters[0]["pattern"]["Regex"]
        empty_vocab_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._normalizer = Tokenizer.from_str(json.dumps(empty_vocab_spec)).normalizer
        self._inner_bytes = np.array([vocab[symbol] for symbol in _byte_symbols()])
        self._last_bytes = np.array(
            [vocab[symbol + self._word_end] for symbol in _byte_symbols()]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]]
        )
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        self._pairs = np.sort(pairs)
        self._pair_ranks = np.argsort(pairs).astype(np.int32)

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize chunks without ASCII spaces into normalized words and special tokens."""
        needs_fallback = pc.match_substring_regex(chunks, _BEYOND_LATIN_1)
        for token in self.special:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(chunks, token))
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        latin_words = self._split_latin(chunks.filter(~needs_fallback))
        return interleave(
            needs_fallback, self._split_any(chunks.filter(needs_fallback)), latin_words
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to non-empty words and return their token ids."""
        is_long = np.diff(byte_view(words)[0]) > _LONG_WORD_BYTES
        long_word_ids = [
            self._merge_long(word.encode())
            for word in words.filter(is_long).to_pylist()
        ]
        short_word_ids = self._merge_short(words.filter(~is_long))
        return interleave(
            is_long, pa.array(long_word_ids, short_word_ids.type), short_word_ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert ids to raw vocabulary tokens, joined by spaces.

        Null and unknown ids are skipped, and a null list is treated as empty.
        """
        return _join_tokens(self._tokens, ids, " ")

    def restore(self, ids: pa.ListArray) -> pa.Array:
        """Like :meth:`decode`, but return readable text: normalized words joined by spaces."""
        tokens = pc.replace_substring(
            self._tokens, self._word_end, _byte_symbols()[ord(" ")]
        )
        byte_decoder = {
            ord(symbol): byte for byte, symbol in enumerate(_byte_symbols())
        }
        joined = _join_tokens(tokens, ids, "").to_pylist()
        data = (
            text.translate(byte_decoder).encode("latin-1").rstrip(b" ")
            for text in joined
        )
        return pa.array([text.decode(errors="replace") for text in data], pa.string())

    def _merge_short(self, words: pa.Array) -> pa.ListArray:
        """Encode words in a vectorized batch, applying each word's lowest-ranked merge per pass."""
        offsets, data = byte_view(words)
        symbols = self._inner_bytes[data]
        symbols[offsets[1:] - 1] = self._last_bytes[data[offsets[1:] - 1]]
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        output = np.full(len(data), -1)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = np.repeat(min_ranks != _NO_MERGE, lengths)
            output[positions[~is_active]] = symbols[~is_active]

            left_idx = np.flatnonzero(
                is_active & (ranks == np.repeat(min_ranks, lengths))
            )
            left_idx = _drop_overlapping_pairs(left_idx, left_idx + 1)
            symbols[left_idx], ranks[left_idx], is_active[left_idx + 1] = (
                self._merged[ranks[left_idx]],
                -1,
                False,
            )
            lengths = np.add.reduceat(is_active, starts)[min_ranks != _NO_MERGE]
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            positions = positions[is_active]
            merged_idx = np.flatnonzero(ranks < 0)
            for stale_idx in (merged_idx, merged_idx - 1):
                next_symbols = symbols.take(stale_idx + 1, mode="wrap")
                ranks[stale_idx] = self._ranks(symbols[stale_idx], next_symbols)
        return to_list_array(
            lengths_to_offsets(output >= 0)[offsets],
            output[output >= 0].astype(np.int32),
        )

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Encode a word using a circular linked list, so a pass reads only the pairs it merges."""
        data = np.frombuffer(word, np.uint8)
        symbols = np.append(self._inner_bytes[data[:-1]], self._last_bytes[data[-1]])
        positions = np.arange(len(data), dtype=np.int32)
        ranks = np.empty(len(data), np.int32)
        prev_idx = np.roll(positions, 1)
        next_idx = np.roll(positions, -1)
        pending_by_rank, rank_heap = defaultdict(list), []

        def enqueue_pairs(left_idx: np.ndarray) -> None:
            ranks[left_idx] = self._ranks(
                symbols[left_idx], symbols[next_idx[left_idx]]
            )
            left_idx = left_idx[ranks[left_idx] != _NO_MERGE]
            left_idx = left_idx[np.argsort(ranks[left_idx])]
            for group in np.split(left_idx, run_starts(ranks[left_idx]))[1:]:
                if (rank := int(ranks[group[0]])) not in pending_by_rank:
                    heappush(rank_heap, rank)
                pending_by_rank[rank].append(group)

        enqueue_pairs(positions)
        while rank_heap:
            min_rank = heappop(rank_heap)
            left_idx = np.unique(np.concatenate(pending_by_rank.pop(min_rank)))
            left_idx = left_idx[ranks[left_idx] == min_rank]
            left_idx = _drop_overlapping_pairs(left_idx, next_idx[left_idx])
            right_idx = next_idx[left_idx]
            symbols[left_idx], symbols[right_idx], ranks[right_idx] = (
                self._merged[min_rank],
                -1,
                _NO_MERGE,
            )
            next_idx[left_idx], prev_idx[next_idx[right_idx]] = (
                next_idx[right_idx],
                left_idx,
            )
            enqueue_pairs(np.concatenate([prev_idx[left_idx], left_idx]))
        return symbols[symbols >= 0].astype(np.int32)

    def _ranks(self, left_symbols: np.ndarray, right_symbols: np.ndarray) -> np.ndarray:
        """Look up each symbol pair's merge rank. No merge starts with an end-of-word symbol."""
        pairs = left_symbols << 32 | right_symbols
        idx = np.searchsorted(self._pairs, pairs).clip(max=len(self._pairs) - 1)
        return np.where(self._pairs[idx] == pairs, self._pair_ranks[idx], _NO_MERGE)

    def _split_latin(self, chunks: pa.Array) -> pa.ListArray:
        text = "\n".join([*chunks.to_pylist(), ""]).lower()
        matches = pa.array(regex.findall(f"\n|{self._pattern}", text), pa.string())
        is_separator = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(is_separator) - np.arange(len(chunks))
        return to_list_array(np.append(0, ends), matches.filter(~is_separator))

    def _split_any(self, chunks: pa.Array) -> pa.ListArray:
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)
        special_pattern = regex.compile(
            r"(\L<tokens>)", tokens=list(self.special) or [" "]
        )

        def split_words(part: str) -> list[str]:
            if part in self.special:
                return [part]
            matches = splitter.pre_tokenize_str(self._normalizer.normalize_str(part))
            return [word for word, _ in matches]

        parts = map(special_pattern.split, chunks.to_pylist())
        chunk_words = [
            [word for part in chunk for word in split_words(part)] for chunk in parts
        ]
        return pa.array(chunk_words, pa.list_(pa.string()))


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table. Visible bytes map to themselves, others above U+00FF."""
    substitutes = map(chr, range(0x100, 0x200))
    characters = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine the results for an array split by ``mask``, restoring the original order."""
    positions = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask))
    return pa.concat_arrays([true_values, false_values]).take(positions - 1)


def _drop_overlapping_pairs(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
    """Return the left indices of sorted pairs, keeping every other one in overlaps like "aaaa"."""
    pair_idx = np.arange(len(left_idx))
    run_start_idx = np.maximum.accumulate(
        pair_idx * (left_idx != np.roll(right_idx, 1))
    )
    return left_idx[(pair_idx - run_start_idx) % 2 == 0]


def _join_tokens(tokens: pa.Array, ids: pa.ListArray, separator: str) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    in_vocab = np.append(tokens.is_valid().to_numpy(zero_copy_only=False), False)
    is_known = in_vocab[flat_ids.clip(-1, len(tokens))]
    offsets = lengths_to_offsets(is_known)[lengths_to_offsets(list_lengths(ids))]
    return pc.binary_join(
        to_list_array(offsets, tokens.take(flat_ids[is_known])), separator
    )
