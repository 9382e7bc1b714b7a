"""Keyed permutations over integer ranges of arbitrary size."""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class Feistel:
    """A balanced Feistel network that uses cycle walking to keep its output in range.

    Based on Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). Each ``tweak``
    selects an independent permutation. Set ``inverse`` to invert the permutation for the same key.
    """

    def __init__(self, key: bytes, *, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._rounds = range(_ROUNDS)[:: -1 if inverse else 1]

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to its permuted value in ``[0, domain_size)``."""
        half_bits = ((domain_size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        num_bytes = half_bits // 8 + 1
        prefix = self._key + f"{tweak}/{domain_size:x}/".encode()
        while True:
            left, right = value >> half_bits, value & mask
            for round_index in self._rounds:
                round_hash = hashlib.shake_256(
                    prefix + bytes([round_index]) + right.to_bytes(num_bytes)
                )
                left, right = (
                    right,
                    left ^ int.from_bytes(round_hash.digest(num_bytes)) & mask,
                )
            value = right << half_bits | left
            if value < domain_size:
                return value

    def permute_symbols[T](
        self, symbols: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute ``symbols`` as a mixed-radix integer, preserving each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, symbol_index = divmod(value, len(alphabet))
            permuted.append(alphabet[symbol_index])
        return permuted[::-1]
