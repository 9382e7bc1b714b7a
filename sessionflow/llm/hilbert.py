"""Hilbert curve orderings of vectors, each with its own random projection and shifted grid."""

from dataclasses import dataclass

import numpy as np

from sessionflow.llm.arrays import splitmix64

AXES = 12
BITS_PER_AXIS = 4
_TIE_BITS = 64 - AXES * BITS_PER_AXIS
_MAX_SHIFT = 0.25


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below ``2 ** bits``.

    Based on Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_set

    index = np.zeros(len(cells), np.uint64)
    parity = np.zeros(len(cells), np.uint16)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


@dataclass(frozen=True)
class ShiftedCurves:
    """Hilbert curves, each with a grid shift and a random projection scaled to unit variance."""

    centre: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_curves: int) -> "ShiftedCurves":
        """Fit the grids of ``num_curves`` curves to the sampled ``points``."""
        rng = np.random.default_rng(0)
        centre = points.mean(axis=0)
        width = len(centre)
        rotations = np.linalg.qr(
            rng.normal(size=(num_curves, max(width, AXES), AXES))
        ).Q[:, :width]
        scaled = [
            rotation / (points @ rotation).std(axis=0).clip(min=1e-12)
            for rotation in rotations
        ]
        return cls(
            centre, np.stack(scaled), rng.uniform(0, _MAX_SHIFT, (num_curves, AXES))
        )

    def keys(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return each point's sort key per curve. A hash of the id breaks ties within a cell."""
        centred, keys = points - self.centre, []
        for curve_index, (directions, shift) in enumerate(
            zip(self.directions, self.shifts)
        ):
            # Approximate the normal CDF so that points are spread about evenly across cells.
            quantiles = (1 + np.tanh(0.85 * centred @ directions)) / 2
            cells = (quantiles + shift) / (1 + _MAX_SHIFT) * 2**BITS_PER_AXIS
            tiebreaker = splitmix64(splitmix64(ids) + curve_index) >> 64 - _TIE_BITS
            keys.append(hilbert_index(cells, BITS_PER_AXIS) << _TIE_BITS | tiebreaker)
        return np.stack(keys)
