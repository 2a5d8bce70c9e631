"""Randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

# Dimensions per key and bits per dimension. Together they fill a signed 64-bit integer.
AXES, BITS = 7, 9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level & 1).astype(bool)
            swap_bits = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_bits)
            axis ^= swap_bits

    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curve:
    """An affine map into the unit cube traversed by the Hilbert curve."""

    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def draw(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Draw random orthogonal axes biased towards the high-variance directions of `sample`, and a random grid shift.

        The sample spans half the cube's width, so shifts move the cell boundaries that separate nearby vectors.
        """
        centre = np.median(sample, axis=0)
        centred = sample - centre
        axes, _ = np.linalg.qr(
            centred.T @ rng.standard_normal((len(sample), min(AXES, sample.shape[1])))
        )
        projection = axes / (4 * (np.quantile(np.abs(centred @ axes), 0.99) or 1))
        return cls(
            projection, rng.uniform(0.25, 0.75, axes.shape[1]) - centre @ projection
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector. Vectors outside the cube are clipped to the nearest cell."""
        cells = np.clip(
            (vectors @ self.projection + self.shift) * 2**BITS, 0, 2**BITS - 1
        )
        return hilbert_keys(cells.astype(np.int64), BITS)
