"""Randomly rotated and shifted Hilbert curves for indexing vectors."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63
_MAX_BITS_PER_AXIS = 20


@dataclass(frozen=True)
class Curves:
    """Maps vectors to a key on each curve, so that vectors with a large inner product tend to have nearby keys.

    An extra coordinate places all indexed vectors on a sphere of the given ``radius``, which reduces maximum
    inner product search to nearest neighbour search (Bachrach et al., 2014). Each curve then projects onto a few
    random directions and randomly shifts its grid, so neighbours separated by a cell boundary on one curve
    are unlikely to be separated on all of them.
    """

    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, count: int, num_axes: int, seed: int
    ) -> "Curves":
        """Fit ``count`` curves in ``num_axes`` dimensions, centred and scaled on a sample of the indexed vectors."""
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample, radius)
        input_dim = points.shape[1]
        num_axes = min(num_axes, points.shape[1])
        directions = np.linalg.qr(rng.normal(size=(count, input_dim, num_axes)))[0]
        std = np.maximum(
            ((points - points.mean(axis=0)) @ directions).std(
                axis=(1, 2), keepdims=True
            ),
            1e-12,
        )
        return cls(
            radius,
            points.mean(axis=0),
            directions / std,
            rng.random((count, 1, num_axes)),
        )

    def keys(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        points = _project_to_sphere(
            vectors,
            (
                np.linalg.norm(vectors, axis=1, keepdims=True)
                if as_queries
                else self.radius
            ),
        )
        unit_coords = (1 + np.tanh((points - self.centre) @ self.projections)) / 2
        bits = min(_KEY_BITS // unit_coords.shape[2], _MAX_BITS_PER_AXIS)
        grid_coords = ((unit_coords + self.shifts) * (1 << bits - 1)).astype(np.int64)
        return np.column_stack([hilbert_index(coords, bits) for coords in grid_coords])


def _project_to_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below 2 ** ``bits`` (Skilling, 2004)."""
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    gray_code = axes
    parity = np.zeros(len(coords), np.int64)
    index = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in gray_code:
            parity ^= (axis >> level) & 1
            index = index << 1 | parity
    return index
