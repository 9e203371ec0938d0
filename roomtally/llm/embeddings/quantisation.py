"""Binary codes and hash table keys from iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Centred vectors are projected onto their principal axes and rotated to lie close to the vertices of
the binary hypercube. The signs then give balanced bits that rarely differ between similar vectors.
The codes from several rotations are concatenated and split into disjoint substrings, each of which
is the key for one hash table.
"""

from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np

from roomtally.llm.support import arrays

# Length of the code prefix stored with each table entry to filter out false-positive collisions.
SKETCH_BITS = 128

_MAX_COMPONENTS = 128
_ROTATION_STEPS = 30
_CALIBRATION_PAIRS = 8000
_MAX_MEAN_NORM = 0.75

# In low dimensions all initialisations converge to the same rotation, so further ones stay random.
_LEARNT_ROTATIONS = 16


@dataclass(frozen=True)
class Quantiser:
    """Encodes a unit vector as the sign bits of ``(vector - mean) @ projection``.

    Similar vectors are expected to share at least one of their ``tables`` keys, each ``key_bits``
    long, and to have sketches within Hamming distance ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, key_bits: int, cosine: float, recall: float
    ) -> "Quantiser":
        """Learn rotations on a sample of unit vectors, adding tables until ``recall`` is reached.

        Recall is measured on calibration pairs with a similarity of exactly ``cosine``, generated
        from a held-out half of the sample.
        """
        rng = np.random.default_rng(0)
        # Clip the mean's norm: a mean close to the unit sphere could fall between similar vectors.
        mean = sample.mean(axis=0)
        mean /= max(np.linalg.norm(mean) / _MAX_MEAN_NORM, 1)
        centred = sample[::2] - mean
        held_out = sample[min(1, len(sample) - 1) :: 2]
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -_MAX_COMPONENTS:
        ]
        anchors, neighbours = (
            side - mean for side in _sample_calibration_pairs(held_out, cosine, rng)
        )
        hyperplanes = chain.from_iterable(
            (principal_axes @ fit_rotation(centred @ principal_axes, rng, steps)).T
            for steps in chain([_ROTATION_STEPS] * _LEARNT_ROTATIONS, repeat(0))
        )

        def find_bit_mismatches(normals: list[np.ndarray]) -> np.ndarray:
            return (np.inner(anchors, normals) > 0) != (
                np.inner(neighbours, normals) > 0
            )

        selected_planes = []
        is_recalled = np.zeros(len(anchors), bool)
        while is_recalled.mean() < recall:
            selected_planes += islice(hyperplanes, key_bits)
            is_recalled |= ~find_bit_mismatches(selected_planes[-key_bits:]).any(axis=1)
        n_tables = len(selected_planes) // key_bits
        selected_planes += islice(
            hyperplanes, max(SKETCH_BITS - len(selected_planes), 0)
        )
        radius = int(
            find_bit_mismatches(selected_planes[:SKETCH_BITS]).sum(axis=1).max()
        )
        return cls(mean, np.transpose(selected_planes), key_bits, n_tables, radius)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's key for every table, and its sketch packed into 64-bit words."""
        bits = (unit_vectors - self.mean) @ self.projection > 0
        substrings = bits[:, : self.tables * self.key_bits].reshape(
            -1, self.tables, self.key_bits
        )
        values = substrings @ (1 << np.arange(self.key_bits))
        keys = arrays.mix64(values + (np.arange(self.tables) << self.key_bits))
        return keys.view(np.int64), np.packbits(bits[:, :SKETCH_BITS], axis=1).view(
            np.int64
        )


def fit_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int
) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(steps):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _sample_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs near the sample that have the given cosine similarity."""

    def perturb(unit_vectors: np.ndarray) -> np.ndarray:
        data_directions = normalize_rows(
            np.subtract(*rng.choice(sample, (2, len(unit_vectors))))
        )
        directions = data_directions + normalize_rows(
            rng.standard_normal(unit_vectors.shape)
        )
        directions = normalize_rows(
            directions
            - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
        )
        return normalize_rows(
            cosine * unit_vectors + np.sqrt(1 - cosine**2) * directions
        )

    anchors = perturb(rng.choice(sample, _CALIBRATION_PAIRS))
    return anchors, perturb(anchors)
