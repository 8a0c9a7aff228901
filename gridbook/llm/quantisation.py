"""Encode vectors as binary codes by iterative quantisation (Gong and Lazebnik, 2011) for Hamming distance search.

As in multi-index hashing (Norouzi et al., 2012), each hash table is keyed by a different substring of a long code. Two
vectors are candidates if they match on any substring and their codes are close in Hamming distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Number of leading code bits stored with each table entry for computing Hamming distances.
SKETCH_BITS = 128

_MIN_DIMENSIONS = 64
_BUCKET_ROWS = 8

# Cap on the norm of the centre, because centring balances the bits but widens the angle between neighbours.
_MAX_CENTRE = 0.25


@dataclass(frozen=True)
class HammingIndex:
    """Maps unit vectors to keys in `tables` hash tables. Sketches more than `radius` bits apart are not neighbours."""

    centre: np.ndarray
    rotations: np.ndarray
    tables: int
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        similarity: float,
        recall: float,
        seed: int = 0,
    ) -> HammingIndex:
        """Fit an index for `n_vectors` unit vectors from a `sample`, targeting `recall` at the cosine `similarity`.

        Key length grows logarithmically with `n_vectors`, so each bucket has only a few random collisions at any scale.
        """
        sample = _fold_to_dimensions(sample, max(_MIN_DIMENSIONS, sample.shape[1]))
        centre = sample.mean(axis=0)
        centre *= _MAX_CENTRE / max(_MAX_CENTRE, np.linalg.norm(centre))
        # The probability that a bit differs between two vectors is their angle divided by pi.
        half_chord = math.sqrt((1 - similarity) / 2) / (1 - np.linalg.norm(centre))
        flip_prob = max(1e-6, 2 * math.asin(half_chord) / math.pi)

        key_bits = min(62, max(1, (n_vectors // _BUCKET_ROWS).bit_length()))
        n_tables = max(
            2,
            math.ceil(math.log1p(-recall) / math.log1p(-((1 - flip_prob) ** key_bits))),
        )
        radius = math.ceil(
            SKETCH_BITS * flip_prob
            + 4 * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        )
        rng = np.random.default_rng(seed)
        n_rotations = math.ceil(max(SKETCH_BITS, n_tables * key_bits) / sample.shape[1])
        rotations = np.hstack(
            [learn_rotation(sample - centre, rng) for _ in range(n_rotations)]
        )
        return cls(centre, rotations, n_tables, key_bits, radius)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's key in every table, and its sketch packed into 64-bit words."""
        bits = (
            _fold_to_dimensions(vectors, len(self.centre)) - self.centre
        ) @ self.rotations > 0
        substrings = bits[:, : self.tables * self.key_bits].reshape(
            len(vectors), self.tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits)), np.packbits(
            bits[:, :SKETCH_BITS], axis=1
        ).view(np.int64)


def learn_rotation(
    centred: np.ndarray, rng: np.random.Generator, iterations: int = 20
) -> np.ndarray:
    """Learn a rotation from a random start by alternately assigning the nearest binary codes and refitting to them."""
    rotation, _ = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2))
    for _ in range(iterations):
        codes = np.where(centred @ rotation > 0, 1.0, -1.0)
        # Regularise towards the previous rotation so that it stays random in directions the sample does not span.
        u, _, vt = np.linalg.svd(centred.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _fold_to_dimensions(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize vectors to `dimensions` by zero-padding shorter ones and summing consecutive segments of longer ones."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % dimensions)])
    return padded.reshape(len(vectors), -1, dimensions).sum(axis=1)
