"""SimHash sketches of unit vectors, for pruning pairs far below a cosine threshold (Charikar, 2002).

Each bit is the sign of a random projection. Two vectors differ in a bit with probability equal to
their angle over pi, regardless of dimension, so the Hamming distance is binomially distributed.
"""

import math

import numpy as np
import pyarrow as pa

from strandwork.llm.linking import SimilarityPredicate
from strandwork.plans.batches import concat_bytes

SKETCH_BITS = 256


def compute_sign_sketches(unit_vectors: np.ndarray, seed: int) -> pa.Array:
    """Return one bit-packed sketch per vector."""
    hyperplanes = np.random.default_rng(seed).normal(
        size=(unit_vectors.shape[1], SKETCH_BITS)
    )
    return pa.array(
        map(bytes, np.packbits(unit_vectors @ hyperplanes > 0, axis=1)), pa.binary()
    )


def max_hamming_distance(cosine: float, false_negative_rate: float) -> int:
    """Return the distance a pair at ``cosine`` exceeds with probability <= ``false_negative_rate``."""
    p, tail_prob = math.acos(cosine) / math.pi, 0.0
    for distance in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, distance)
            * p**distance
            * (1 - p) ** (SKETCH_BITS - distance)
        )
        if tail_prob > false_negative_rate:
            return distance
    return 0


def sketch_test(sketches: pa.ChunkedArray, most_differing: int) -> SimilarityPredicate:
    """Build a predicate that accepts pairs with a Hamming distance of at most ``most_differing``."""
    words = (
        concat_bytes(sketches.combine_chunks())
        .view(np.uint64)
        .reshape(len(sketches), -1)
    )

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        word_distances = np.bitwise_count(
            words[left][:, :, None] ^ words[right][:, None]
        )
        return word_distances.sum(axis=3, dtype=np.uint16) <= most_differing

    return is_similar
