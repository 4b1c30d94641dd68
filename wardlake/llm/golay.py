"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. The *indices* of a segment are
those of the codewords that it and its one-bit neighbours decode to; there are at most six. Two segments that differ
in at most two bits share a neighbour, and therefore an index.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, then either

- one segment is equal, and the next differs in at most two bits; or
- each segment differs in one bit, which leaves half of the second and half of the third equal.

A key concatenates an index with the bits that are equal in one of these cases. This gives seven hash tables with keys
of 32 to 34 bits, whereas four plain blocks would provide only 16 bits to distinguish billions of documents.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

LENGTH, CHECK_BITS, INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

# Bit fields of a fingerprint, as (offset, width).
FIRST, SECOND, THIRD = (0, 22), (22, 21), (43, 21)
SECOND_HALVES = [(22, 11), (33, 10)]
THIRD_HALVES = [(43, 11), (54, 10)]

# Maps each decoded segment to the bit fields concatenated with its indices, one list per hash table.
TABLES = {
    FIRST: [
        [THIRD],
        *([second, third] for second in SECOND_HALVES for third in THIRD_HALVES),
    ],
    SECOND: [[FIRST]],
    THIRD: [[SECOND]],
}


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word, treated as a polynomial over GF(2), modulo the generator polynomial."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(LENGTH), n)
        ]
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def nearby_indices(segments: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode each segment and its one-bit neighbours into parallel arrays of segment positions and distinct indices."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))])
    errors = _SYNDROME_TABLE[
        _compute_syndromes(segments)[:, None] ^ _compute_syndromes(flip_masks)
    ]
    indices = np.sort((segments[:, None] ^ flip_masks ^ errors) >> CHECK_BITS, axis=1)
    is_first_occurrence = np.diff(indices, axis=1, prepend=-1) != 0
    return np.nonzero(is_first_occurrence)[0], indices[is_first_occurrence]


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of int64 fingerprints and keys. Fingerprints within Hamming distance 3 share a key."""
    key_fingerprints, keys = [], []
    for (offset, width), tables in TABLES.items():
        positions, indices = nearby_indices(
            fingerprints >> offset & (1 << width) - 1, width
        )
        source_fingerprints = fingerprints[positions]
        for fields in tables:
            key = indices
            for field_offset, field_width in fields:
                key = (
                    key << field_width
                    | source_fingerprints >> field_offset & (1 << field_width) - 1
                )
            keys.append(key << 3 | len(keys))
            key_fingerprints.append(source_fingerprints)
    return np.concatenate(key_fingerprints), np.concatenate(keys)
