"""MinHash signatures, LSH band keys and exact Jaccard similarity over character shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.batches import (
    splitmix64,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    get_bytes_and_offsets,
)

# Number of characters hashed per batch, chosen so the working arrays fit in the CPU cache.
CHARS_PER_BATCH = 1 << 16

# Pads texts that are shorter than one shingle. This character never occurs within a line.
PADDING = "\n"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. With the defaults, texts with similarity 0.8 share a band with 99.6% probability."""

    shingle_chars: int = 7
    bands: int = 14
    rows: int = 5

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with the given Jaccard similarity share at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_keys(self, texts: pa.StringArray) -> np.ndarray:
        """Return the 64-bit band keys as an array of shape ``(len(texts), bands)``."""
        texts = pc.utf8_rpad(texts, self.shingle_chars, PADDING)
        lengths = pc.utf8_length(texts).to_numpy()
        signatures = np.empty((self.rows * self.bands, len(texts)), np.uint32)
        for chunk in chunk_by_size(lengths, CHARS_PER_BATCH):
            signatures[:, chunk] = self._signatures(
                texts[chunk], sizes_to_offsets(lengths[chunk])
            )
        keys = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in np.split(signatures, self.rows):
            keys = splitmix64(keys + row)
        return keys.T.view(np.int64)

    def _signatures(self, texts: pa.StringArray, offsets: np.ndarray) -> np.ndarray:
        width = self.shingle_chars
        chars = _to_code_points(texts).astype(np.uint64)
        hashes = np.zeros(len(chars) - width + 1, np.uint64)
        for start in range(width):
            hashes *= 0x9E3779B97F4A7C15
            hashes += chars[start : start + len(hashes)]
        hashes = splitmix64(hashes).astype(np.uint32)
        # Overwrite shingles that cross a text boundary with the first shingle of the text they start in.
        hashes[offsets[1:-1, None] - np.arange(1, width)] = hashes[offsets[:-2], None]

        # Multiplication by an odd number is a permutation of the 32-bit integers.
        multipliers = (
            splitmix64(
                np.arange(1, self.rows * self.bands + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(hashes)
        starts = offsets[:-1]
        return np.array(
            [
                np.minimum.reduceat(np.multiply(hashes, m, out=permuted), starts)
                for m in multipliers
            ]
        )


class ShingleSets:
    """The distinct shingles of each text, dictionary-encoded as collision-free integer ids."""

    def __init__(self, texts: pa.StringArray, width: int) -> None:
        texts = pc.utf8_rpad(texts, width, PADDING)
        offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        starts = concat_ranges(offsets[:-1], offsets[1:] - width + 1)
        windows = np.lib.stride_tricks.sliding_window_view(
            _to_code_points(texts), width
        )[starts]
        shingles = pa.Array.from_buffers(
            pa.binary(4 * width), len(starts), [None, pa.py_buffer(windows)]
        )
        encoded = shingles.dictionary_encode()

        key_prefixes = np.arange(len(offsets)) << 32
        keys = np.sort(
            np.repeat(key_prefixes[:-1], np.diff(offsets) - width + 1)
            | encoded.indices.to_numpy()
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        self._members = keys & 0xFFFFFFFF
        self._bounds = np.searchsorted(keys, key_prefixes)
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def similarities(self, index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity between the text at ``index`` and each text at ``candidate_indices``."""
        query_shingles = self._members[self._bounds[index] : self._bounds[index + 1]]
        self._marks[query_shingles] = True
        starts = self._bounds[candidate_indices]
        ends = self._bounds[candidate_indices + 1]
        in_query = self._marks[self._members[concat_ranges(starts, ends)]]
        intersection_sizes = np.add.reduceat(
            in_query, sizes_to_offsets(ends - starts)[:-1], dtype=np.int32
        )
        self._marks[query_shingles] = False
        return intersection_sizes / (
            len(query_shingles) + ends - starts - intersection_sizes
        )

    def paired_similarities(self) -> np.ndarray:
        """Return the element-wise Jaccard similarity between the first and second halves of the text array."""
        sizes = np.diff(self._bounds)
        n_pairs = len(sizes) // 2
        keys = np.sort(
            np.repeat(np.arange(len(sizes)) % n_pairs << 32, sizes) | self._members,
            kind="stable",
        )
        intersection_sizes = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_pairs
        )
        return intersection_sizes / (
            sizes[:n_pairs] + sizes[n_pairs:] - intersection_sizes
        )


def _to_code_points(texts: pa.StringArray) -> np.ndarray:
    return np.frombuffer(
        str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
