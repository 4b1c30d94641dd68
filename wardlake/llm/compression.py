"""Compare how well windows of text compress under two zstandard dictionaries.

On raw text, the difference is dominated by spurious matches in the middle of unrelated words. Each character is
therefore first encoded as a hash of the word prefix ending at that character. The compressor can then match only
words with a common prefix, and longer prefixes save more bytes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wardlake.llm.batches import (
    TokenizedTexts,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)

WORD_END = " "
# Minimum common prefix length, in characters, for two words to match.
MIN_STEM_CHARS = 3

# A random code for each byte value at each of the first 32 positions in a word. Later positions wrap around.
_NUM_POSITIONS = 32
_BYTE_CODES = splitmix64(np.arange(1, _NUM_POSITIONS * 256 + 1, dtype=np.uint64))

# Number of zero codes prepended to each window. They always compress, so zstandard never falls back to a raw block.
_PREFIX_LENGTH = 5

# Setting a target length makes the fast strategy skip entropy coding of the unmatched bytes, which are random.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 7,
    "hash_log": 16,
}


def encode_chars(
    words: pa.StringArray, from_char: int = MIN_STEM_CHARS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit prefix hash per character from ``from_char`` (1-based) on, and each word's offset into them."""
    data, offsets = get_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths) & _NUM_POSITIONS - 1
    prefix_sums = np.cumsum(np.insert(_BYTE_CODES[positions << 8 | data], 0, 0))
    char_ends = np.flatnonzero(np.roll(data & 0xC0 != 0x80, -1)) + 1
    char_offsets = sizes_to_offsets(pc.utf8_length(words))
    counts = np.maximum(np.diff(char_offsets) - from_char + 1, 0)
    encoded_ends = char_ends[concat_ranges(char_offsets[1:] - counts, char_offsets[1:])]
    return prefix_sums[encoded_ends] - np.repeat(
        prefix_sums[offsets[:-1]], counts
    ), sizes_to_offsets(counts)


def build_dictionary(stems: Sequence[str]) -> bytes:
    """Build the raw content of a zstandard dictionary from word stems."""
    padding = b"\xff" * 16
    return (
        padding
        + encode_chars(pa.array(sorted(stems), pa.string()))[0].tobytes()
        + padding
    )


def compute_window_gains(
    tokenized: TokenizedTexts, window_words: int, dictionary: bytes, baseline: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes that ``dictionary`` saves over ``baseline`` per window, and each text's window offsets."""
    counts = -(-np.diff(tokenized.bounds) // window_words)
    if not counts.any():
        return np.zeros(0, np.int64), sizes_to_offsets(counts)
    codes, offsets = encode_chars(
        pc.binary_join_element_wise(tokenized.words, "", WORD_END)
    )
    starts = offsets[
        np.repeat(tokenized.bounds[:-1], counts)
        + window_words * concat_ranges(np.zeros_like(counts), counts)
    ]
    codes = np.insert(codes, np.repeat(starts, _PREFIX_LENGTH), 0)
    byte_offsets = (
        np.append(starts + _PREFIX_LENGTH * np.arange(len(starts)), len(codes))
        * codes.itemsize
    )
    segments = np.column_stack([byte_offsets[:-1], np.diff(byte_offsets)]).astype(
        np.uint64
    )
    windows = zstandard.BufferWithSegments(codes.tobytes(), segments.tobytes())
    return _compressed_sizes(windows, baseline) - _compressed_sizes(
        windows, dictionary
    ), sizes_to_offsets(counts)


def _compressed_sizes(
    windows: "zstandard.BufferWithSegments", dict_content: bytes
) -> np.ndarray:
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    frames = compressor.multi_compress_to_buffer(windows)
    return np.fromiter(map(len, frames), np.int64, len(frames))
