"""Handling Arrow batches of text inside tasks, in pieces of bounded size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

# Maps A-Z to a-z, and every other ASCII byte but letters and digits to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """The words of several texts, one after the other. Text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    words: pa.StringArray
    bounds: np.ndarray


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array | list],
    ddl: str,
    piece_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that calls ``compute`` with whole texts, about ``piece_bytes`` at a time and never null."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def over_texts(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        results = (
            compute(texts[piece])
            for piece in chunk_by_size(pc.binary_length(texts).to_numpy(), piece_bytes)
        )
        arrays = [
            (
                pa.array(made, arrow_type)
                if isinstance(made, list)
                else made.cast(arrow_type)
            )
            for made in results
        ]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    # Without the mark, Catalyst would copy the call into a filter on its result, and run it twice.
    return arrow_udf(over_texts, result_type).asNondeterministic()


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs that exceed ``limit`` by less than the size of their last item."""
    cuts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start if they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one run after the other."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values from each bound to the next, which is zero where there are none."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.float64)
    return sums


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, and the offsets of the values in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """The runs of digits, ASCII letters and characters beyond ASCII, with A-Z in lower case."""
    data, offsets = get_bytes_and_offsets(texts)
    folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    inside = folded != 0
    may_start = np.concatenate([[True], ~inside])
    may_start[offsets] = True
    starts = may_start[:-1] & inside
    letters = folded[inside]
    word_offsets = np.append(np.flatnonzero(starts[inside]), len(letters)).astype(
        np.int32
    )
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(letters)
    )
    return TokenizedTexts(words, np.searchsorted(np.flatnonzero(starts), offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one. The constants are those of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
