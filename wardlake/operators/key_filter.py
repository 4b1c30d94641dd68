"""Bloom filters that prune rows from a join at scan time, so their payload is never shuffled."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get

BITS_PER_KEY = 32

# Caps the filter sent to each task at 32 MiB. Beyond about 50 million keys the false positive rate keeps
# rising, until the downstream join does all the filtering.
MAX_WORDS = 1 << 22


def build_bloom_filter(keys: DataFrame, key_columns: Sequence[str]) -> Column:
    """Return a predicate on ``key_columns`` that matches every key in ``keys``, with few false positives.

    The Bloom filter sets three bits in one 64-bit word per key. It is built eagerly and reads ``keys`` twice.
    The probed columns must have the same types as in ``keys``.
    """
    num_words = min(MAX_WORDS, keys.count() * BITS_PER_KEY // 64 + 1)
    key_hash = f"xxhash64({', '.join(key_columns)})"
    word_index = expr(f"int(shiftrightunsigned({key_hash}, 18) % {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )

    nonzero_words = (
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # A scalar subquery sends the bit array to the tasks once and keeps it out of the query plan text.
    table = pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    return (
        get(keys.sparkSession.createDataFrame(table).scalar(), word_index).bitwiseAND(
            mask
        )
        == mask
    )


def bloom_filter_join(
    rows: DataFrame, small_side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or semi join, pruning most unmatched ``rows`` before the shuffle. Reads ``small_side`` three times."""
    return rows.filter(build_bloom_filter(small_side, keys)).join(
        small_side, list(keys), how
    )


def bloom_filter_anti_join(
    rows: DataFrame, small_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match in ``small_side``. Scans ``rows`` twice to avoid shuffling most of them."""
    might_match = build_bloom_filter(small_side, keys)
    return rows.filter(~might_match).unionByName(
        rows.filter(might_match).join(small_side, list(keys), "left_anti")
    )
