"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, lit, nullif

from wardlake.llm import golay
from wardlake.llm.batches import make_text_udf
from wardlake.llm.buckets import find_bucket_components
from wardlake.llm.components import with_component_min
from wardlake.llm.documents import (
    NULL_ID_SENTINEL,
    document_key,
    unique_column_name,
    get_shuffle_partitions,
)
from wardlake.operators.latest import get_latest_per_key
from wardlake.workspace import materialize

SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    slice_size: int = 2048,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance`` (up to 3).
    ``component_id`` is the minimum id in the connected component. A text without words has fingerprint zero.
    Duplicate rows are preserved. Rows with a null id are linked like any other, and ``component_id`` is null only
    if all ids in the component are null. Each task compares about ``slice_size`` fingerprints with as many others.
    """
    clustered = _assign_groups(docs, shingle_words, max_distance, slice_size)
    component_id = nullif("least.id", lit(NULL_ID_SENTINEL))
    return clustered.select(
        "doc_id", col("node").alias("fingerprint"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    slice_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row with the minimum id per ``cluster_by_simhash`` cluster, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    representatives = _assign_groups(
        docs, shingle_words, max_distance, slice_size
    ).filter("key = least")
    matched_docs = docs.withColumn(key_col, document_key()).join(
        representatives.select(col("key").alias(key_col)), key_col, "left_semi"
    )
    return get_latest_per_key(matched_docs, [key_col], [key_col]).drop(key_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, fingerprint (``node``) and its cluster's minimum key (``least``)."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    node = make_text_udf(compute_fingerprints, "long")("text")
    fingerprinted = materialize(
        docs.select("doc_id", document_key().alias("key"), node.alias("node"))
    )
    return with_component_min(
        fingerprinted,
        find_fingerprint_components(
            fingerprinted.select("node"), max_distance, slice_size
        ),
        "key",
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Return ``node`` and ``component`` for each fingerprint (``node``) within ``max_distance`` bits of another."""
    # Repartition first: each 8-byte fingerprint explodes into about 37 rows, too many for a task reading a whole split.
    distinct = materialize(fingerprints.distinct()).repartition(
        get_shuffle_partitions(fingerprints), "node"
    )
    bucket_members = distinct.mapInArrow(
        _generate_bucket_keys, "node long, bucket long"
    )
    return find_bucket_components(
        bucket_members, _HammingVerifier(max_distance, slice_size)
    )


def _generate_bucket_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(golay.compute_fuzzy_keys(batch["node"].to_numpy())), ["node", "bucket"]
        )


@dataclass(frozen=True)
class _HammingVerifier:
    max_distance: int
    slice_size: int

    def load(self, nodes: DataFrame) -> DataFrame:
        return nodes.select(
            "node", col("node").alias("item"), lit(1 / self.slice_size).alias("weight")
        )

    def accepts(self, left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)) <= self.max_distance

    def comparer(self) -> Callable:
        def build_matcher(
            fingerprints: list[int],
        ) -> Callable[[int, np.ndarray], np.ndarray]:
            bits = np.array(fingerprints, np.int64).view(np.uint64)
            return (
                lambda index, candidates: np.bitwise_count(
                    bits[candidates] ^ bits[index]
                )
                <= self.max_distance
            )

        return build_matcher
