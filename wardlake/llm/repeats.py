"""Find duplicates in a large set of mostly unique hashes.

A groupBy would shuffle one row per hash even though nearly all of them are unique. Instead, hashes are shuffled
as packed sorted runs, at eight bytes per hash.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.llm.batches import get_bytes_and_offsets
from wardlake.llm.documents import get_shuffle_partitions

HASHES_PER_BATCH = 1 << 22


def find_duplicate_hashes(
    hash_arrays: DataFrame, total_hashes: int, at_once: int = HASHES_PER_BATCH
) -> DataFrame:
    """Return each ``hash`` that occurs more than once in ``hash_arrays``.

    The input must have one column of arrays of non-null longs, holding about ``total_hashes`` uniformly distributed
    hashes. Each task processes a range of at most about ``at_once`` hashes. To avoid skew from hot keys, each input
    block of that size emits at most two copies of a hash.
    """
    tasks = max(get_shuffle_partitions(hash_arrays), math.ceil(total_hashes / at_once))
    runs = hash_arrays.mapInArrow(
        partial(_partition_sorted_runs, tasks, at_once), "task int, run binary"
    )
    return runs.repartitionById(tasks, "task").mapInArrow(_merge_runs, "hash long")


def _iter_hash_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(batch.column(0).flatten().to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= block_size:
            block, buffer = np.concatenate(buffer), []
            yield block
    if any(map(len, buffer)):
        yield np.concatenate(buffer)


def _partition_sorted_runs(
    tasks: int, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lower_bounds = np.arange(tasks, dtype=np.uint64) * np.uint64((2**64 - 1) // tasks)
    for block in _iter_hash_blocks(batches, at_once):
        block.sort()
        block = np.concatenate([block[:2], block[2:][block[2:] != block[:-2]]])
        offsets = (
            block.itemsize * np.append(np.searchsorted(block, lower_bounds), len(block))
        ).astype(np.int32)
        runs = pa.Array.from_buffers(
            pa.binary(), tasks, [None, pa.py_buffer(offsets), pa.py_buffer(block)]
        )
        yield pa.record_batch(
            {"task": np.arange(tasks, dtype=np.int32), "run": runs}
        ).filter(np.diff(offsets) > 0)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if runs := [
        get_bytes_and_offsets(batch["run"].cast(pa.binary()))[0] for batch in batches
    ]:
        hashes = np.concatenate(runs).view(np.int64)
        hashes.sort()
        yield pa.record_batch(
            {"hash": np.unique(hashes[1:][hashes[1:] == hashes[:-1]])}
        )
