"""Split a corpus into sorted shards of nearly equal byte size using histogram sort.

Sampling gives poor boundaries when document sizes are skewed. Instead, tasks count the exact bytes between candidate
boundaries (*probes*). If no probe is close enough to a target boundary, new probes are added between the two around
it and the counts are recomputed. These passes read only keys and sizes; the documents are shuffled once.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    when,
    xxhash64,
)

from wardlake.llm.documents import unique_column_name, get_shuffle_partitions
from wardlake.workspace import materialize, scratch_scope

ROW_OVERHEAD_BYTES = 16
PROBES_PER_BOUNDARY = 32
HEX_DIGITS = 16

# Rows sharing the first sort key stay together if they take up at most this fraction of a shard.
GROUP_FRACTION = 0.02


class _KeyRange(NamedTuple):
    """Statistics for the rows between adjacent probes: min and max key, row count, total size and max row size."""

    least: str
    greatest: str
    rows: int
    size: int
    largest: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order: Sequence[Column] | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a zero-based, consecutive ``slot`` within the shard to every row.

    A row's size is the UTF-8 length of its text (0 if null) plus ``ROW_OVERHEAD_BYTES``. Rows are sorted by
    ``order``, a list of long columns, with nulls first. The default is the text hash followed by the id, which
    interleaves sources and keeps identical texts adjacent. A group of rows sharing the first key is split only if
    it is larger than both the largest row and ``GROUP_FRACTION`` of a shard. Rows that tie on all keys, such as
    duplicates, always share a shard.

    Each boundary deviates from its target by at most ``tolerance`` times the mean shard size, or else by at most
    half the row or unsplit group that spans it. Shards can therefore be empty if there are few rows. Existing columns
    with the same names are overwritten. Each output partition is a sorted slice of one shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "piece")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    keyed = docs.withColumns(
        {key_col: _sort_key(order or [xxhash64("text"), col("doc_id")]), "size": size}
    )
    partitions_per_shard = math.ceil(get_shuffle_partitions(docs) / num_shards)
    with scratch_scope(docs.sparkSession):
        sizes = materialize(keyed.select(col(key_col).alias("key"), "size"))
        ranges = _build_histogram(
            sizes,
            num_shards,
            tolerance,
            num_shards * max(PROBES_PER_BOUNDARY, 4 * partitions_per_shard),
        )
    lower_bounds, shard_ids, first_slots = zip(
        *_plan_partitions(ranges, num_shards, partitions_per_shard)
    )

    partitioned = keyed.withColumn(
        partition_col, _find_range_index(col(key_col), lower_bounds)
    ).repartitionById(len(lower_bounds), partition_col)
    position = row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    shard, first_slot = (
        _array_literal(values, "long")[col(partition_col)]
        for values in (shard_ids, first_slots)
    )
    return partitioned.withColumns(
        {"shard": shard.cast("int"), "slot": first_slot + position}
    ).drop(key_col, partition_col)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, **options: object
) -> None:
    """Write ``assign_shards`` output to a new Parquet directory partitioned by shard, with files in slot order."""
    sharded = assign_shards(docs, num_shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(order: Sequence[Column]) -> Column:
    """Encode long columns as a single fixed-width, order-preserving hex string."""
    min_long = lit(-(2**63))
    unsigned = (
        coalesce(column.cast("long"), min_long).bitwiseXOR(min_long) for column in order
    )
    return concat(*(lpad(F.hex(column), HEX_DIGITS, "0") for column in unsigned))


def _build_histogram(
    sizes: DataFrame, num_shards: int, tolerance: float, num_initial_probes: int
) -> list[_KeyRange]:
    """Return sorted key ranges that cover all rows, refined around each shard boundary."""
    ranges, probes_per_range = _compute_range_stats(sizes, [""]), num_initial_probes
    ranges_to_split = [span for span in ranges if span.least != span.greatest]
    while ranges_to_split:
        probes = {
            probe
            for span in ranges_to_split
            for probe in _generate_probes(span, probes_per_range)
        }
        ranges = _compute_range_stats(
            sizes, sorted(probes.union(span.least for span in ranges))
        )
        byte_offsets = list(accumulate((span.size for span in ranges), initial=0))
        targets = [
            byte_offsets[-1] * boundary / num_shards
            for boundary in range(1, num_shards)
        ]
        missed_targets = (
            t
            for t in targets
            if abs(byte_offsets[_find_nearest_boundary(byte_offsets, t)] - t)
            > tolerance * byte_offsets[-1] / num_shards
        )
        boundary_ranges = {
            ranges[bisect_left(byte_offsets, target) - 1] for target in missed_targets
        }
        max_group_size = max(
            GROUP_FRACTION * byte_offsets[-1] / num_shards,
            *(span.largest for span in ranges),
        )
        # Also split oversized ranges to avoid skew, since each range is processed by a single task.
        oversized_ranges = {
            span
            for span in ranges
            if span.size
            > byte_offsets[-1] * PROBES_PER_BOUNDARY / 4 / num_initial_probes
        }
        ranges_to_split, probes_per_range = [
            span
            for span in boundary_ranges | oversized_ranges
            if _can_split(span, max_group_size)
        ], PROBES_PER_BOUNDARY
    return ranges


def _can_split(span: _KeyRange, max_group_size: float) -> bool:
    digits = HEX_DIGITS if span.size <= max_group_size else None
    return span.least[:digits] != span.greatest[:digits]


def _compute_range_stats(sizes: DataFrame, probes: Sequence[str]) -> list[_KeyRange]:
    """Compute range statistics in one pass with map-side aggregation, collecting at most one row per probe."""
    stats = sizes.groupBy(_find_range_index(col("key"), probes).alias("number"))
    stats = stats.agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
    ).drop("number")
    return sorted(map(_KeyRange._make, stats.collect()))


def _generate_probes(span: _KeyRange, count: int) -> set[str]:
    """Return evenly spaced keys that split a range on the first sort column where its bounds differ."""
    low, high, digits = int(span.least, 16), int(span.greatest, 16), len(span.least)
    trailing_bits = ((low ^ high).bit_length() - 1) // 64 * 64
    low, high = low >> trailing_bits, high >> trailing_bits
    return {
        f"{high - (high - low) * step // count << trailing_bits:0{digits}X}"
        for step in range(count)
    }


def _find_nearest_boundary(byte_offsets: Sequence[int], target: float) -> int:
    index = bisect_left(byte_offsets, target)
    return (
        index - 1
        if index and target - byte_offsets[index - 1] <= byte_offsets[index] - target
        else index
    )


def _plan_partitions(
    ranges: Sequence[_KeyRange], num_shards: int, partitions_per_shard: int
) -> list[tuple[str, int, int]]:
    """Return each partition's min key, shard and first slot, so that a shard's rows can be numbered in parallel."""
    byte_offsets = list(accumulate((span.size for span in ranges), initial=0))
    row_offsets = list(accumulate((span.rows for span in ranges), initial=0))
    boundaries = [
        _find_nearest_boundary(byte_offsets, byte_offsets[-1] * shard / num_shards)
        for shard in range(num_shards)
    ]
    partitions = {}
    for index, span in enumerate(ranges):
        shard = bisect_right(boundaries, index) - 1
        partition = (
            (byte_offsets[index] - byte_offsets[boundaries[shard]])
            * num_shards
            * partitions_per_shard
            // byte_offsets[-1]
        )
        first_slot = row_offsets[index] - row_offsets[boundaries[shard]]
        partitions.setdefault(
            (shard, min(partition, partitions_per_shard - 1)),
            (span.least, shard, first_slot),
        )
    return list(partitions.values()) or [("", 0, 0)]


def _find_range_index(key: Column, lower_bounds: Sequence[str]) -> Column:
    """Binary search the sorted ``lower_bounds`` for the index of the last bound that is at most ``key``."""
    bounds = _array_literal(lower_bounds, "string")
    steps = _array_literal(
        [1 << power for power in reversed(range(len(lower_bounds).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(get(bounds, acc + step) <= key, acc + step).otherwise(
            acc
        ),
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single string to avoid one JVM call per value."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
