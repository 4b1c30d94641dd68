"""Skew detection: find hot keys with more rows than a single task should process."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardlake.tasks import get_parallelism

logger = logging.getLogger(__name__)

BUCKETS_PER_TASK = 16

# Size of a hot key's splits as a fraction of a task's rows. Kept small so that two can share a partition cheaply.
SPLIT_SIZE_FRACTION = 0.25


def estimate_splits_per_key(
    df: DataFrame, keys: Sequence[str], min_hot_rows: int
) -> Column | None:
    """Return an expression over ``keys`` giving the number of splits for each key, or None if no key is hot.

    Rows are counted eagerly in a fixed number of hash buckets, so the collected result doesn't grow with the
    data. A key that shares a bucket with a hot key is also treated as hot, which is harmless.
    """
    num_tasks = get_parallelism(df.sparkSession)
    bucket_expr = (
        f"int(pmod(xxhash64({', '.join(keys)}), {num_tasks * BUCKETS_PER_TASK}))"
    )
    bucket_sizes = dict(df.groupBy(expr(bucket_expr)).count().collect())
    threshold = max(min_hot_rows, sum(bucket_sizes.values()) / num_tasks)
    splits_by_bucket = {
        bucket: math.ceil(size / threshold / SPLIT_SIZE_FRACTION)
        for bucket, size in bucket_sizes.items()
        if size > threshold
    }
    if not splits_by_bucket:
        return None
    logger.info(
        "sharing out about %d hot values of %s", len(splits_by_bucket), ", ".join(keys)
    )
    map_entries = ", ".join(
        f"{bucket}, {num_splits}" for bucket, num_splits in splits_by_bucket.items()
    )
    return expr(f"coalesce(try_element_at(map({map_entries}), {bucket_expr}), 1)")
