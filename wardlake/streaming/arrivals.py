"""Stateful deduplication of streaming DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct


def deduplicate_stream(
    stream_df: DataFrame, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    If ``order_cols`` is given, the remaining columns form the key, and a row is emitted only if it is greater by
    ``order_cols`` than all rows seen so far for that key. The state holds only one row per key.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them map-side.
    The aggregation emits a row in every batch that contains it, so its output is filtered to the first occurrence.
    """
    key_cols = [name for name in stream_df.columns if name not in order_cols]
    sort_key = struct(*order_cols, (-col("_batch")).alias("_earliness"))
    return (
        stream_df.withColumn(
            "_batch", arrow_udf(_get_batch_id, "bigint").asNondeterministic()(lit(True))
        )
        .groupBy(*key_cols)
        .agg(F.max(sort_key).alias("_first"), F.max("_batch").alias("_batch"))
        .filter("_first._earliness = -_batch")
        .select(
            *(
                f"_first.{name}" if name in order_cols else name
                for name in stream_df.columns
            )
        )
    )


def _get_batch_id(rows: pa.Array) -> pa.Array:
    """Return the batch ID for each row. Spark exposes it as a task property but has no SQL function for it."""
    return pa.repeat(
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
    )
