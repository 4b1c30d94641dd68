"""Helpers for running per-row I/O and ZIP decoding inside Spark tasks, since Spark has no built-ins for them."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from itertools import chain, islice, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardlake.session import is_local, get_unset_settings, overridden

# A task flushes its output batch once it reaches either limit (strings are measured in characters). A worker holds
# several copies of a batch at a time and doesn't release that memory.
BATCH_ROWS = 10_000
BATCH_BYTES = 2 << 20


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: one per core or, on a cluster, the shuffle partition count if that is higher."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Evenly repartition rows that are small but expensive to process, such as URLs and object keys.

    Adaptive query execution sizes partitions by bytes and would coalesce such rows into a few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession))


def widen(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer. Larger scans are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str] = (),
    threads: int = 1,
) -> DataFrame:
    """Call ``func`` with each row's ``input_cols`` and emit one row for every tuple it yields.

    The result has the ``keep`` columns followed by the columns declared in ``output_ddl``. Each task runs up to
    ``threads`` calls concurrently, which helps when they are network-bound.
    """
    output_schema = StructType.fromDDL(output_ddl)
    result_schema = StructType(
        [df.schema[name] for name in keep] + output_schema.fields
    )
    names = result_schema.names
    types = [to_arrow_type(field.dataType) for field in output_schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Convert lazily, so each value is only copied out of the batch when needed.
            row_args = zip(
                *[
                    (value.as_py() for value in batch.column(name))
                    for name in input_cols
                ]
            )
            results = (
                starmap(func, row_args)
                if threads == 1
                else _map_with_prefetch(func, row_args, threads)
            )
            for input_indices, rows in _batch_results(results):
                passthrough_arrays = [
                    batch.column(name).take(input_indices) for name in keep
                ]
                output_arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*rows), types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + output_arrays, names
                )

    # Catalyst can't prune columns through a Python stage, so select only the required ones.
    return df.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        map_batches, result_schema
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batch size for a ``flat_map`` over file contents or long lists.

    Spark's default batch size suits small rows. With file contents, it costs each worker hundreds of megabytes.
    A row that exceeds the limit is still passed whole.
    """
    return overridden(
        spark,
        get_unset_settings(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
        ),
    )


def for_each(df: DataFrame, action: Callable[..., object], threads: int = 1) -> None:
    """Eagerly call ``action`` with each row's values. Tasks may be retried, so it must be idempotent."""

    def run_action(*values: object) -> tuple:
        action(*values)
        return ()

    with small_arrow_batches(df.sparkSession):
        flat_map(df, run_action, df.columns, "unused int", threads=threads).write.save(
            format="noop", mode="append"
        )


def _map_with_prefetch(
    func: Callable[..., Iterable[tuple]], row_args: Iterable[tuple], threads: int
) -> Iterator[Iterable]:
    """Yield each call's result in input order, prefetching only the first rows of a few calls to bound memory use."""

    def prefetch(args: tuple) -> Iterable[tuple]:
        rows = iter(func(*args))
        return chain(list(islice(rows, BATCH_ROWS)), rows)

    with ThreadPoolExecutor(threads) as pool:
        futures = deque()
        for args in row_args:
            futures.append(pool.submit(prefetch, args))
            if len(futures) > 2 * threads:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def _batch_results(
    results: Iterable[Iterable[tuple]],
) -> Iterator[tuple[list[int], list[tuple]]]:
    """Group output rows into size-bounded batches, along with the index of the input row that produced each one."""
    input_indices, rows, size = [], [], 0
    for input_index, result in enumerate(results):
        for row in result:
            input_indices.append(input_index)
            rows.append(row)
            size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
            if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield input_indices, rows
                input_indices, rows, size = [], [], 0
    if rows:
        yield input_indices, rows
