"""Skew-tolerant running totals and ranks.

A window processes each group in a single task, which fails when one patient, hospital or model accounts for a
large share of the rows. Skewed groups are range-partitioned into ordered slices. Each slice computes its own
window, then combines the result with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from wardlake.operators.hot_keys import estimate_splits_per_key
from wardlake.operators.joins import null_safe_join
from wardlake.tasks import get_parallelism
from wardlake.workspace import materialize

# Minimum number of rows for a group to be worth splitting.
MIN_HOT_ROWS = 100_000


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``, and how to combine it with the nullable aggregate of preceding rows."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``, which must not be null."""
    return RunningAggregate(
        value, F.sum, lambda current, preceding: current + coalesce(preceding, lit(0))
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_max_exclusive(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls and excludes the current row."""
    return RunningAggregate(value, F.max, greatest, last_row=-1)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def position() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return total(lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    size_proxy: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and ordered by ``order_by``.

    ``rows`` is read once to detect hot keys and again for the result. If it is expensive to compute, materialize
    it or pass a cheaper DataFrame with a similar key distribution as ``size_proxy``.
    """
    if not keys:
        return with_running_aggregates(
            rows.withColumn("_all", lit(0)), ["_all"], order_by, **aggregates
        ).drop("_all")
    num_splits = estimate_splits_per_key(
        rows if size_proxy is None else size_proxy, keys, MIN_HOT_ROWS
    )
    if num_splits is None:
        return _aggregate_over_window(rows, keys, order_by, aggregates)
    non_skewed = _aggregate_over_window(
        rows.filter(num_splits == 1), keys, order_by, aggregates
    )
    return non_skewed.unionByName(
        _aggregate_over_slices(rows.filter(num_splits > 1), keys, order_by, aggregates)
    )


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                window.rowsBetween(Window.unboundedPreceding, spec.last_row)
            )
            for name, spec in aggregates.items()
        }
    )


def _aggregate_over_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    num_partitions = get_parallelism(rows.sparkSession)
    slices = rows.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both uses.
    slices = materialize(slices)
    slice_key = [*keys, "_slice"]

    slice_aggregates = [
        spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
    ]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = struct(
        *[
            spec.aggregate(name).over(preceding).alias(name)
            for name, spec in aggregates.items()
        ]
    )
    prefixes = (
        slices.groupBy(*slice_key)
        .agg(*slice_aggregates)
        .select(
            *slice_key,
            prefix.alias("_earlier"),
            count("*").over(preceding).alias("_slices_before"),
        )
        .filter("_slices_before > 0")
    )
    # At most one group spans each slice boundary, so fewer than `num_partitions` rows are broadcast.
    joined = null_safe_join(
        _aggregate_over_window(slices, slice_key, order_by, aggregates),
        broadcast(prefixes),
        slice_key,
        "left",
    )
    combined = {
        name: spec.combine(col(name), col(f"_earlier.{name}"))
        for name, spec in aggregates.items()
    }
    return joined.withColumns(combined).drop("_slice", "_earlier", "_slices_before")
