"""Build verified connected components from hash buckets without enumerating every pair in a bucket.

The result is equivalent to verifying every pair that shares a bucket. The algorithm has two steps:

1. Compare each member of a bucket with the pivot, the bucket's minimum node. This is linear in the bucket size and
   usually connects an entire group of near-duplicates.
2. Split buckets whose non-pivot members still span multiple components into bounded-size slices. Each task takes
   a pair of slices and verifies only the pairs that aren't connected yet. Slices of a bucket's largest component
   are never compared with each other.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, max_by

from wardlake.llm.components import connected_components
from wardlake.llm.documents import get_shuffle_partitions
from wardlake.operators.key_filter import bloom_filter_join
from wardlake.workspace import materialize, scratch_scope


class Verifier(Protocol):
    """An exact check that decides whether a candidate pair of nodes is a match."""

    def load(self, nodes: DataFrame) -> DataFrame:
        """Return each given ``node`` with the ``item`` to compare and the item's ``weight``, measured in slices."""

    def accepts(self, left: Column, right: Column) -> Column:
        """Check whether two items match."""

    def comparer(self) -> Callable[[list], Callable[[int, np.ndarray], np.ndarray]]:
        """Return an executor-side factory that builds a match function from a list of items.

        The match function takes an item index and an array of candidate indices, and reports which candidates match.
        """


def find_bucket_components(members: DataFrame, verifier: Verifier) -> DataFrame:
    """Return ``node`` and ``component`` for the nodes connected by verified edges.

    ``members`` has one row per ``bucket`` (long) and ``node`` (long) pair, and is scanned twice.
    """
    with scratch_scope(members.sparkSession) as keep:
        bucket_stats = members.groupBy("bucket").agg(
            F.min("node").alias("pivot"), count("*").alias("size")
        )
        members = materialize(
            bloom_filter_join(
                members, materialize(bucket_stats.filter("size > 1")), ["bucket"]
            )
        )
        items = materialize(verifier.load(members.select("node").distinct()))

        non_pivots = members.filter("node != pivot")
        pivots = items.select(
            col("node").alias("pivot"), col("item").alias("pivot_item")
        )
        candidate_pairs = (
            non_pivots.select("pivot", "node")
            .distinct()
            .join(items, "node")
            .join(pivots, "pivot")
        )
        verified_pairs = candidate_pairs.filter(
            verifier.accepts(col("item"), col("pivot_item"))
        )
        components = connected_components(verified_pairs.select("pivot", "node"))

        remaining = non_pivots.filter("size > 2").join(
            items.join(components, "node", "left"), "node"
        )
        remaining = remaining.withColumn("component", coalesce("component", "node"))
        multi_component_buckets = materialize(_find_multi_component_buckets(remaining))
        if not multi_component_buckets.isEmpty():
            tiles = _replicate_to_tiles(
                remaining.join(multi_component_buckets, "bucket")
            )
            edges = tiles.mapInArrow(
                partial(_link_tiles, verifier.comparer()), "node long, component long"
            )
            components = connected_components(components.unionByName(edges))
        return keep(components)


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their largest (``main``) component and slice counts for it and the rest."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    return (
        component_weights.groupBy("bucket")
        .agg(
            count("*").alias("components"),
            max_by("component", "weight").alias("main"),
            expr("int(max(weight)) + 1 AS main_slices"),
            expr("int(sum(weight) - max(weight)) + 1 AS loose_slices"),
        )
        .filter("components > 1")
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (pair of slices) that needs it, keeping each tile's rows contiguous."""
    sliced = members.selectExpr(
        "bucket",
        "component",
        "item",
        "component != main AS loose",
        "if(component != main, pmod(hash(node), loose_slices), loose_slices + pmod(hash(node), main_slices)) AS own",
        "explode(sequence(0, loose_slices + if(component != main, main_slices, 0) - 1)) AS other",
    )
    tile_id = expr(
        "shiftleft(bigint(least(own, other)), 32) + greatest(own, other) AS tile"
    )
    tiles = sliced.filter("own != other").select(
        "bucket", tile_id, "component", "loose", "item"
    )
    return tiles.repartition(
        get_shuffle_partitions(tiles), "bucket", "tile"
    ).sortWithinPartitions("bucket", "tile")


def _link_tiles(
    comparer: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield the edges of a spanning forest over the components connected by matching pairs."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, tile_rows in groupby(rows, itemgetter(0, 1)):
        _, _, components, outside_main, items = zip(*tile_rows)
        labels = np.array(components)
        unvisited = np.ones(len(items), bool)
        matches = comparer(items)
        edges = []
        for member in np.flatnonzero(outside_main):
            unvisited[member], member_label = False, labels[member]
            candidates = np.flatnonzero(unvisited & (labels != member_label))
            if len(
                matched_labels := np.unique(
                    labels[candidates[matches(member, candidates)]]
                )
            ):
                edges += [(member_label, label) for label in matched_labels]
                labels[np.isin(labels, matched_labels)] = member_label
        if edges:
            yield pa.record_batch(list(np.array(edges).T), ["node", "component"])
