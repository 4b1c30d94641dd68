"""Connected components of arbitrary graphs using distributed union-find."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from wardlake.operators.joins import join_aggregate
from wardlake.workspace import materialize, scratch_scope

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, which has two non-null long columns.

    A component's ID is an arbitrary one of its nodes. Edges are partitioned evenly, regardless of their nodes, and
    each task runs union-find on its partition. Each node is then assigned to one of its local components. Local
    components that share a node form a contracted graph, which is solved recursively. The assignment uses a hash
    salted with the recursion level, so even a long chain shrinks by a constant factor at each level.
    """

    def find_components(edges: DataFrame, level: int) -> DataFrame:
        edges = materialize(edges)
        num_tasks = max(1, math.ceil(edges.count() / links_per_task))
        local_components = edges.repartition(num_tasks).mapInArrow(
            _union_find_partition, "node long, component long"
        )
        if num_tasks == 1:
            return local_components
        local_components = materialize(local_components)
        min_hash_component = min_by("component", xxhash64("component", lit(level)))
        assignments = materialize(
            local_components.groupBy("node").agg(min_hash_component.alias("chosen"))
        )
        overlaps = local_components.join(assignments, "node").join(
            assignments.toDF("component", "other"), "component"
        )
        merged = find_components(
            overlaps.filter("chosen != other").select("chosen", "other").distinct(),
            level + 1,
        )
        resolved = assignments.join(
            merged.toDF("chosen", "component"), "chosen", "left"
        )
        return materialize(
            resolved.select("node", coalesce("component", "chosen").alias("component"))
        )

    with scratch_scope(edges.sparkSession) as keep:
        return keep(find_components(edges, 0))


def with_component_min(
    nodes: DataFrame, components: DataFrame, value_col: str
) -> DataFrame:
    """Add ``least``, the minimum of ``value_col`` in each ``node``'s component. Isolated nodes are singletons."""
    joined = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_mins = joined.groupBy("component").agg(F.min(value_col).alias("least"))
    return join_aggregate(joined, component_mins, ["component"]).drop("component")


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory, returning the distinct nodes and the minimum node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents, (left, right) = np.arange(len(nodes)), np.split(node_indices, 2)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return nodes, nodes[parents]


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        left, right = (
            column.to_numpy()
            for column in pa.Table.from_batches(partition_batches).columns
        )
        yield pa.record_batch(list(union_find(left, right)), ["node", "component"])
