"""Find near-duplicate embeddings with an exact epsilon grid order join.

Unit vectors with cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2t)`` apart, as are their
projections onto any orthonormal axes. Vectors are projected onto their leading principal axes and sorted by cell in a
grid of cell width ``epsilon``. Every interval of the sorted sequence has a bounding box. A pair of intervals is pruned
if their boxes are more than ``epsilon`` apart; otherwise their subintervals are joined recursively. Spark recurses
from whole groups down to blocks of bounded size, and tasks continue from block pairs down to a matrix product.

Each interval also has a bounding ball in the original space. If the maximum distance between two balls is within
``epsilon``, all pairs across them are linked and can be counted without comparison. The cost of a dense cluster of
near-duplicates is therefore linear in its size.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from wardlake.llm.batches import concat_ranges
from wardlake.llm.components import connected_components, with_component_min, union_find
from wardlake.llm.documents import get_shuffle_partitions
from wardlake.operators.joins import join_aggregate
from wardlake.operators.running import position, with_running_aggregates
from wardlake.workspace import materialize, scratch_scope

GRID_AXES = 8
# Fit the axes on at most this many leading dimensions. This caps the covariance matrix size without losing links.
FITTED_COMPONENTS = 1024
PARTS_PER_INTERVAL = 16
LEAF_VECTORS = 256
# Margin added to epsilon when pruning bounding boxes, so that rounding errors cannot drop a link.
DISTANCE_TOLERANCE = 1e-6

# Per-interval metadata: bounding box, bounding ball, row count and a representative node.
_BOUNDS_SCHEMA = "low array<double>, high array<double>, centre array<double>, radius double, rows long, node long"
_BLOCKS_SCHEMA = (
    f"group long, {_BOUNDS_SCHEMA}, nodes array<long>, copies array<long>, units binary"
)


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    block_size: int = 1024,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same non-null value in the column ``within``, the same dimension, and a
    double-precision cosine similarity of at least ``threshold``. ``n_links`` counts a row's direct links.
    ``component_id`` is the minimum id in its connected component, and ``kept`` is true if that is the row's own id.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Rows with null or
    duplicate ids are processed like any other. Each task joins blocks of at most ``block_size`` distinct vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    epsilon = math.sqrt(2 - 2 * threshold)
    label = vectors[within] if within else lit(0)
    df = vectors.select(
        "vec_id",
        label.alias("label"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    is_valid = expr(
        f"coalesce(label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0), false)"
    )

    with scratch_scope(vectors.sparkSession) as persist_result:
        # Collapse exact duplicates into a single node.
        nodes = (
            df.filter(is_valid)
            .groupBy("label", "vector")
            .agg(count("*").alias("copies"))
        )
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
        axes = _compute_principal_axes(nodes)
        blocks = _build_blocks(nodes, axes, epsilon, block_size)
        levels = _build_interval_levels(blocks)
        candidate_pairs, fully_linked_pairs = _self_join_levels(levels, epsilon)
        compare_blocks = partial(_join_blocks, axes, threshold)
        compared_df = _with_vectors(candidate_pairs, blocks).mapInArrow(
            compare_blocks, "node long, root long, links long"
        )
        edges = materialize(
            compared_df.unionByName(
                _count_fully_linked(fully_linked_pairs, levels, blocks)
            )
        )

        components = connected_components(edges.select("node", "root").distinct())
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        members = materialize(
            df.filter(is_valid)
            .join(nodes, ["label", "vector"])
            .select("vec_id", "node", "copies")
        )
        clustered_df = with_component_min(members, components, "vec_id")
        clustered_df = join_aggregate(clustered_df, link_counts, ["node"], "left")
        clustered_df = clustered_df.selectExpr(
            "vec_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "least AS component_id",
        )
        invalid_df = df.filter(~is_valid).selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return persist_result(
            clustered_df.unionByName(invalid_df).withColumn(
                "kept", expr("vec_id <=> component_id")
            )
        )


def _compute_principal_axes(nodes: DataFrame) -> np.ndarray:
    """Return the unit vectors' leading principal axes as columns. Only aggregated moments reach the driver."""
    num_dims = min(FITTED_COMPONENTS, nodes.agg(F.max(size("vector"))).first()[0] or 1)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_dims + 1, num_dims + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_to_unit_matrix(batch["vector"], num_dims), np.ones(len(batch))]
            )
            sums += augmented.T @ augmented
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [flat_indices, sums.ravel()[flat_indices]], ["cell", "value"]
        )

    partial_sums = nodes.select("vector").mapInArrow(
        sum_moments, "cell long, value double"
    )
    flat_indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    sums = np.zeros((num_dims + 1, num_dims + 1))
    sums.flat[flat_indices.to_numpy()] = values.to_numpy()
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        1, sums[-1, -1]
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :GRID_AXES]


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors and return their flattened values and start offsets."""
    values = vectors.flatten().to_numpy()
    offsets = vectors.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    lengths = np.diff(offsets)
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths),
        starts,
    )


def _to_unit_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """Return the normalized vectors as a matrix, truncated or zero-padded to ``num_dims`` columns."""
    values, starts = _normalize_vectors(vectors)
    lengths = np.minimum(vectors.value_lengths().to_numpy(), num_dims)
    matrix = np.zeros((len(vectors), num_dims))
    matrix[np.arange(num_dims) < lengths[:, None]] = values[
        concat_ranges(starts, starts + lengths)
    ]
    return matrix


def _build_blocks(
    nodes: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Sort each group's vectors in grid order and split them into blocks with bounds and increasing ids."""

    def compute_grid_cells(vectors: pa.Array) -> pa.Array:
        grid = np.floor(
            _to_unit_matrix(vectors, len(axes)) @ axes / (epsilon + DISTANCE_TOLERANCE)
        ).astype(np.int32)
        return pa.FixedSizeListArray.from_arrays(grid.ravel(), axes.shape[1]).cast(
            pa.list_(pa.int32())
        )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            values, starts = _normalize_vectors(batch["vector"])
            return zip(
                *(batch[name].to_numpy() for name in ("group", "node", "copies")),
                np.split(values, starts[1:]),
            )

        for group, rows in groupby(
            (row for batch in batches for row in iter_rows(batch)), itemgetter(0)
        ):
            while block := list(islice(rows, block_size)):
                _, node_ids, copies, unit_vectors = map(np.array, zip(*block))
                points = _project(unit_vectors, axes)
                centre = unit_vectors.mean(axis=0)
                bounds = [
                    points.min(axis=0),
                    points.max(axis=0),
                    centre,
                    np.linalg.norm(unit_vectors - centre, axis=1).max(),
                ]
                row = [
                    group,
                    *bounds,
                    copies.sum(),
                    node_ids[0],
                    node_ids,
                    copies,
                    unit_vectors.tobytes(),
                ]
                yield pa.record_batch(
                    [[value] for value in row],
                    [field.split()[0] for field in _BLOCKS_SCHEMA.split(",")],
                )

    nodes_with_length = nodes.withColumn("length", size("vector"))
    groups = materialize(
        nodes_with_length.groupBy("label", "length").agg(F.min("node").alias("group"))
    )
    grid_df = nodes_with_length.join(groups, ["label", "length"]).withColumn(
        "cells", arrow_udf(compute_grid_cells, "array<int>")("vector")
    )
    sort_cols = ["group", "cells", "node"]
    sorted_df = (
        grid_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("group", "node", "copies", "vector")
    )
    return materialize(
        sorted_df.mapInArrow(split_into_blocks, _BLOCKS_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def _euclidean_distance_sql(left: str, right: str) -> str:
    return f"sqrt(aggregate(zip_with({left}, {right}, (a, b) -> (a - b) * (a - b)), 0D, (sum, square) -> sum + square))"


def _group_by_parent_interval(level_df: DataFrame) -> DataFrame:
    """Group a level's intervals by parent interval ``number``, collecting the children into ``parts``."""
    parent = expr(f"number DIV {PARTS_PER_INTERVAL} AS number")
    return level_df.groupBy("group", parent).agg(
        collect_list(struct(*level_df.columns)).alias("parts")
    )


def _build_interval_levels(blocks: DataFrame) -> list[DataFrame]:
    """Compute interval bounds per level, from single blocks up to whole groups, numbered from 0 within each group."""
    numbered_df = with_running_aggregates(
        blocks.drop("nodes", "copies", "units"), ["group"], ["block"], number=position()
    )
    levels = [materialize(numbered_df.withColumn("number", col("number") - 1))]
    max_number = levels[0].agg(F.max("number")).first()[0]
    while max_number:
        parent_level = _group_by_parent_interval(levels[-1]).selectExpr(
            "group",
            "number",
            "aggregate(parts.low, parts[0].low, (one, other) -> zip_with(one, other, (a, b) -> least(a, b))) low",
            "aggregate(parts.high, parts[0].high, (one, other) -> zip_with(one, other, (a, b) -> greatest(a, b))) high",
            "parts[0].centre AS centre",
            f"array_max(transform(parts, part -> part.radius + {_euclidean_distance_sql('part.centre', 'parts[0].centre')})) radius",
            "aggregate(parts.rows, 0L, (sum, rows) -> sum + rows) AS rows",
            "parts[0].node AS node",
        )
        levels.append(materialize(parent_level))
        max_number //= PARTS_PER_INTERVAL
    return levels


def _self_join_levels(
    levels: list[DataFrame], epsilon: float
) -> tuple[DataFrame, DataFrame]:
    """Self-join each group level by level, keeping only pairs with ``left.number <= right.number``.

    Return the candidate block pairs to compare, and the fully linked interval pairs from every ``level``.
    """
    gaps = "transform(left.low, (low, axis) -> greatest(0D, low - right.high[axis], right.low[axis] - left.high[axis]))"
    within_epsilon = f"aggregate({gaps}, 0D, (sum, gap) -> sum + gap * gap) <= {(epsilon + DISTANCE_TOLERANCE) ** 2}D"
    max_centre_dist = f"{epsilon - DISTANCE_TOLERANCE}D - left.radius - right.radius"
    all_linked = expr(
        f"{max_centre_dist} >= 0 AND {max_centre_dist} >= {_euclidean_distance_sql('left.centre', 'right.centre')}"
    )
    without_centres = {
        side: col(side).dropFields("centre") for side in ("left", "right")
    }

    pairs = levels[-1].select(
        "group", struct("*").alias("left"), struct("*").alias("right")
    )
    fully_linked_dfs = []
    for level in reversed(range(len(levels))):
        pairs = pairs.filter(
            f"left.number <= right.number AND {within_epsilon}"
        ).withColumn("all_linked", all_linked)
        pairs = materialize(pairs.withColumns(without_centres))
        side_exprs = (
            f"struct({side}.number, {side}.rows, {side}.node) AS {side}"
            for side in ("left", "right")
        )
        fully_linked_dfs.append(
            pairs.filter("all_linked").selectExpr(
                "group", f"{level} AS level", *side_exprs
            )
        )
        pairs = pairs.filter("NOT all_linked")
        for side in ("left", "right") if level else ():
            pairs = pairs.withColumn("number", col(side).number).join(
                _group_by_parent_interval(levels[level - 1]), ["group", "number"]
            )
            pairs = pairs.withColumn(side, explode("parts")).drop("number", "parts")
    return pairs.selectExpr("left.block AS left", "right.block AS right"), reduce(
        DataFrame.union, fully_linked_dfs
    )


def _count_fully_linked(
    pairs: DataFrame, levels: list[DataFrame], blocks: DataFrame
) -> DataFrame:
    """Count links per node and level for fully linked interval pairs, in the output format of ``_join_blocks``."""
    reversed_pairs = pairs.filter("left.number != right.number").select(
        "group", "level", "right", "left"
    )
    by_interval = pairs.union(reversed_pairs).groupBy(
        "group", "level", "left.number", col("left.node").alias("root")
    )
    interval_links = by_interval.agg(
        expr("sum(right.rows) AS reached"),
        expr("bool_or(left.number = right.number) AS itself"),
    )
    ancestor_exprs = [
        f"struct({n} AS level, number DIV {PARTS_PER_INTERVAL**n} AS number)"
        for n in range(len(levels))
    ]
    block_ancestors = levels[0].selectExpr(
        "group", "block", f"inline(array({', '.join(ancestor_exprs)}))"
    )
    linked_blocks = join_aggregate(
        block_ancestors, interval_links, ["group", "level", "number"]
    ).join(blocks, "block")
    members = linked_blocks.selectExpr(
        "root",
        "reached",
        "itself",
        "inline(arrays_zip(nodes, copies)) AS (node, copies)",
    )
    link_counts = members.selectExpr(
        "node", "root", "reached - IF(itself, copies, 0) AS links"
    )
    return link_counts.union(pairs.selectExpr("left.node", "right.node", "0L"))


def _with_vectors(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        block_vectors = blocks.selectExpr(
            f"block AS {side}", f"struct(nodes, copies, units) AS {side}_block"
        )
        # Pairs are tiny but expensive to process, so pin the partition count to stop AQE from coalescing them.
        pairs = pairs.repartition(get_shuffle_partitions(pairs), side).join(
            block_vectors.hint("merge"), side
        )
    return pairs.selectExpr("left = right AS same", "left_block", "right_block")


def _project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]


def _join_blocks(
    axes: np.ndarray, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield every linked node with its union-find root and the number of rows it links to."""
    for batch in batches:
        for is_self_join, left, right in zip(
            batch["same"].to_pylist(), batch["left_block"], batch["right_block"]
        ):
            sides = [left] if is_self_join else [left, right]
            nodes, copies = (
                np.concatenate([side[name].values for side in sides])
                for name in ("nodes", "copies")
            )
            unit_vectors = np.concatenate(
                [np.frombuffer(side["units"].as_buffer()) for side in sides]
            ).reshape(len(nodes), -1)
            left_slice = slice(0, len(left["nodes"]))
            right_slice = slice(len(nodes) - len(right["nodes"]), len(nodes))
            if edges := list(
                _join_intervals(
                    unit_vectors,
                    _project(unit_vectors, axes),
                    threshold,
                    left_slice,
                    right_slice,
                )
            ):
                src, dst = np.concatenate(edges, axis=1)
                link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
                    dst, copies[src], len(nodes)
                )
                linked_idx, roots = union_find(src, dst)
                columns = [
                    nodes[linked_idx],
                    nodes[roots],
                    link_counts[linked_idx].astype(np.int64),
                ]
                yield pa.record_batch(columns, ["node", "root", "links"])


def _join_intervals(
    unit_vectors: np.ndarray,
    points: np.ndarray,
    threshold: float,
    left: slice,
    right: slice,
) -> Iterator[np.ndarray]:
    """Yield the linked index pairs ``(i, j)`` with ``i`` in ``left``, ``j`` in ``right`` and ``i < j``."""
    left_points = points[left]
    right_points = points[right]
    gaps = np.maximum(
        0,
        np.maximum(
            left_points.min(axis=0) - right_points.max(axis=0),
            right_points.min(axis=0) - left_points.max(axis=0),
        ),
    )
    if (
        left.start >= right.stop
        or np.linalg.norm(gaps) > math.sqrt(2 - 2 * threshold) + DISTANCE_TOLERANCE
    ):
        return
    if max(len(left_points), len(right_points)) <= LEAF_VECTORS:
        pairs = np.argwhere(
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        ).T + [[left.start], [right.start]]
        if (is_ordered := pairs[0] < pairs[1]).any():
            yield pairs[:, is_ordered]
    elif len(left_points) >= len(right_points):
        for half in _split_interval(left):
            yield from _join_intervals(unit_vectors, points, threshold, half, right)
    else:
        for half in _split_interval(right):
            yield from _join_intervals(unit_vectors, points, threshold, left, half)


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)
