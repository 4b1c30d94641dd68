"""Helpers for inspecting the executed plan of a DataFrame that has just been collected."""

import re


def count_scanned_rows(df):
    return _sum_metric(df, "Scan parquet", "numOutputRows")


def get_shuffle_bytes(df):
    return _sum_metric(df, "Exchange", "dataSize")


def count_rows_shuffled_by(df, column):
    """Count the rows written by shuffles that hash-partition on this column alone."""
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    exchanges = (
        node
        for node in nodes
        if re.match(rf"Exchange hashpartitioning\({column}#\w+, \d+\)", node.toString())
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def get_broadcast_columns(df):
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return {
        name
        for node in nodes
        if node.nodeName() == "BroadcastExchange"
        for name in node.schema().fieldNames()
    }


def _sum_metric(df, node_prefix, metric):
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    )


def _walk_plan(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
