"""Deduplication by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

Both operators shuffle at most one row per key per task, regardless of how many rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Spark applies the rank limit within each task before the shuffle."""
    ordering = ", ".join(f"{name} DESC" for name in order_by)
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering}) AS _recency",
    )
    return ranked.filter("_recency = 1").drop("_recency")


def get_latest_with_count(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_name: str
) -> DataFrame:
    """Return the latest row per key, along with the key's row count."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS _latest"
    )
    return (
        rows.groupBy(*keys)
        .agg(latest, count("*").alias(count_name))
        .select(*keys, "_latest.*", count_name)
    )
