"""Join helpers for nullable or skewed keys.

Adaptive query execution (AQE) handles skew in ordinary joins automatically. These helpers cover the two cases
it misses: a join with an aggregate, and a fan-out join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence

from wardlake.operators.hot_keys import estimate_splits_per_key

# Minimum number of left-side rows for a key to be worth salting.
MIN_SALTED_ROWS = 1_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner and left-sided join types."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with an aggregate that was grouped by the same ``keys``.

    By default Spark reuses the aggregate's partitioning, which prevents skew splitting. Rebalancing costs a
    shuffle of the small side, but lets Spark split a hot key's rows across tasks.
    """
    return rows.join(aggregate.hint("rebalance"), list(keys), how)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Perform a fan-out inner join, salting the hot keys of ``left`` to spread them across tasks.

    Spark detects skew by input size, so it misses keys that have little input but produce most of the output.
    For these keys, left rows are salted with a hash of the ``spread_by`` columns and right rows are replicated
    for each salt value.
    """
    num_salts = estimate_splits_per_key(left, [key], MIN_SALTED_ROWS)
    if num_salts is None:
        return left.join(right, key)
    left = left.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    # Broadcasting the left side would keep all salts of a key in the task that read its right rows.
    return left.join(right.hint("merge"), [key, "_salt"]).drop("_salt")
