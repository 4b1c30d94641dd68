"""Operators on the history of saved object store listings.

A listing is a full snapshot of a container: all rows with the same ``container`` and ``listed_at``. Any row
may be duplicated.

Tables with one row per container or listing are materialized before being joined to the objects. This gives
Spark their actual size, so it can broadcast them if they are small enough and avoid shuffling the objects.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when

from wardlake.functions.names import RAW_FOLDER
from wardlake.operators.inventory import count_and_size_aggregates
from wardlake.schemas import LISTING_KEY, OBJECT_KEY
from wardlake.workspace import materialize

SECONDS_PER_DAY = 86_400


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Return distinct ``container, object_key, listed_at, size_bytes`` rows, one per object per listing."""
    return listings.select(*OBJECT_KEY, "listed_at", "size_bytes").distinct()


def get_latest_inventory(listings: DataFrame) -> DataFrame:
    """Return ``container, object_key, size_bytes`` from each container's latest listing."""
    latest = materialize(
        listings.groupBy("container").agg(F.max("listed_at").alias("listed_at"))
    )
    return (
        listings.join(latest, list(LISTING_KEY), "left_semi")
        .select(*OBJECT_KEY, "size_bytes")
        .distinct()
    )


def compute_container_growth(listings: DataFrame) -> DataFrame:
    """Compute each listing's totals and their change since the container's previous listing."""
    raw_bytes = F.sum(
        when(col("object_key").startswith(RAW_FOLDER), col("size_bytes")).otherwise(0)
    )
    totals = (
        deduplicate_listings(listings)
        .groupBy(*LISTING_KEY)
        .agg(*count_and_size_aggregates(), raw_bytes.alias("raw_bytes"))
    )
    files_delta, bytes_delta, elapsed = (
        col(name) - lag(name).over(_listing_window())
        for name in ("file_count", "total_bytes", "listed_at")
    )
    days = elapsed.cast("decimal(20, 6)").cast("double") / SECONDS_PER_DAY
    return totals.withColumns(
        {
            "files_change": files_delta,
            "bytes_change": bytes_delta,
            "bytes_per_day": bytes_delta / days,
        }
    )


def diff_listings(listings: DataFrame) -> DataFrame:
    """Return the objects ``added``, ``removed``, ``resized`` or ``rewritten`` between consecutive listings."""
    adjacent_listings = (
        listings.select(*LISTING_KEY)
        .distinct()
        .withColumns(
            {
                "before": lag("listed_at").over(_listing_window()),
                "after": lead("listed_at").over(_listing_window()),
            }
        )
    )
    # Each row is the new side of one comparison and the old side of the next. Grouping by object
    # pairs the two sides and deduplicates rows in a single shuffle.
    stacked = listings.join(
        materialize(adjacent_listings), list(LISTING_KEY)
    ).selectExpr(
        *OBJECT_KEY,
        """stack(2, before, listed_at, NULL, NULL, size_bytes, modified_at,
                    listed_at, after, size_bytes, modified_at, NULL, NULL)
           AS (previous_listed_at, listed_at, old_bytes, old_modified, new_bytes, new_modified)""",
    )
    keys = ("container", "listed_at", "object_key", "previous_listed_at")
    aggregates = [
        F.max(name).alias(name)
        for name in ("old_bytes", "old_modified", "new_bytes", "new_modified")
    ]
    pairs = (
        stacked.dropna(subset=["previous_listed_at", "listed_at"])
        .groupBy(*keys)
        .agg(*aggregates)
    )
    change = """CASE WHEN old_bytes IS NULL THEN 'added'
                     WHEN new_bytes IS NULL THEN 'removed'
                     WHEN old_bytes != new_bytes THEN 'resized'
                     WHEN old_modified != new_modified THEN 'rewritten' END"""
    return pairs.selectExpr(
        *keys, f"{change} AS change", "old_bytes", "new_bytes"
    ).dropna(subset="change")


def _listing_window() -> WindowSpec:
    """Return a window over each container's listings in time order. Expects one row per listing."""
    return Window.partitionBy("container").orderBy("listed_at")
