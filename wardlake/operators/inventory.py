"""Inventory reports for an object store.

An inventory has one row per object: ``container, object_key, size_bytes``. It is built by listing the store
directly or from saved listings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    min_by,
    percentile_approx,
    row_number,
    sha2,
    try_divide,
    when,
)

from wardlake.functions.names import DATA_FILE, MAPPING_FILE, RAW_FOLDER
from wardlake.functions.sizes import byte_length, bytes_to_mib
from wardlake.schemas import OBJECT_KEY

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def count_and_size_aggregates() -> list[Column]:
    """Return the ``file_count`` and ``total_bytes`` aggregate expressions for a group of objects."""
    return [count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")]


def with_size(objects: DataFrame) -> DataFrame:
    """Add ``size_mib`` from ``size_bytes``, falling back to the length of ``content`` if that column is absent."""
    if "size_bytes" not in objects.columns:
        objects = objects.withColumn("size_bytes", byte_length("content"))
    return objects.withColumn("size_mib", bytes_to_mib("size_bytes"))


def summarize_objects(inventory: DataFrame, containers: DataFrame) -> DataFrame:
    """Return ``file_count, total_bytes, total_mib`` per container, with zeros for empty containers."""
    totals = inventory.groupBy("container").agg(*count_and_size_aggregates())
    totals = containers.select("container").join(totals, "container", "left").fillna(0)
    return totals.withColumn("total_mib", bytes_to_mib("total_bytes"))


def store_report(inventory: DataFrame, containers: DataFrame) -> DataFrame:
    """Return one row per object, plus a total row per container with a null ``object_key``."""
    objects = inventory.selectExpr(*OBJECT_KEY, "1L AS file_count", "size_bytes")
    totals = summarize_objects(inventory, containers)
    totals = totals.selectExpr("container", "file_count", "total_bytes AS size_bytes")
    return with_size(objects.unionByName(totals, allowMissingColumns=True))


def check_dataset_files(inventory: DataFrame, containers: DataFrame) -> DataFrame:
    """Return each container's status: ``ready`` if both dataset files are non-empty and directly in the raw folder."""
    keys = {
        "data_bytes": RAW_FOLDER + DATA_FILE,
        "mapping_bytes": RAW_FOLDER + MAPPING_FILE,
    }
    sizes = [
        F.max(when(col("object_key") == key, col("size_bytes"))).alias(name)
        for name, key in keys.items()
    ]
    file_sizes = (
        inventory.filter(col("object_key").isin(*keys.values()))
        .groupBy("container")
        .agg(*sizes)
    )
    status = expr("""CASE WHEN data_bytes > 0 AND mapping_bytes > 0 THEN 'ready'
                WHEN data_bytes IS NULL AND mapping_bytes IS NULL THEN 'absent'
                ELSE 'incomplete' END""")
    return (
        containers.select("container")
        .join(file_sizes, "container", "left")
        .withColumn("status", status)
    )


def compute_folder_usage(inventory: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes per folder. An empty folder name denotes the container root."""
    # Pre-aggregate by parent folder so that only folders, not objects, are exploded to their ancestors.
    parent_folder = expr(
        "left(object_key, length(object_key) - length(substring_index(object_key, '/', -1)))"
    )
    leaves = inventory.groupBy("container", parent_folder.alias("leaf")).agg(
        *count_and_size_aggregates()
    )
    ancestors = leaves.withColumn(
        "depth", expr("explode(sequence(0, regexp_count(leaf, '/')))")
    )
    folder = expr("IF(depth = 0, '', concat(substring_index(leaf, '/', depth), '/'))")
    usage = ancestors.withColumn("folder", folder).groupBy(
        "container", "folder", "depth"
    )
    return usage.agg(
        F.sum("file_count").alias("file_count"),
        expr("sum(IF(folder = leaf, file_count, 0))").alias("direct_files"),
        F.sum("total_bytes").alias("total_bytes"),
    ).withColumn("total_mib", bytes_to_mib("total_bytes"))


def get_largest_objects(inventory: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest objects per container, with their ``share`` of its total bytes."""
    # Spark also applies the rank limit before the shuffle, so no task receives all rows of a large container.
    by_size = Window.partitionBy("container").orderBy(desc("size_bytes"), "object_key")
    largest = inventory.withColumn("size_rank", row_number().over(by_size)).filter(
        col("size_rank") <= top_n
    )
    totals = inventory.groupBy("container").agg(*count_and_size_aggregates())
    share = try_divide("size_bytes", "total_bytes").alias("share")
    return with_size(largest.join(totals, "container")).select(
        "container", "size_rank", "object_key", "size_bytes", "size_mib", share
    )


def estimate_size_quantiles(inventory: DataFrame) -> DataFrame:
    """Return the object count, max size and approximate size quantiles per top-level folder, across containers."""
    top_folder = expr("left(object_key, instr(object_key, '/'))").alias("top_folder")
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "size_bytes",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return inventory.groupBy(top_folder).agg(
        count("*").alias("objects"),
        F.max("size_bytes").alias("max_bytes"),
        *[
            estimates[i].alias(f"p{percentile}_bytes")
            for i, percentile in enumerate(percentiles)
        ],
    )


def find_duplicate_contents(objects: DataFrame) -> DataFrame:
    """Find non-empty content that is stored more than once, and the bytes used by the redundant copies.

    Content is hashed map-side, so only the digests are shuffled.
    """
    hashed = objects.select(
        *OBJECT_KEY,
        sha2("content", 256).alias("sha256"),
        byte_length("content").alias("size_bytes"),
    )
    per_container = (
        hashed.filter("size_bytes > 0")
        .groupBy("sha256", "size_bytes", "container")
        .agg(count("*").alias("copies"), F.min("object_key").alias("first_key"))
    )
    per_digest = per_container.groupBy("sha256", "size_bytes").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("containers"),
        (col("size_bytes") * (F.sum("copies") - 1)).alias("redundant_bytes"),
        F.min("container").alias("first_container"),
        min_by("first_key", "container").alias("first_key"),
    )
    return per_digest.filter("copies > 1")
