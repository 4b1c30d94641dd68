"""Reports on ``store_listings``, the listing snapshots of an object store that is too large to list on demand."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import inventory, listings
from wardlake.sources.inputs import read_table


def with_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the size in MiB to every listed object.

    Returns one row per object per listing. Sizes are rounded half to even, to one decimal place.
    """
    return inventory.with_size(
        listings.deduplicate_listings(read_table(spark, tables_dir, "store_listings"))
    )


def summarize_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the file count and total size of each container.

    Only each container's latest listing is used; containers with no listing have zero totals. Bytes are summed
    before rounding.
    """
    containers = read_table(spark, tables_dir, "store_containers")
    return inventory.summarize_objects(_latest(spark, tables_dir), containers)


def check_dataset_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check which containers have both dataset files and are ready for analysis.

    Based on its latest listing, each container is ``ready``, ``incomplete`` (a file is missing or empty) or
    ``absent``. Object keys must match exactly.
    """
    containers = read_table(spark, tables_dir, "store_containers")
    return inventory.check_dataset_files(_latest(spark, tables_dir), containers)


def folder_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the file count and size of every folder, at every depth.

    This breaks down each container's storage usage as of its latest listing. A folder's totals include its
    subfolders; ``direct_files`` does not.
    """
    return inventory.compute_folder_usage(_latest(spark, tables_dir))


def largest_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each container's ten largest objects and their share of its total size.

    Uses the latest listing and breaks ties by object key.
    """
    return inventory.get_largest_objects(_latest(spark, tables_dir))


def object_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate object size quantiles for each top-level folder.

    This identifies folders with many small files, using the latest listings of all containers. Counts and maxima
    are exact; each quantile is an observed size with a relative rank error well below 0.1%.
    """
    return inventory.estimate_size_quantiles(_latest(spark, tables_dir))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the objects added, removed or overwritten between consecutive listings.

    Each listing is compared with the same container's previous one. An overwritten object is marked ``resized``, or
    ``rewritten`` if only its modification time changed.
    """
    return listings.diff_listings(read_table(spark, tables_dir, "store_listings"))


def container_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each container's file count and size across consecutive listings.

    Returns one row per listing with its totals. Every listing after a container's first also has the deltas from
    the previous one and the growth rate in ``bytes_per_day``.
    """
    return listings.compute_container_growth(
        read_table(spark, tables_dir, "store_listings")
    )


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.get_latest_inventory(
        read_table(spark, tables_dir, "store_listings")
    )
