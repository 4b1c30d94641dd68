"""Jobs that write to, merge into and list a copy of ``stored_objects``."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import inventory, uploads
from wardlake.schemas import OBJECT_KEY, UPLOAD_ORDER
from wardlake.sources import objects
from wardlake.sources.inputs import read_table, create_store_from_snapshot
from wardlake.sources.tables import Output
from wardlake.workspace import materialize


def write_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pending uploads to the store under their exact keys, and return one receipt per key.

    If a key has several uploads, the last one from the latest run is written. A receipt's size and digest are read
    back from the store; an invalid container or an unsafe key produces an ``error`` instead.
    """
    pending = read_table(spark, tables_dir, "pending_uploads")
    return objects.write_objects(
        pending, create_store_from_snapshot(spark, tables_dir)
    ).drop("message")


def upsert_objects(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the pending uploads into the stored objects, and write them with their contents to the ``objects`` table.

    The last upload to a key wins, and no key is deleted. Returns one row per key, with an ``action`` of ``kept``,
    ``inserted`` or ``replaced``.
    """
    merged = uploads.upsert_objects(
        read_table(spark, tables_dir, "pending_uploads"),
        read_table(spark, tables_dir, "stored_objects"),
    )
    stored = Output(spark, output_dir).write("objects", uploads.with_digest(merged))
    return stored.select(*OBJECT_KEY, "action", *UPLOAD_ORDER, "size_bytes", "md5")


def list_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the key and size of every object directly from the store, without reading contents.

    Empty objects, dotfiles and objects with unusual names are all listed under their exact keys.
    """
    store = create_store_from_snapshot(spark, tables_dir, empty_containers=True)
    return objects.list_objects(objects.list_containers(spark, store), store)


def report_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the size of every object, and each container's file count and total size.

    A container's total is the row with a null ``object_key``, and an empty container has only that row. A container
    that can't be listed fails the job, so that it is never mistaken for an empty one.
    """
    store = create_store_from_snapshot(spark, tables_dir, empty_containers=True)
    containers = materialize(objects.list_containers(spark, store))
    return inventory.store_report(objects.list_objects(containers, store), containers)


def redundant_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find content duplicated by reruns and mirrors, and compute the wasted bytes.

    Returns one row per group of identical non-empty objects, including the location of the first copy.
    """
    return inventory.find_duplicate_contents(
        read_table(spark, tables_dir, "stored_objects")
    )
