"""Readers for the input tables, which are stored in a single directory.

Each is a Parquet file or directory named ``<name>.parquet``, or a table named ``<name>`` written there by
another job in this library.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.schemas import TABLE_SCHEMAS
from wardlake.sources.objects import restore_store
from wardlake.sources.origins import RecordedOrigin
from wardlake.sources.store import ObjectStore
from wardlake.sources.tables import Output, Table
from wardlake.tasks import get_parallelism, widen
from wardlake.workspace import unique_dir_path

# Input bytes per task in a micro-batch. Limits the batch size while a stream processes a backlog.
BATCH_BYTES_PER_TASK = 128 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if (upstream_output := Output(spark, tables_dir)).table(name).exists():
        return upstream_output.read(name).to(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from plain Parquet, or only the accepted requests from a manifest written by this library."""
    table = Table(spark, path)
    if not table.exists():
        return spark.read.parquet(path)
    requests = table.read()
    return (
        requests.filter("status = 'accepted'")
        if "status" in requests.columns
        else requests
    )


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream ``<name>.parquet`` with its declared schema: a single file, or a directory's existing and new files."""
    # The braces make the path a glob pattern. A plain path would have to be a directory.
    return read_file_stream(
        spark, f"{tables_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
    )


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files as they arrive, in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", get_parallelism(spark) * BATCH_BYTES_PER_TASK
    )
    # By default, Spark skips files that are more than a week older than the latest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def load_recorded_origin(spark: SparkSession, tables_dir: str) -> RecordedOrigin:
    """Return an origin that replays the responses in ``origin_responses``."""
    return RecordedOrigin(read_table(spark, tables_dir, "origin_responses"))


def create_store_from_snapshot(
    spark: SparkSession, tables_dir: str, empty_containers: bool = False
) -> ObjectStore:
    """Create a new store from ``stored_objects``, optionally including every container in ``store_containers``."""
    containers = (
        read_table(spark, tables_dir, "store_containers") if empty_containers else None
    )
    objects = widen(read_table(spark, tables_dir, "stored_objects"))
    return restore_store(objects, containers, unique_dir_path(spark, "store"))
