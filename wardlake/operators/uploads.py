"""Assign object keys to archive members and upsert uploads into the objects table (last write wins)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, md5

from wardlake.functions.names import RAW_FOLDER
from wardlake.functions.sizes import byte_length
from wardlake.operators.key_filter import bloom_filter_anti_join
from wardlake.operators.latest import get_latest_per_key
from wardlake.schemas import OBJECT_KEY, UPLOAD_ORDER


def with_object_key(members: DataFrame, prefix: str = RAW_FOLDER) -> DataFrame:
    """Add ``object_key``: the prefix followed by the member's full ``name``, including subfolders."""
    return members.withColumn("object_key", concat(lit(prefix), "name"))


def with_digest(objects: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``md5`` of the ``content`` column."""
    return objects.withColumns(
        {"size_bytes": byte_length("content"), "md5": md5("content")}
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per object key. Runs before every write because parallel writes are unordered."""
    return get_latest_per_key(
        uploads.select(*OBJECT_KEY, *UPLOAD_ORDER, "content"), OBJECT_KEY, UPLOAD_ORDER
    )


def upsert_objects(uploads: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert the latest upload per key into a table of objects, leaving all other objects unchanged.

    ``action`` is ``kept``, ``inserted`` or ``replaced``. Objects with no matching upload pass through
    without a shuffle.
    """
    join_keys = list(OBJECT_KEY)
    existing_keys = existing.select(*join_keys, lit("replaced").alias("action"))
    upserted = (
        get_latest_uploads(uploads)
        .join(existing_keys, join_keys, "left")
        .fillna({"action": "inserted"})
    )
    unchanged = bloom_filter_anti_join(
        existing, uploads.select(*join_keys).distinct(), join_keys
    )
    unchanged = unchanged.select(*join_keys, "content", lit("kept").alias("action"))
    return upserted.unionByName(unchanged, allowMissingColumns=True)
