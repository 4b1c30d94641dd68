"""Jobs that inspect the HTTP responses and archives recorded in ``origin_responses``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardlake.functions.names import is_directory
from wardlake.operators import archives, redirects, uploads
from wardlake.sources.inputs import read_table
from wardlake.sources.origins import get_served_bodies
from wardlake.sources.tables import Output


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each URL's redirect chain to find moved datasets, dead links and redirect loops.

    Returns one row per recorded URL. Like an HTTP client, it abandons chains of more than 30 redirects.
    """
    return redirects.resolve_redirects(
        read_table(spark, tables_dir, "origin_responses")
    )


def list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each archive's entries in order, with the target object key of each file.

    Only the central directory is read, so corrupt and unsafe entries are included. Directory entries are flagged
    and have a null key. An unreadable response body produces no rows.
    """
    entries = archives.list_entries(_read_served_bodies(spark, tables_dir)).withColumn(
        "is_directory", is_directory("name")
    )
    entries_with_keys = uploads.with_object_key(entries)
    return entries_with_keys.withColumn(
        "object_key", when(~col("is_directory"), col("object_key"))
    )


def count_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the entries and files in each readable archive.

    Directories and duplicate names count as entries, so the entry count can exceed the number of objects written.
    An empty archive has zero counts.
    """
    return archives.count_entries(_read_served_bodies(spark, tables_dir))


def drop_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each archive's entries, excluding directories.

    An entry is a directory only if its name has a trailing slash.
    """
    return archives.drop_directories(
        archives.list_entries(_read_served_bodies(spark, tables_dir))
    )


def extract_members(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each archive up to its first invalid member and return each member's size and checksum, or error.

    The result matches what an ingest would extract. Failures are reported as rows: ``bad_member`` is the last row
    for its archive, and an unreadable body produces a single ``bad_archive`` row. The contents are written to the
    ``members`` table in numbered chunks.
    """
    members = Output(spark, output_dir).write(
        "members", archives.extract_members(_read_served_bodies(spark, tables_dir))
    )
    return members.filter("chunk_no = 0").select(
        "url", "entry_index", "name", "size_bytes", "md5", "error"
    )


def with_object_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the key, size and checksum of every object extracted from each archive.

    The key is ``raw-data/`` followed by the member's full path, which preserves the archive's folder structure.
    """
    members = archives.describe_members(_read_served_bodies(spark, tables_dir)).filter(
        "error IS NULL"
    )
    return uploads.with_object_key(members).select(
        "url", "entry_index", "object_key", "size_bytes", "md5"
    )


def audit_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each archive's encrypted, corrupt, unsafely named and shadowed files.

    An ingest stops at an archive's first error; the audit checks every file so the provider can fix all of them at
    once. Comparing ``declared_bytes`` with ``body_bytes`` gives the compression ratio.
    """
    return archives.audit_archives(_read_served_bodies(spark, tables_dir))


def expand_nested_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the files in nested archives, which an ingest stores without extracting.

    Returns one row per file at any depth, with the path of entry indices that locates it.
    """
    return archives.expand_nested_archives(_read_served_bodies(spark, tables_dir))


def _read_served_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return get_served_bodies(read_table(spark, tables_dir, "origin_responses"))
