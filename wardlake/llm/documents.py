"""Helpers for transforming document DataFrames while preserving their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

# Replaces null ids so that those documents sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids. Keys sort by id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), xxhash64("text").alias("text_hash"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small to yield one input split per core; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df if size_bytes >= num_cores * MIN_SPLIT_BYTES else df.repartition(num_cores)
    )
