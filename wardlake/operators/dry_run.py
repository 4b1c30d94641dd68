"""Dry-run reports for an ingest plan. None of them modifies the object store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    sha2,
)

from wardlake.functions.names import url_host
from wardlake.functions.sizes import byte_length
from wardlake.operators.ingest import IngestPlan
from wardlake.schemas import OBJECT_KEY


def get_planned_changes(plan: IngestPlan, objects: DataFrame) -> DataFrame:
    """Diff planned writes against existing objects, marking each key as ``create``, ``change`` or ``same``."""
    existing = objects.select(
        *OBJECT_KEY,
        byte_length("content").alias("old_bytes"),
        sha2("content", 256).alias("old_sha256"),
    )
    action = "CASE WHEN old_bytes IS NULL THEN 'create' WHEN sha256 = old_sha256 THEN 'same' ELSE 'change' END"
    joined = plan.winning_writes().join(existing, list(OBJECT_KEY), "left")
    return joined.selectExpr(
        *OBJECT_KEY,
        "source_id",
        f"{action} AS action",
        "old_bytes",
        "size_bytes AS new_bytes",
    )


def find_overwritten_keys(plan: IngestPlan) -> DataFrame:
    """Return keys written by multiple requests, with the total size of all distinct versions except the final one."""
    source_id_aggs = [
        F.min("first_source_id").alias("first_source_id"),
        F.max("source_id").alias("source_id"),
    ]
    versions = plan.writes().groupBy(*OBJECT_KEY, "sha256", "size_bytes")
    versions = versions.agg(F.sum("requests").alias("requests"), *source_id_aggs)
    key_stats = versions.groupBy(*OBJECT_KEY).agg(
        F.sum("requests").alias("writers"),
        count("*").alias("versions"),
        *source_id_aggs,
        (F.sum("size_bytes") - max_by("size_bytes", "source_id")).alias("lost_bytes"),
    )
    return key_stats.filter("writers > 1").withColumnRenamed(
        "source_id", "last_source_id"
    )


def count_outcomes_by_host(outcomes: DataFrame) -> DataFrame:
    """Count requests and distinct URLs by host and outcome, with each outcome's ``share`` of the host's requests."""
    outcome = coalesce("error", lit("success")).alias("outcome")
    counts = outcomes.groupBy(url_host("url").alias("host"), outcome).agg(
        count("*").alias("requests"), count_distinct("url").alias("urls")
    )
    return counts.withColumn(
        "share", col("requests") / F.sum("requests").over(Window.partitionBy("host"))
    )
