"""Deployment entry points that use real HTTP and read the store location and credentials from the environment.

===================================  ==================================================================
``WARDLAKE_STORE``                   path or URI of the store, such as ``s3://bucket/lake``
``AZURE_STORAGE_CONNECTION_STRING``  fallback: a blob storage account to use as the store
``DATA_SOURCE_URL``                  the archive to ingest when no manifest is given
``AZURE_CONTAINER_NAME``             the container for that archive, and the one to report on
===================================  ==================================================================
"""

import os
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.models.promotion import get_incumbent_model_id
from wardlake.models.registry import ModelRegistry
from wardlake.operators.ingest import IngestReport, ingest_and_report
from wardlake.sources.inputs import read_table_stream, read_table
from wardlake.sources.local import create_local_df
from wardlake.sources.origins import Origin
from wardlake.sources.store import NoStoreError, ObjectStore
from wardlake.sources.tables import Output
from wardlake.sources.web import HttpOrigin
from wardlake.streaming.job import StreamJob
from wardlake.streaming.landing import (
    ArchiveIngest,
    ContainerTotals,
    EncounterFileLoader,
    ObjectUpserts,
)
from wardlake.streaming.outcomes import (
    CurrentRisks,
    MonthlyReadmissions,
    PredictionOutcomes,
)

# Maps each stream name to its input tables.
STREAM_INPUTS = {
    "ingest": ["ingest_requests"],
    "uploads": ["pending_uploads"],
    "totals": ["store_listings"],
    "files": ["store_listings"],
    "readmissions": ["encounters"],
    "risks": ["encounters"],
    "outcomes": ["prediction_log", "encounters"],
}


def ingest_from_environment(
    spark: SparkSession,
    manifest: DataFrame | None = None,
    environ: Mapping[str, str] = os.environ,
    origin: Origin | None = None,
    output_dir: str | None = None,
    journal_dir: str | None = None,
) -> IngestReport:
    """Ingest a manifest (by default, the configured URL) into the configured store and return a report."""
    store = store_from_environment(environ)
    if manifest is None:
        request = (
            1,
            environ.get("DATA_SOURCE_URL"),
            environ.get("AZURE_CONTAINER_NAME"),
        )
        manifest = create_local_df(
            spark, [request], "source_id bigint, url string, container string"
        )
    return ingest_and_report(
        manifest, origin or HttpOrigin(), store, output_dir, journal_dir
    )


def start_stream(
    name: str,
    tables_dir: str,
    output: Output,
    interval: str | None = None,
    environ: Mapping[str, str] = os.environ,
) -> tuple[StreamJob, StreamingQuery]:
    """Start a stream named in ``STREAM_INPUTS``, resuming from its checkpoint in ``output`` if one exists.

    ``risks`` scores with the model that was last promoted in ``output``.
    """
    job_factories = {
        "ingest": lambda: ArchiveIngest(
            output, HttpOrigin(), store_from_environment(environ)
        ),
        "uploads": lambda: ObjectUpserts(
            output, read_table(output.spark, tables_dir, "stored_objects")
        ),
        "totals": lambda: ContainerTotals(output),
        "files": lambda: EncounterFileLoader(output, store_from_environment(environ)),
        "readmissions": lambda: MonthlyReadmissions(output),
        "risks": lambda: CurrentRisks(
            output, _load_promoted_model(ModelRegistry(output))
        ),
        "outcomes": lambda: PredictionOutcomes(output),
    }
    job = job_factories[name]()
    inputs = [
        read_table_stream(output.spark, tables_dir, table)
        for table in STREAM_INPUTS[name]
    ]
    return job, job.start(*inputs, interval=interval)


def store_from_environment(environ: Mapping[str, str] = os.environ) -> ObjectStore:
    """Return the configured store. Raises ``NoStoreError`` if none is configured."""
    if environ.get("WARDLAKE_STORE"):
        return ObjectStore.at(environ["WARDLAKE_STORE"])
    if environ.get("AZURE_STORAGE_CONNECTION_STRING"):
        return ObjectStore.of_account(environ["AZURE_STORAGE_CONNECTION_STRING"])
    raise NoStoreError(
        "a store location is required: set WARDLAKE_STORE or AZURE_STORAGE_CONNECTION_STRING"
    )


def _load_promoted_model(registry: ModelRegistry) -> PipelineModel:
    model_id = get_incumbent_model_id(registry)
    if model_id is None:
        raise LookupError(f"no model has been promoted in {registry.output.path}")
    return registry.load(model_id)
