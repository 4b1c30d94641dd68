"""Streaming jobs, each run by replaying its full input tables in random order and restarting mid-stream.

Every run stores its checkpoint and tables in a new directory under ``output_dir``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.stays import is_before
from wardlake.models.recipes import LogisticRecipe
from wardlake.models.registry import ModelRegistry
from wardlake.models.training import fit
from wardlake.operators.stays import labelled_stays
from wardlake.plans import CUTOFF
from wardlake.sources.inputs import (
    read_table,
    load_recorded_origin,
    create_store_from_snapshot,
)
from wardlake.sources.tables import Output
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
from wardlake.streaming.replay import replay
from wardlake.workspace import unique_dir_path, materialize, scratch_scope


def stream_ingest_archives(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process ingest requests as they arrive, and return metadata for every object written.

    A late request never overwrites the output of one with a higher ID, so the final store matches a batch ingest.
    """
    origin = load_recorded_origin(spark, tables_dir).resolved()
    store = create_store_from_snapshot(spark, tables_dir)
    job = ArchiveIngest(_create_output(spark, output_dir), origin, store)
    return replay(job, read_table(spark, tables_dir, "ingest_requests"))


def stream_upsert_objects(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploads into the objects table as they arrive.

    A late or duplicate upload never overwrites a newer one. Returns one row per key with its latest upload and its
    count of distinct ``uploads``.
    """
    job = ObjectUpserts(
        _create_output(spark, output_dir),
        read_table(spark, tables_dir, "stored_objects"),
    )
    return replay(job, read_table(spark, tables_dir, "pending_uploads"))


def stream_container_totals(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each container's file count and total size as listing rows arrive.

    A listing may be split across batches, duplicated or out of order. The totals always reflect the latest listing
    seen.
    """
    job = ContainerTotals(_create_output(spark, output_dir))
    return replay(
        job, read_table(spark, tables_dir, "store_listings").drop("modified_at")
    )


def stream_encounter_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each encounter file once, as it arrives, and count its accepted and rejected lines.

    Accepted lines are appended as strings, so that no value is lost before casting. Returns one row per file,
    including empty files.
    """
    job = EncounterFileLoader(_create_output(spark, output_dir))
    return replay(job, read_table(spark, tables_dir, "stored_objects"))


def stream_monthly_readmissions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each hospital's monthly readmission rate as stays, corrections and labels arrive.

    Each stay is counted once, under the hospital and discharge month of its latest version.
    """
    job = MonthlyReadmissions(_create_output(spark, output_dir))
    return replay(
        job, _versions(spark, tables_dir, "hospital_id", "discharged_at", "readmitted")
    )


def stream_score_encounters(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on the data available before ``cutoff``, then score stays with the saved model as they arrive.

    Each stay keeps the risk score of its latest version, so the results match batch scoring.
    """
    output = _create_output(spark, output_dir)
    recipe = LogisticRecipe()
    registry = ModelRegistry(output)
    with scratch_scope(spark):
        train_df = read_table(spark, tables_dir, "encounters").filter(
            is_before("updated_at", cutoff)
        )
        model_id = registry.save(
            fit(recipe, materialize(labelled_stays(train_df, *recipe.inputs))), recipe
        )
    return replay(
        CurrentRisks(output, registry.load(model_id)),
        _versions(spark, tables_dir, *recipe.inputs),
    )


def stream_prediction_outcomes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join predictions with outcomes as either arrives, and track each model version's error by week.

    Every prediction with a valid score is counted, and is ``resolved`` as long as its stay has a label. A corrected
    label replaces the earlier one.
    """
    job = PredictionOutcomes(_create_output(spark, output_dir))
    return replay(
        job,
        read_table(spark, tables_dir, "prediction_log"),
        _versions(spark, tables_dir, "readmitted"),
    )


def _create_output(spark: SparkSession, output_dir: str | None) -> Output:
    return Output(spark, unique_dir_path(spark, "stream", output_dir))


def _versions(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "encounters").select(
        "encounter_id", "updated_at", *columns
    )
