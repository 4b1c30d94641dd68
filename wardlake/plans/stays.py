"""Jobs that validate, clean, merge and enrich the stays in ``encounters``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, when

from wardlake.functions.stays import is_before
from wardlake.operators import code_lists, features, follow_up, stays
from wardlake.plans import CUTOFF
from wardlake.schemas import ENCOUNTER_TYPES
from wardlake.sources.inputs import read_table
from wardlake.sources.tables import Output


def validate_encounters(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the latest version of each stay, quarantine invalid stays, and count the violations per rule.

    The rules are defined in ``wardlake.operators.stays.VALIDATION_RULES``, and each stay lists every rule it
    violates. Full records are written to the ``validated_stays`` table, and the counts to ``stay_problems``.
    """
    output = Output(spark, output_dir)
    validated = stays.validate_stays(read_table(spark, tables_dir, "encounters"))
    validated = output.write_with_quarantine("validated_stays", validated, col("valid"))
    output.write("stay_problems", stays.count_problems(validated))
    return validated.select("encounter_id", "problems", "valid")


def clean_encounters(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``clean_stays`` table: one row per stay, with normalized text and nulls, and the 30-day label.

    No stay is dropped and no value is imputed: an invalid count or discharge time is set to null.
    """
    latest_stays = stays.current_stays(
        read_table(spark, tables_dir, "encounters"), *ENCOUNTER_TYPES
    )
    return Output(spark, output_dir).write(
        "clean_stays", stays.clean_stays(latest_stays)
    )


def merge_encounter_updates(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write a snapshot of the stays before ``cutoff``, upsert all later versions, and report the changes.

    A newer version replaces the entire row, and stale or duplicate rows are ignored, so the merge is idempotent.
    Returns one row per stay in the ``merged_stays`` table, with an ``action`` of ``kept``, ``inserted`` or
    ``updated``.
    """
    encounters = read_table(spark, tables_dir, "encounters")
    before_cutoff = expr(is_before("updated_at", cutoff))
    table = Output(spark, output_dir).keyed_table("merged_stays", key=["encounter_id"])
    table.replace(
        stays.current_stays(encounters.filter(before_cutoff), *ENCOUNTER_TYPES)
    )
    table.merge(encounters.filter(~before_cutoff), newest=["updated_at"])

    action = (
        when(bool_and(before_cutoff), "kept")
        .when(bool_or(before_cutoff), "updated")
        .otherwise("inserted")
    )
    history = (
        encounters.select("encounter_id", "updated_at")
        .distinct()
        .groupBy("encounter_id")
    )
    history = history.agg(action.alias("action"), count("*").alias("versions"))
    merged = table.read().select(
        "encounter_id",
        "updated_at",
        "patient_nbr",
        "hospital_id",
        "diag_1",
        "readmitted",
    )
    return history.join(merged, "encounter_id")


def decode_encounter_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each stay's admission and discharge codes with their descriptions from ``mapping_lines``.

    ``unknown_codes`` counts a stay's codes that are missing from the mappings, which helps detect outdated mappings.
    """
    code_mappings = code_lists.parse_code_lists(
        read_table(spark, tables_dir, "mapping_lines")
    )
    return code_lists.decode_stays(
        read_table(spark, tables_dir, "encounters"), code_mappings
    )


def audit_readmission_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each stay's reported label against the patient's next admission.

    A hospital may be unaware of a readmission elsewhere, so labels and admissions can disagree. Returns one row per
    stay that has a patient ID and consistent timestamps.
    """
    return follow_up.audit_labels(read_table(spark, tables_dir, "encounters"))


def label_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how long each hospital takes to report outcomes, and how often it reverses them.

    Returns one row per hospital. Stays more recent than its typical delay are mostly unlabelled, and would bias
    model evaluation.
    """
    return follow_up.summarize_label_delays(read_table(spark, tables_dir, "encounters"))


def care_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each patient's overlapping stays and same-day transfers into episodes of care.

    Returns one row per episode with its first stay, start and end times, and stay and hospital counts.
    """
    return follow_up.build_care_episodes(read_table(spark, tables_dir, "encounters"))


def encounter_features(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build demographic, diagnosis and medication features for each stay.

    Writes one row per stay to the ``stay_features`` table, with the features and label of its latest version.
    """
    features_df = features.stay_features(read_table(spark, tables_dir, "encounters"))
    return Output(spark, output_dir).write("stay_features", features_df)


def patient_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build point-in-time features for each stay from the patient's prior stays.

    Stays that ended after the admission are excluded to prevent data leakage. The features are the prior stay and
    hospital counts, the days since the last discharge, and the stays and bed days in the past year.
    """
    return features.history_features(read_table(spark, tables_dir, "encounters"))
