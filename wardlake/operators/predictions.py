"""Prepare logged predictions for model evaluation and follow-up care."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from wardlake.functions.stays import DIED, truncate_to_month
from wardlake.operators.latest import get_latest_per_key
from wardlake.operators.running import position, with_running_aggregates
from wardlake.operators.stays import current_stays, labelled_stays

IS_VALID_SCORE = "score BETWEEN 0 AND 1"


def get_latest_predictions(prediction_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest valid ``score`` per combination of ``keys``, which must include ``encounter_id``."""
    valid = prediction_log.filter(f"encounter_id IS NOT NULL AND {IS_VALID_SCORE}")
    order_by = ["scored_at", "prediction_id"]
    return get_latest_per_key(
        valid.select(*keys, *order_by, "score"), keys, order_by
    ).drop(*order_by)


def get_labelled_predictions(
    prediction_log: DataFrame, encounters: DataFrame, **derived: str
) -> DataFrame:
    """Return the latest prediction per model version and labelled stay, with label and ``derived`` SQL expressions."""
    stays = labelled_stays(encounters, **derived)
    return _join_stays(
        get_latest_predictions(prediction_log, ["model_version", "encounter_id"]), stays
    )


def build_high_risk_worklist(
    prediction_log: DataFrame, encounters: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-risk distinct patients discharged alive, per hospital and month."""
    month = truncate_to_month("discharged_at")
    stays = current_stays(
        encounters, "hospital_id", "patient_nbr", discharge_month=month, died=DIED
    )
    patient_keys = ["hospital_id", "discharge_month", "patient_nbr"]
    stays = stays.dropna(subset=patient_keys).filter("NOT died")
    scored = _join_stays(
        get_latest_predictions(prediction_log, ["encounter_id"]), stays
    )

    def rank_by_score(*keys: str) -> Column:
        return row_number().over(
            Window.partitionBy(*keys).orderBy(desc("score"), "encounter_id")
        )

    # Spark also applies both rank limits before the shuffles, so no task has to process an entire group.
    patients = scored.withColumn("list_rank", rank_by_score(*patient_keys)).filter(
        "list_rank = 1"
    )
    ranked = patients.withColumn(
        "list_rank", rank_by_score("hospital_id", "discharge_month")
    )
    return ranked.filter(col("list_rank") <= top_n).select(
        "hospital_id",
        "discharge_month",
        "list_rank",
        "patient_nbr",
        "encounter_id",
        "score",
    )


def rank_within_hospitals(risks: DataFrame) -> DataFrame:
    """Add ``risk_rank``, each stay's row number within its hospital by descending ``risk``."""
    return with_running_aggregates(
        risks, ["hospital_id"], [desc("risk"), "encounter_id"], risk_rank=position()
    )


def _join_stays(predictions: DataFrame, stays: DataFrame) -> DataFrame:
    """Sort-merge join predictions to stays. Both sides scale with the stay count, so neither is safe to broadcast.

    Spark underestimates the size of a narrow projection of a wide, highly compressed table, and would otherwise
    collect millions of stays on the driver.
    """
    return predictions.join(stays.hint("merge"), "encounter_id")
