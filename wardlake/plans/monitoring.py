"""Model monitoring jobs on ``prediction_log``, which holds the scores that deployed models produced at discharge.

Scores outside [0, 1] are ignored. Each model version is evaluated on its latest score for each labelled stay.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.stays import to_category, truncate_to_month
from wardlake.operators import evaluation, predictions
from wardlake.sources.inputs import read_table

FAIRNESS_COLUMNS = ("race", "gender", "age", "hospital_id")


def compare_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each model version's predictions against the observed outcomes.

    ``auc`` and ``average_precision`` measure ranking quality; ``brier`` and ``log_loss`` measure the accuracy of
    the predicted probabilities.
    """
    metrics = evaluation.quality(
        _read_labelled_predictions(spark, tables_dir), ["model_version"]
    )
    return metrics.select(
        "model_version",
        "stays",
        "readmissions",
        "auc",
        "average_precision",
        "brier",
        "log_loss",
    )


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the confusion matrix and classification metrics at each alert threshold.

    This helps choose a threshold that fits a care team's capacity. Returns one row per model version and threshold,
    from 0% to 100% in steps of 1%.
    """
    return evaluation.threshold_metrics(_read_labelled_predictions(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each model's predicted and observed readmission rates by score decile.

    A model may rank well and still overestimate risk. Decile 1 has the highest scores.
    """
    return evaluation.calibration(_read_labelled_predictions(spark, tables_dir))


def model_quality_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each model version's performance across race, gender, age and hospital subgroups.

    Good overall metrics can hide poor performance on a subgroup. Returns one row per model version, column and
    category, including null.
    """
    labelled = _read_labelled_predictions(
        spark, tables_dir, **{name: to_category(name) for name in FAIRNESS_COLUMNS}
    )
    metrics = evaluation.quality_by_group(labelled, FAIRNESS_COLUMNS)
    return metrics.select(
        "model_version",
        "column_name",
        "category",
        "stays",
        "mean_score",
        "observed_rate",
        "auc",
    )


def model_quality_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each model version's AUC by discharge month, with a standard error to separate degradation from noise.

    A change of less than about two standard errors is not statistically significant.
    """
    group_columns = ["model_version", "discharge_month"]
    metrics = evaluation.quality(
        _read_labelled_predictions(
            spark, tables_dir, discharge_month=truncate_to_month("discharged_at")
        ),
        group_columns,
    )
    return metrics.select(
        *group_columns, "stays", "mean_score", "observed_rate", "auc", "auc_stderr"
    )


def high_risk_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten highest-risk patients per hospital and discharge month, for follow-up care.

    Uses each stay's latest score, regardless of model version. Deceased patients are excluded, and each list is
    deduplicated by patient. Labels are not used.
    """
    prediction_log = read_table(spark, tables_dir, "prediction_log")
    return predictions.build_high_risk_worklist(
        prediction_log, read_table(spark, tables_dir, "encounters")
    )


def _read_labelled_predictions(
    spark: SparkSession, tables_dir: str, **derived: str
) -> DataFrame:
    prediction_log = read_table(spark, tables_dir, "prediction_log")
    return predictions.get_labelled_predictions(
        prediction_log, read_table(spark, tables_dir, "encounters"), **derived
    )
