"""Permutation importance: the drop in model performance when one feature is permuted across stays."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct, when, xxhash64

from wardlake.models.log_odds import (
    get_feature_contributions,
    is_logistic,
    predict_risk,
)
from wardlake.models.training import score
from wardlake.operators.evaluation import quality
from wardlake.operators.running import position, with_running_aggregates
from wardlake.sources.local import create_local_df
from wardlake.tasks import repartition_evenly
from wardlake.workspace import materialize

_REPORT_SCHEMA = "column_name string, base_auc double, shuffled_auc double, importance double, importance_rank int"


def with_permuted_columns(
    stays: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add a ``donor`` struct holding another stay's ``columns``, using each stay as a donor exactly once.

    This is a cyclic shift over a random global ordering: each stay gets the values of the preceding one.
    """
    keyed = stays.withColumn("lot", xxhash64("encounter_id", lit(seed)))
    indexed = with_running_aggregates(
        keyed, [], ["lot", "encounter_id"], seat=position()
    ).drop("lot")
    next_position = when(col("seat") < stays.count(), col("seat") + 1).otherwise(1)
    donors = indexed.select(
        next_position.alias("seat"), struct(*columns).alias("donor")
    )
    return indexed.join(donors, "seat").drop("seat")


def rank_feature_importance(
    model: PipelineModel | None,
    stays: DataFrame,
    feature_cols: Sequence[str],
    seed: int = 1,
) -> DataFrame:
    """Rank features by the drop in AUC when each is permuted. ``stays`` must be labelled and materialized.

    If the model or either class is missing, the metrics are null and the features are ranked by name.
    """
    aucs = _compute_permutation_aucs(model, stays, feature_cols, seed) if model else {}
    base_auc = aucs.get("")
    importances = {
        name: None if base_auc is None else base_auc - aucs[name]
        for name in feature_cols
    }
    ranked = sorted(feature_cols, key=lambda name: (-(importances[name] or 0), name))
    report = [
        (name, base_auc, aucs.get(name), importances[name], rank)
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_local_df(stays.sparkSession, report, _REPORT_SCHEMA)


def _compute_permutation_aucs(
    model: PipelineModel, stays: DataFrame, feature_cols: Sequence[str], seed: int
) -> dict[str, float | None]:
    """Compute the baseline AUC (keyed by the empty string) and the AUC per permuted feature in a single pass."""
    if is_logistic(model):
        # Each contribution depends only on its own feature, so transform each stay once and permute the contributions.
        contributions = get_feature_contributions(model)
        contributions_df = materialize(
            model.transform(stays)
            .withColumns(contributions)
            .select("encounter_id", "label", *feature_cols)
        )
        scores = _build_permutation_trials(
            contributions_df, feature_cols, seed
        ).withColumn("score", predict_risk(model, map(col, contributions)))
    else:
        scores = score(
            model,
            _build_permutation_trials(stays, feature_cols, seed),
            ["trial", "label"],
            "score",
        )
    trial_names = ["", *feature_cols]
    return {
        trial_names[trial]: auc
        for trial, auc in quality(scores, ["trial"]).select("trial", "auc").collect()
    }


def _build_permutation_trials(
    stays: DataFrame, feature_cols: Sequence[str], seed: int
) -> DataFrame:
    """Explode each stay into one row per ``trial``: trial 0 is unchanged, and trial n permutes the nth feature."""
    trials = repartition_evenly(
        with_permuted_columns(stays, feature_cols, seed)
    ).withColumn("trial", explode(lit([*range(len(feature_cols) + 1)])))
    permuted_exprs = [
        f"IF(trial = {trial}, donor.{name}, {name}) AS {name}"
        for trial, name in enumerate(feature_cols, start=1)
    ]
    return trials.selectExpr("trial", "label", *permuted_exprs)
