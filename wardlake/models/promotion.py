"""Champion/challenger retraining: retrain as labels arrive and promote only if the new model beats the incumbent."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, max_by

from wardlake.functions.stays import is_before
from wardlake.models.recipes import Recipe
from wardlake.models.registry import ModelRegistry
from wardlake.models.training import fit, score
from wardlake.operators.evaluation import quality
from wardlake.operators.predictions import get_latest_predictions
from wardlake.operators.stays import labelled_stays
from wardlake.sources.local import create_local_df
from wardlake.workspace import materialize, scratch_scope

_DECISION_SCHEMA = (
    "as_of date, challenger string, incumbent string, trial_stays bigint, challenger_auc double, "
    "incumbent_auc double, challenger_brier double, incumbent_brier double, promoted boolean"
)


@dataclass(frozen=True)
class PromotionPolicy:
    """The holdout window and the thresholds a challenger must meet to be promoted."""

    trial_days: int = 180
    min_trial_stays: int = 200
    min_auc_gain: float = 0.005

    def approves(self, challenger: Row | None, incumbent: Row | None) -> bool:
        """Check for the minimum AUC gain and no worse a Brier score. With no incumbent, the baseline AUC is 0.5."""
        if (
            challenger is None
            or challenger.auc is None
            or challenger.stays < self.min_trial_stays
        ):
            return False
        if incumbent is None:
            return challenger.auc >= 0.5 + self.min_auc_gain
        return (
            challenger.auc >= incumbent.auc + self.min_auc_gain
            and challenger.brier <= incumbent.brier
        )


def get_incumbent_model_id(
    registry: ModelRegistry, before: date = date.max
) -> str | None:
    """Return the ID of the last model promoted before the given date, or None."""
    decisions = registry.output.table("promotions")
    if not decisions.exists():
        return None
    promotions = decisions.read().filter(f"promoted AND as_of < DATE '{before}'")
    return promotions.agg(max_by("challenger", "as_of")).first()[0]


def retrain_and_promote(
    encounters: DataFrame,
    prediction_log: DataFrame,
    registry: ModelRegistry,
    recipe: Recipe,
    as_of: date,
    policy: PromotionPolicy = PromotionPolicy(),
) -> DataFrame:
    """Train a challenger on data available before ``as_of``, evaluate it, and append the decision to ``promotions``.

    The holdout set is the most recent admissions, which neither model was trained on. The incumbent is the last
    model promoted before that date. If there is none, ``prediction_log`` supplies the incumbent scores and the
    holdout is limited to the stays it covers. Idempotent: rerunning a date returns its existing decision.
    """
    spark = encounters.sparkSession
    decisions = registry.output.table("promotions")
    if (existing_decision := decisions.written_by(as_of.toordinal())) is not None:
        return existing_decision

    with scratch_scope(spark):
        is_before_holdout = is_before(
            "admitted_at", as_of - timedelta(days=policy.trial_days)
        )
        snapshot = encounters.filter(is_before("updated_at", as_of))
        stays = materialize(
            labelled_stays(
                snapshot, *recipe.inputs, on_trial=f"({is_before_holdout}) IS FALSE"
            )
        )
        challenger = fit(recipe, stays.filter("NOT on_trial"))

        incumbent_id, holdout = _with_incumbent_scores(
            stays.filter("on_trial"), registry, prediction_log, as_of
        )
        scores = score(
            challenger, holdout, ["label", "incumbent"], "challenger"
        ).unpivot("label", None, "role", "score")
        metrics_by_role = {
            row.role: row
            for row in quality(scores.filter("score IS NOT NULL"), ["role"]).collect()
        }

    new_metrics = metrics_by_role.get("challenger")
    old_metrics = metrics_by_role.get("incumbent")
    model_id = registry.save(
        challenger, recipe, new_metrics.asDict() if new_metrics else None
    )
    metrics = [
        row[metric] if row else None
        for metric in ("auc", "brier")
        for row in (new_metrics, old_metrics)
    ]
    decision = (
        as_of,
        model_id,
        incumbent_id,
        new_metrics.stays if new_metrics else 0,
        *metrics,
        policy.approves(new_metrics, old_metrics),
    )
    return decisions.append(
        create_local_df(spark, [decision], _DECISION_SCHEMA), as_of.toordinal()
    )


def _with_incumbent_scores(
    holdout: DataFrame, registry: ModelRegistry, prediction_log: DataFrame, as_of: date
) -> tuple[str | None, DataFrame]:
    """Return the incumbent's ID and the stays to evaluate both models on, with its score as ``incumbent``."""
    if model_id := get_incumbent_model_id(registry, as_of):
        return model_id, score(
            registry.load(model_id), holdout, holdout.columns, "incumbent"
        )
    predictions = get_latest_predictions(
        prediction_log.filter(is_before("scored_at", as_of)), ["encounter_id"]
    )
    scored = materialize(
        holdout.join(
            predictions.withColumnRenamed("score", "incumbent"), "encounter_id"
        )
    )
    if scored.isEmpty():
        return None, holdout.withColumn("incumbent", lit(None).cast("double"))
    return "prediction_log", scored
