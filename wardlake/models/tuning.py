"""Tune the logistic model's regularization penalty with k-fold cross-validation grouped by patient."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlake.models.log_odds import get_feature_contributions, predict_risk
from wardlake.models.recipes import LogisticRecipe
from wardlake.models.registry import ModelRegistry
from wardlake.models.training import drop_training_summary, require_stays
from wardlake.operators.evaluation import quality
from wardlake.operators.stays import labelled_stays
from wardlake.sources.local import create_local_df
from wardlake.workspace import materialize

PENALTIES = (0.001, 0.01, 0.1, 1.0)
NUM_FOLDS = 3

# Concurrent fits use cores that would otherwise be idle between iterations.
PARALLEL_FITS = 6

# Each fit caches its own copy of the stays, so concurrency is limited to keep the total within this many per core.
CACHED_STAYS_PER_CORE = 2_000_000

_REPORT_SCHEMA = (
    "candidate int, fold int, penalty double, stays bigint, auc double, chosen boolean"
)

# AUC keyed by (penalty, fold).
_FoldAucs = dict[tuple[float, int], float | None]

# Fits a model on encoded stays with the given penalty.
_FitFunction = Callable[[DataFrame, float], PipelineModel]


def tune_penalty(
    encounters: DataFrame,
    registry: ModelRegistry,
    recipe: LogisticRecipe = LogisticRecipe(),
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return the AUC per penalty and fold, and save the ``chosen`` penalty's model, refitted on all labelled stays.

    Selects the highest mean AUC, breaking ties by the larger penalty. Fold assignments are written to the
    ``folds`` table. Stays without a patient number are assigned to folds by encounter ID.
    """
    fold_expr = f"int(pmod(xxhash64(coalesce(patient_nbr, encounter_id)), {num_folds}))"
    stays = registry.output.write(
        "folds",
        labelled_stays(encounters, "patient_nbr", *recipe.inputs, fold=fold_expr),
    )
    require_stays(stays)
    fold_sizes = dict(stays.groupBy("fold").count().collect())

    encoded, fit = _prepare_training(recipe, stays)
    aucs = (
        _cross_validate(fit, encoded, penalties, fold_sizes)
        if len(fold_sizes) > 1
        else {}
    )
    best_penalty = max(
        penalties, key=lambda penalty: (_mean_auc(aucs, penalty), penalty)
    )
    registry.save(
        fit(encoded, best_penalty),
        replace(recipe, penalty=best_penalty),
        {"mean_auc": _mean_auc(aucs, best_penalty)},
    )
    report = [
        (
            candidate,
            fold,
            float(penalty),
            fold_sizes.get(fold, 0),
            aucs.get((penalty, fold)),
            penalty == best_penalty,
        )
        for candidate, penalty in enumerate(penalties, start=1)
        for fold in range(num_folds)
    ]
    return create_local_df(encounters.sparkSession, report, _REPORT_SCHEMA)


def _prepare_training(
    recipe: LogisticRecipe, stays: DataFrame
) -> tuple[DataFrame, _FitFunction]:
    """Encode the stays once for all fits, and return them with a function that fits the classifier on a subset.

    This doesn't leak data from the validation fold. The encoder only indexes categories, and a category absent
    from the training folds gets a coefficient of zero, just like an unseen one.
    """
    *feature_stages, classifier = recipe.pipeline(stays).getStages()
    encoder = Pipeline(stages=feature_stages).fit(stays)

    def fit(train_df: DataFrame, penalty: float) -> PipelineModel:
        model = classifier.fit(
            train_df.select("label", "features"), {classifier.regParam: penalty}
        )
        drop_training_summary(model, stays.sparkSession)
        return PipelineModel([*encoder.stages, model])

    return (
        materialize(
            encoder.transform(stays).select(
                "fold", "label", "features", *recipe.prepared_columns()
            )
        ),
        fit,
    )


def _cross_validate(
    fit: _FitFunction,
    encoded: DataFrame,
    penalties: Sequence[float],
    fold_sizes: dict[int, int],
) -> _FoldAucs:
    """Fit one model per penalty and held-out fold, then compute all validation AUCs in a single query."""
    trials = [(penalty, fold) for penalty in penalties for fold in fold_sizes]

    @inheritable_thread_target(encoded.sparkSession)
    def fit_and_score(trial_id: int) -> DataFrame:
        penalty, fold = trials[trial_id]
        model = fit(encoded.filter(f"fold != {fold}"), penalty)
        risk = predict_risk(model, get_feature_contributions(model).values())
        return encoded.filter(f"fold = {fold}").select(
            lit(trial_id).alias("trial"), "label", risk.alias("score")
        )

    max_cached_fits = (
        CACHED_STAYS_PER_CORE
        * encoded.sparkSession.sparkContext.defaultParallelism
        // sum(fold_sizes.values())
    )
    with ThreadPoolExecutor(max(1, min(max_cached_fits, PARALLEL_FITS))) as pool:
        scores = reduce(DataFrame.union, pool.map(fit_and_score, range(len(trials))))
    return {
        trials[trial_id]: auc
        for trial_id, auc in quality(scores, ["trial"]).select("trial", "auc").collect()
    }


def _mean_auc(aucs: _FoldAucs, penalty: float) -> float:
    return fmean(
        [
            auc
            for (candidate, _), auc in aucs.items()
            if candidate == penalty and auc is not None
        ]
        or [0]
    )
