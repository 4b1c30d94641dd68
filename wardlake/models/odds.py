"""An explainable baseline: readmission odds ratios for each count column."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from wardlake.functions.stays import log_count
from wardlake.operators.stays import labelled_stays
from wardlake.schemas import COUNT_COLUMNS
from wardlake.sources.local import create_local_df
from wardlake.workspace import materialize

TERMS = ("intercept", *COUNT_COLUMNS)

# The odds ratios are reported directly, so run the solver to full convergence.
TOLERANCE = 1e-14
MAX_ITERATIONS = 500


def compute_odds_ratios(encounters: DataFrame, l2_penalty: float = 0.001) -> DataFrame:
    """Fit a logistic regression on ln(1 + count) and return ``term, odds_ratio, stays``.

    Missing counts are treated as 0. The model minimises the mean log loss plus ``l2_penalty / 2`` times the sum of
    squared weights, excluding the intercept. The ratios are null unless both classes are present.
    """
    stays = materialize(
        labelled_stays(encounters, **{name: log_count(name) for name in COUNT_COLUMNS})
    )
    num_stays, num_readmissions = stays.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    ratios = [None] * len(TERMS)
    if 0 < num_readmissions < num_stays:
        assembled = VectorAssembler(
            inputCols=list(COUNT_COLUMNS), outputCol="features"
        ).transform(stays)
        estimator = LogisticRegression(
            regParam=l2_penalty,
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(assembled)
        ratios = [
            math.exp(weight)
            for weight in (model.intercept, *model.coefficients.toArray())
        ]
    report = [
        (term, ratio, num_stays) for term, ratio in zip(TERMS, ratios, strict=True)
    ]
    return create_local_df(
        encounters.sparkSession, report, "term string, odds_ratio double, stays bigint"
    )
