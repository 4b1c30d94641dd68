"""Evaluate a fitted logistic regression as column expressions, with one log-odds contribution per feature.

Spark ML builds several vectors for every row it scores. Jobs that score each stay many times sum the
contributions instead, which gives the same predictions.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import islice
from operator import add

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoderModel
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit


def is_logistic(model: PipelineModel) -> bool:
    """Return whether the pipeline's final stage is a logistic regression."""
    return isinstance(model.stages[-1], LogisticRegressionModel)


def get_feature_contributions(model: PipelineModel) -> dict[str, Column]:
    """Return each feature's log-odds contribution, in model order, as an expression over the preprocessed columns."""
    *preprocessing_stages, assembler, classifier = model.stages
    one_hot_features = {
        output_col: (index_col, num_categories)
        for stage in preprocessing_stages
        if isinstance(stage, OneHotEncoderModel)
        for output_col, index_col, num_categories in zip(
            stage.getOutputCols(), stage.getInputCols(), stage.categorySizes
        )
    }
    weights = iter(classifier.coefficients.toArray().tolist())
    contributions = {}
    for feature in assembler.getInputCols():
        name = feature.rpartition("_")[0]
        if feature in one_hot_features:
            index_col, num_categories = one_hot_features[feature]
            # The last index is reserved for unseen categories and has no one-hot indicator.
            contributions[name] = lit([*islice(weights, num_categories - 1), 0.0])[
                col(index_col).cast("int")
            ]
        else:
            contributions[name] = col(feature) * next(weights)
    return contributions


def predict_risk(model: PipelineModel, contributions: Iterable[Column]) -> Column:
    """Return the 30-day readmission probability, given the columns from ``get_feature_contributions``."""
    return 1 - 1 / (1 + exp(reduce(add, contributions) + model.stages[-1].intercept))
