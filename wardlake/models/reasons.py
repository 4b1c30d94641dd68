"""Feature attribution: how much a stay's risk drops when each feature in turn is replaced with its mode."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from wardlake.models.training import score
from wardlake.operators.stays import count_categories


def get_feature_modes(
    stays: DataFrame, feature_columns: Sequence[str]
) -> dict[str, str]:
    """Return the most frequent non-null value of each feature, as a string."""
    counts = count_categories(stays, feature_columns).filter("category IS NOT NULL")
    return dict(
        counts.groupBy("column_name")
        .agg(expr("min_by(category, struct(-stays, category))"))
        .collect()
    )


def explain_risk(
    model: PipelineModel, stays: DataFrame, modes: Mapping[str, str], top_n: int = 3
) -> DataFrame:
    """Return each stay's ``risk``, the ``top_n`` features that increase it most, and the ``value`` of each.

    Features that don't increase the risk are omitted, so a stay may have fewer rows. The method is model-agnostic.
    """
    feature_map = create_map(
        *[part for name in modes for part in (lit(name), col(name).cast("string"))]
    )
    exploded = score(model, stays, stays.columns).select(
        "*", explode(feature_map).alias("column_name", "value")
    )
    replacements = {
        name: when(col("column_name") == name, lit(modes[name]).cast(dtype)).otherwise(
            col(name)
        )
        for name, dtype in stays.dtypes
        if name in modes
    }
    rank_window = Window.partitionBy("encounter_id").orderBy(
        desc("added_risk"), "column_name"
    )
    return (
        score(
            model,
            exploded.withColumns(replacements),
            ["encounter_id", "risk", "column_name", "value"],
            "usual_risk",
        )
        .withColumn("added_risk", expr("risk - usual_risk"))
        .withColumn("reason_rank", row_number().over(rank_window))
        .filter(f"reason_rank <= {top_n} AND added_risk > 0")
        .select(
            "encounter_id", "risk", "reason_rank", "column_name", "value", "added_risk"
        )
    )
