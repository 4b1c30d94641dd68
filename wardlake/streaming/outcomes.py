"""Streaming jobs that incrementally update risks, readmission rates and model errors as stays and corrections arrive.

A correction retracts the previous version of its stay. Each micro-batch therefore adds its new versions to the
aggregates and subtracts the ones they replace, which avoids a full recomputation.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, try_divide

from wardlake.functions.stays import LABEL, truncate_to_month
from wardlake.models.training import score
from wardlake.operators.joins import join_aggregate
from wardlake.operators.predictions import IS_VALID_SCORE
from wardlake.sources.tables import Output, Table
from wardlake.streaming.arrivals import deduplicate_stream
from wardlake.streaming.job import StreamJob


class CurrentRisks(StreamJob):
    """Scores a stream of encounters and stores the risk of each stay's latest version in ``current_risks``."""

    def __init__(self, output: Output, model: PipelineModel) -> None:
        super().__init__(output)
        self.model = model
        self.risks = output.keyed_table("current_risks", key=["encounter_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        versions = score(self.model, stream, ["encounter_id", "updated_at"]).groupBy(
            "encounter_id"
        )
        return versions.agg(
            F.max("updated_at").alias("updated_at"),
            max_by("risk", "updated_at").alias("risk"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.risks.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``encounter_id, updated_at, risk`` for each stay."""
        return self.risks.read()


class MonthlyReadmissions(StreamJob):
    """Aggregates a stream of encounters into ``monthly_readmissions`` by hospital and discharge month."""

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self.stays = output.keyed_table("counted_stays", key=["encounter_id"])
        self.months = output.keyed_table(
            "monthly_readmissions", key=["hospital_id", "discharge_month"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        month_expr = f"{truncate_to_month('discharged_at')} AS discharge_month"
        return stream.selectExpr(
            "encounter_id", "updated_at", "hospital_id", month_expr, f"{LABEL} AS label"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = _merge_stays(
            self.stays, batch_df, batch_id, [*self.months.key, "label"]
        )
        deltas = changes.selectExpr(
            *self.months.key,
            "sign AS stays",
            "IF(label IS NULL, 0, sign) AS labelled",
            "IF(label = 1, sign, 0) AS readmissions",
        )
        self.months.increment(
            deltas, batch_id, rate=try_divide("readmissions", "labelled")
        )

    def result(self) -> DataFrame:
        """Return ``stays, labelled, readmissions, rate`` for each hospital and month with at least one stay."""
        return self.months.read().filter("stays > 0")


class PredictionOutcomes(StreamJob):
    """Joins a stream of predictions with a stream of encounters and incrementally updates ``weekly_outcomes``.

    Either side may arrive first, with no limit on the delay. Squared errors are summed as decimals, so retracting
    one restores the previous total exactly.
    """

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self.labels = output.keyed_table("stay_labels", key=["encounter_id"])
        self.predictions = output.keyed_table(
            "seen_predictions", key=["encounter_id", "prediction_id"]
        )
        self.weeks = output.keyed_table(
            "weekly_outcomes", key=["model_version", "week_start"]
        )

    def prepare(self, prediction_log: DataFrame, encounters: DataFrame) -> DataFrame:
        predictions = deduplicate_stream(
            prediction_log.filter(IS_VALID_SCORE)
        ).selectExpr(
            "encounter_id",
            "prediction_id",
            "model_version",
            "trunc(date(scored_at), 'week') AS week_start",
            "score",
        )
        labels = encounters.selectExpr(
            "encounter_id", "updated_at", f"{LABEL} AS label"
        )
        return predictions.unionByName(labels, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = batch_df.filter("score IS NULL").select(
            "encounter_id", "updated_at", "label"
        )
        label_changes = _merge_stays(self.labels, versions, batch_id, ["label"]).filter(
            "label IS NOT NULL"
        )
        new_preds = (
            batch_df.filter("score IS NOT NULL")
            .drop("updated_at", "label")
            .withColumn("batch", lit(batch_id))
        )
        new_preds = self.predictions.append(new_preds, batch_id)

        # New predictions use their stay's current label; earlier ones only contribute deltas for label changes.
        prior_preds = self.predictions.lookup(
            label_changes.select("encounter_id")
        ).filter(col("batch") < batch_id)
        joined = join_aggregate(
            new_preds,
            self.labels.lookup(new_preds.select("encounter_id")),
            ["encounter_id"],
            "left",
        )
        columns = [*self.weeks.key, "score", "label"]
        changes = joined.selectExpr(*columns, "1L AS sign", "1L AS predictions").union(
            prior_preds.join(label_changes, "encounter_id").selectExpr(
                *columns, "sign", "0L"
            )
        )
        deltas = changes.selectExpr(
            *self.weeks.key,
            "predictions",
            "IF(label IS NULL, 0, sign) AS resolved",
            "IF(label = 1, sign, 0) AS readmissions",
            "CAST(coalesce(sign * power(score - label, 2), 0) AS decimal(38, 24)) AS squared_error",
        )
        self.weeks.increment(
            deltas, batch_id, brier=expr("try_divide(double(squared_error), resolved)")
        )

    def result(self) -> DataFrame:
        """Return ``predictions, resolved, readmissions, brier`` for each model version and week."""
        return self.weeks.read().drop("squared_error")


def _merge_stays(
    table: Table, versions: DataFrame, batch_id: int, columns: Sequence[str]
) -> DataFrame:
    """Upsert stay versions and return ``columns`` for the added (``sign`` 1) and retracted (``sign`` -1) rows."""
    changes = table.merge(versions, ["updated_at"], batch_id, capture=columns)
    additions = changes.selectExpr("encounter_id", *columns, "1L AS sign")
    retractions = changes.filter("replaced IS NOT NULL").select(
        "encounter_id", "replaced.*"
    )
    return additions.union(retractions.selectExpr("encounter_id", *columns, "-1L"))
