"""Library-agnostic numeric feature encoding, with scaling and category indices fitted on training stays."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit, stddev_samp

from wardlake.functions.stays import clean_count, normalize_text
from wardlake.operators.running import position, with_running_aggregates
from wardlake.schemas import COUNT_COLUMNS
from wardlake.sources.tables import Output
from wardlake.workspace import materialize

INDEXED_COLUMNS = (
    "race",
    "gender",
    "age",
    "payer_code",
    "medical_specialty",
    "diag_1",
    "a1c_result",
    "insulin",
)
ENCODED_COLUMNS = (*COUNT_COLUMNS, *INDEXED_COLUMNS)


@dataclass(frozen=True)
class InputEncoding:
    """A fitted encoding: ``scales`` (``column_name, mean, stddev``) and ``categories`` (``column_name, value, number``).

    Categories stay in a lookup table and are joined, since free-text columns have unbounded cardinality.
    """

    scales: DataFrame
    categories: DataFrame

    @classmethod
    def learn(
        cls, training: DataFrame, output: Output, min_stays: int = 10
    ) -> "InputEncoding":
        """Fit an encoding on the raw columns of the training stays and save it to ``output``.

        Values that occur in at least ``min_stays`` stays are indexed from 1 by descending frequency.
        """
        counts = training.selectExpr(
            *[f"{clean_count(name)} AS {name}" for name in COUNT_COLUMNS]
        )
        scales = counts.unpivot([], None, "column_name", "value").groupBy("column_name")
        scales = scales.agg(
            avg("value").alias("mean"), stddev_samp("value").alias("stddev")
        )

        normalized = training.selectExpr(
            *[f"{normalize_text(name)} AS {name}" for name in INDEXED_COLUMNS]
        )
        value_counts = (
            normalized.unpivot([], None, "column_name", "value")
            .dropna()
            .groupBy("column_name", "value")
            .count()
        )
        value_counts = materialize(value_counts.filter(col("count") >= min_stays))
        indexed = with_running_aggregates(
            value_counts, ["column_name"], [desc("count"), "value"], number=position()
        )
        categories = indexed.selectExpr("column_name", "value", "int(number) AS number")
        return cls(
            output.write("input_scales", scales),
            output.write("input_categories", categories),
        )

    @classmethod
    def load(cls, output: Output) -> "InputEncoding":
        """Load the encoding most recently saved to ``output``."""
        return cls(output.read("input_scales"), output.read("input_categories"))

    def encode(self, stays: DataFrame) -> DataFrame:
        """Encode counts as z-scores and categories as indices. Missing, unseen and rare values map to 0."""
        scales = {row.column_name: row for row in self.scales.collect()}
        encoded = []
        for name in COUNT_COLUMNS:
            mean, stddev = (
                (scales[name].mean, scales[name].stddev)
                if name in scales
                else (None, None)
            )
            z_score = (expr(clean_count(name)) - mean) / stddev if stddev else lit(None)
            encoded.append(coalesce(z_score, lit(0.0)).alias(f"{name}_z"))
        for name in INDEXED_COLUMNS:
            lookup = self.categories.filter(col("column_name") == name)
            lookup = lookup.selectExpr(
                f"value AS {name}_value", f"number AS {name}_number"
            )
            stays = stays.join(
                lookup, expr(f"{normalize_text(name)} = {name}_value"), "left"
            )
            encoded.append(expr(f"coalesce({name}_number, 0) AS {name}_index"))
        return stays.select("encounter_id", *encoded)
