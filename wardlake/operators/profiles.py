"""Data profiling for the stays table: column statistics, correlations and drift over time."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
)

from wardlake.functions.stays import (
    LABEL,
    is_before,
    clean_count,
    to_sql_literals,
    truncate_to_month,
)
from wardlake.operators.joins import null_safe_join
from wardlake.operators.stays import count_categories, current_stays
from wardlake.schemas import CODE_COLUMNS, COUNT_COLUMNS, TEXT_COLUMNS
from wardlake.workspace import materialize

DRIFT_COLUMNS = (
    "age",
    "race",
    "gender",
    "payer_code",
    "medical_specialty",
    "a1c_result",
    "insulin",
    *CODE_COLUMNS,
)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def profile_text_columns(encounters: DataFrame) -> DataFrame:
    """Return the missing count, distinct count, most frequent value and maximum length of each text column."""
    counts = count_categories(current_stays(encounters, *TEXT_COLUMNS), TEXT_COLUMNS)
    zero_counts = encounters.sparkSession.sql(
        f"SELECT explode(array({to_sql_literals(TEXT_COLUMNS)})), NULL, 0"
    )
    missing = "sum(stays) FILTER (WHERE category IS NULL)"
    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            expr("sum(stays) AS stays"),
            expr(f"{missing} AS missing"),
            expr(f"try_divide({missing}, sum(stays)) AS missing_share"),
            expr("count(category) AS distinct_values"),
            expr(
                "min_by(category, struct(-stays, category)) FILTER (WHERE category IS NOT NULL) AS top_value"
            ),
            expr("max(stays) FILTER (WHERE category IS NOT NULL) AS top_count"),
            expr("max(length(category)) AS max_length"),
        )
    )


def summarize_count_columns(encounters: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, range and exact quartiles per count column and label.

    A count column has at most 1,000 distinct values, so the statistics come from a histogram without sorting stays.
    """
    stays = current_stays(
        encounters, **{name: clean_count(name) for name in COUNT_COLUMNS}, label=LABEL
    )
    values = stays.unpivot("label", list(COUNT_COLUMNS), "column_name", "value")
    histogram = values.groupBy("column_name", "label", "value").agg(
        count("*").alias("stays"), count("value").alias("known")
    )
    window = Window.partitionBy("column_name", "label")
    histogram = histogram.withColumns(
        {
            "reached": F.sum("known").over(window.orderBy("value")),
            "n": F.sum("known").over(window),
            "mean": try_divide(
                F.sum(col("value") * col("known")).over(window),
                F.sum("known").over(window),
            ),
        }
    )
    quartiles = enumerate(("q1", "median", "q3"), start=1)
    return histogram.groupBy("column_name", "label", "n").agg(
        expr("sum(stays - known) AS missing"),
        expr("max(mean) AS mean"),
        expr("sqrt(try_divide(sum(known * power(value - mean, 2)), n - 1)) AS stddev"),
        expr("min(value) AS min_value"),
        *[
            expr(f"min(value) FILTER (WHERE 4 * reached >= {quartile} * n) AS {name}")
            for quartile, name in quartiles
        ],
        expr("max(value) AS max_value"),
    )


def correlate_count_columns(encounters: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the count columns and label, over stays where both are non-null.

    Integer sums make the result independent of row order and allow constant columns to be detected exactly.
    """
    variables = {name: clean_count(name) for name in COUNT_COLUMNS} | {"label": LABEL}
    names = sorted(variables)
    # Pre-aggregate by null pattern: stays missing the same variables contribute to the same pairs.
    partial_sums = (
        current_stays(encounters, **variables)
        .groupBy(*[expr(f"{name} IS NULL AS lacks_{name}") for name in names])
        .agg(
            expr("count(*) AS stays"),
            *[expr(f"sum({name}) AS {name}") for name in names],
            *[
                expr(f"sum({a} * {b}) AS {a}_by_{b}")
                for a, b in combinations_with_replacement(names, 2)
            ],
        )
    )
    # A placeholder row leaves the sums unchanged but ensures every pair has a result even on empty input.
    partial_sums = partial_sums.unionByName(
        encounters.sparkSession.sql("SELECT 0L AS stays"), allowMissingColumns=True
    )

    terms = ("n", "sx", "sy", "sxx", "syy", "sxy")
    pairs = [
        f"'{a}', '{b}', stays, {a}, {b}, {a}_by_{a}, {b}_by_{b}, {a}_by_{b}"
        for a, b in combinations(names, 2)
    ]
    denominator = "sqrt(double(n * sxx - sx * sx) * double(n * syy - sy * sy))"
    return (
        partial_sums.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_a, column_b, {', '.join(terms)})"
        )
        .groupBy("column_a", "column_b")
        .agg(
            *[
                expr(
                    f"CAST(sum(IF(sxy IS NULL, 0, {term})) AS decimal(18, 0)) AS {term}"
                )
                for term in terms
            ]
        )
        .withColumn("r", expr(f"try_divide(double(n * sxy - sx * sy), {denominator})"))
        .selectExpr(
            "column_a",
            "column_b",
            "bigint(n) AS n",
            "IF(abs(r) > 1, sign(r), r) AS correlation",
        )
    )


def estimate_distinct_patients(encounters: DataFrame) -> DataFrame:
    """Count stays and approximate distinct patients per hospital and admission year. Null keys mark totals.

    One HyperLogLog sketch is built per hospital and year, and the sketches are merged to compute the totals.
    """
    stays = current_stays(
        encounters, "hospital_id", "patient_nbr", admission_year="year(admitted_at)"
    )
    group_keys = ["hospital_id", "admission_year"]
    sketches = (
        stays.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("stays"),
            hll_sketch_agg("patient_nbr", SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches.cube(*group_keys).agg(
        F.sum("stays").alias("stays"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    )


def compute_feature_drift(
    encounters: DataFrame, baseline_before: date, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the population stability index (PSI) per column and admission month against the earlier baseline.

    Add-one smoothing is applied to both sides for every category in the month or the baseline. With smoothed
    counts m and b and their totals M and B, the PSI is sum((m/M - b/B) * ln(m/b)). The sums are computed once
    for an empty month, where every m is 1, then corrected for the categories present in each actual month. This
    avoids a cross join of months with baseline categories.
    """
    stays = current_stays(
        encounters,
        *columns,
        dated="admitted_at IS NOT NULL",
        admission_month=f"IF({is_before('admitted_at', baseline_before)}, NULL, {truncate_to_month('admitted_at')})",
    )
    counts = materialize(
        count_categories(stays.filter("dated"), columns, per=["admission_month"])
    )
    baseline = counts.filter("admission_month IS NULL").selectExpr(
        "column_name", "category", "stays + 1 AS b"
    )
    monthly_counts = counts.filter("admission_month IS NOT NULL").selectExpr(
        "*", "stays + 1 AS m"
    )

    empty_month_sums = baseline.groupBy("column_name").agg(
        expr("count(*) AS m_total"),
        expr("sum(b) AS b_total"),
        expr("sum(ln(1 / b)) AS m_terms"),
        expr("sum(b * ln(1 / b)) AS b_terms"),
    )
    corrections = (
        null_safe_join(monthly_counts, baseline, ["column_name", "category"], "left")
        .fillna({"b": 1})
        .groupBy("admission_month", "column_name")
        .agg(
            expr("sum(stays) AS stays"),
            expr("count_if(b = 1) AS new_values"),
            expr("sum(m * ln(m / b) - ln(1 / b)) AS m_correction"),
            expr("sum(b * ln(m)) AS b_correction"),
        )
    )
    psi = """(m_terms + m_correction) / (m_total + new_values + stays)
           - (b_terms + b_correction) / (b_total + new_values)"""
    sums = corrections.join(empty_month_sums, "column_name", "left").fillna(0)
    return sums.selectExpr(
        "admission_month", "column_name", "stays", f"greatest({psi}, 0) AS psi"
    )
