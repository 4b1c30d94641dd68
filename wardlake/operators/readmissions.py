"""30-day readmission rates, broken down by various dimensions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, grouping, try_divide, when

from wardlake.functions.stays import (
    A1C_TESTED,
    LABEL,
    MAX_COUNT,
    diagnosis_group,
    diagnosis_stem,
    drug_flag,
    normalize_text,
)
from wardlake.operators.joins import null_safe_join
from wardlake.operators.stays import (
    count_categories,
    current_stays,
    labelled_stays,
    might_have_multiple_versions,
)
from wardlake.schemas import CODE_COLUMNS, DIAGNOSIS_COLUMNS, DRUG_COLUMNS
from wardlake.workspace import materialize

CATEGORY_COLUMNS = (
    *DRUG_COLUMNS,
    *CODE_COLUMNS,
    "payer_code",
    "medical_specialty",
    "weight",
    "max_glu_serum",
    "a1c_result",
    "med_change",
    "diabetes_med",
)
DEMOGRAPHIC_COLUMNS = ("race", "gender", "age")

# Stays are stratified by age, admission type and number of prior inpatient visits (0, 1 or 2+).
STRATUM = {
    "age": normalize_text("age"),
    "admission_type_id": "admission_type_id",
    "visits": f"IF(number_inpatient BETWEEN 0 AND {MAX_COUNT}, least(number_inpatient, 2), NULL)",
}

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def compute_rates_by_category(
    encounters: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute the readmission rate per column and value, including null, and its ``lift`` over the overall rate."""
    stays = labelled_stays(
        encounters, *columns, revised=might_have_multiple_versions(encounters)
    )
    counts = count_categories(stays, columns, per=["label"])
    rates = materialize(
        counts.groupBy("column_name", "category").agg(
            expr("sum(stays) AS stays"), expr("sum(stays * label) AS readmissions")
        )
    )
    rate = expr("readmissions / stays")
    overall_rate = rates.selectExpr("sum(readmissions) / sum(stays)").scalar()
    return rates.withColumns({"rate": rate, "lift": try_divide(rate, overall_rate)})


def compute_rates_by_demographics(encounters: DataFrame) -> DataFrame:
    """Compute stays, distinct patients and rate for each grouping set of race, gender and age, named in ``grouped_by``.

    A cube replicates its input for all eight grouping sets. Most patients have the same demographics in every stay
    and can't be double-counted, so they are pre-aggregated; only the rest enter the cube individually.
    """
    stays = labelled_stays(
        encounters,
        "patient_nbr",
        **{name: normalize_text(name) for name in DEMOGRAPHIC_COLUMNS},
    )
    sums = [F.sum(name).alias(name) for name in ("stays", "readmissions")]
    grouped_by = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in DEMOGRAPHIC_COLUMNS]
    )
    return (
        stays.groupBy("patient_nbr", *DEMOGRAPHIC_COLUMNS)
        .agg(*_rate_aggregates())
        .withColumn(
            "varying_patient",
            expr("IF(count(*) OVER (PARTITION BY patient_nbr) > 1, patient_nbr, NULL)"),
        )
        .groupBy("varying_patient", *DEMOGRAPHIC_COLUMNS)
        .agg(
            *sums,
            expr("count(patient_nbr) - count(varying_patient) AS constant_patients"),
        )
        .cube(*DEMOGRAPHIC_COLUMNS)
        .agg(
            *sums,
            grouped_by.alias("grouped_by"),
            expr(
                "sum(constant_patients) + count(DISTINCT varying_patient) AS patients"
            ),
        )
        .withColumn("rate", expr("readmissions / stays"))
        .select(
            "grouped_by",
            *DEMOGRAPHIC_COLUMNS,
            "stays",
            "patients",
            "readmissions",
            "rate",
        )
    )


def compute_rates_by_diagnosis(encounters: DataFrame) -> DataFrame:
    """Compute the readmission rate per diagnosis and per pair of diagnoses that co-occur in a stay."""
    stems = ", ".join(diagnosis_stem(name) for name in DIAGNOSIS_COLUMNS)
    stays = labelled_stays(
        encounters,
        codes=f"sort_array(array_except(array({stems}), array('', '?', NULL)))",
    )
    # A stay has three diagnosis columns, so it yields at most three codes and three pairs.
    indices = range(len(DIAGNOSIS_COLUMNS))
    items = [f"{i}, get(codes, {i}), NULL" for i in indices]
    items += [
        f"{j}, get(codes, {i}), get(codes, {j})" for i, j in combinations(indices, 2)
    ]
    stacked = stays.selectExpr(
        "*",
        f"stack({len(items)}, {', '.join(items)}) AS (last, diagnosis, second_diagnosis)",
    )
    return (
        stacked.filter("last < array_size(codes)")
        .groupBy("diagnosis", "second_diagnosis")
        .agg(*_rate_aggregates())
    )


def compute_rates_by_hospital(encounters: DataFrame) -> DataFrame:
    """Compute each hospital's observed readmissions, the number ``expected`` for its case mix, and their ``ratio``."""
    stays = labelled_stays(encounters, "hospital_id", **STRATUM)
    hospital_strata = (
        stays.dropna(subset="hospital_id")
        .groupBy("hospital_id", *STRATUM)
        .agg(*_rate_aggregates())
    )
    rate = F.sum("readmissions") / F.sum("stays")
    network_rates = hospital_strata.groupBy(*STRATUM).agg(rate.alias("network_rate"))
    hospitals = (
        null_safe_join(hospital_strata, network_rates, list(STRATUM))
        .groupBy("hospital_id")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("readmissions").alias("readmissions"),
            rate.alias("rate"),
            expr("sum(stays * network_rate) AS expected"),
        )
    )
    return hospitals.withColumn("ratio", try_divide("readmissions", "expected"))


def estimate_a1c_testing_effect(encounters: DataFrame) -> DataFrame:
    """Estimate the readmission odds ratio of HbA1c-tested versus untested stays per diagnosis group, with a 95% CI.

    Stays are compared within strata, which are pooled into a Mantel-Haenszel ``odds_ratio`` with the
    Robins-Breslow-Greenland variance. The result shows association, not necessarily causation.
    """
    stays = labelled_stays(
        encounters,
        diagnosis_group=diagnosis_group("diag_1"),
        tested=A1C_TESTED,
        **STRATUM,
    )
    strata = stays.groupBy("diagnosis_group", *STRATUM).agg(
        expr("count(*) AS stays"),
        expr("count_if(tested) AS tested_stays"),
        expr(
            "count_if(tested AND label = 1) / count(*) * count_if(NOT tested AND label = 0) AS higher"
        ),
        expr(
            "count_if(tested AND label = 0) / count(*) * count_if(NOT tested AND label = 1) AS lower"
        ),
        expr("count_if(int(tested) = label) / count(*) AS concordant"),
    )
    variance = """try_divide(sum(concordant * higher), sum(higher) * sum(higher))
                + try_divide(sum(concordant * lower + (1 - concordant) * higher), sum(higher) * sum(lower))
                + try_divide(sum((1 - concordant) * lower), sum(lower) * sum(lower))"""
    odds_ratio = "try_divide(sum(higher), sum(lower))"
    margin = f"exp({CONFIDENCE_Z_SCORE} * sqrt(({variance}) / 2))"
    return strata.groupBy("diagnosis_group").agg(
        expr("sum(stays) AS stays"),
        expr("sum(tested_stays) AS tested_stays"),
        expr(f"{odds_ratio} AS odds_ratio"),
        expr(f"{odds_ratio} / {margin} AS odds_ratio_low"),
        expr(f"{odds_ratio} * {margin} AS odds_ratio_high"),
    )


def find_frequent_drug_sets(
    encounters: DataFrame, inverse_min_support: int = 1000
) -> DataFrame:
    """Return the support and readmission rate of each drug set with support of at least ``1 / inverse_min_support``.

    With ten drugs, each set is a 10-bit mask. Stays are counted by exact mask in one pass, and only the
    resulting counts (at most 1,024) are exploded to their subsets.
    """
    drug_bits = {drug: 1 << i for i, drug in enumerate(sorted(DRUG_COLUMNS))}
    drug_mask = " + ".join(
        f"{drug_flag(drug)} * {bit}" for drug, bit in drug_bits.items()
    )
    mask_counts = (
        current_stays(encounters, taken=drug_mask, label=LABEL)
        .groupBy("taken")
        .agg(
            count("*").alias("stays"),
            count("label").alias("labelled"),
            F.sum("label").alias("readmissions"),
        )
    )
    mask_counts = materialize(mask_counts)
    subsets = expr("explode(filter(sequence(0, taken), part -> (part & taken) = part))")
    itemsets = (
        mask_counts.withColumn("drug_set", subsets)
        .groupBy("drug_set")
        .agg(
            F.sum("stays").alias("stays"),
            expr("try_divide(sum(readmissions), sum(labelled)) AS rate"),
        )
    )
    itemsets = itemsets.withColumn(
        "all_stays", mask_counts.agg(F.sum("stays")).scalar()
    )
    drug_names = ", ".join(
        f"IF((drug_set & {bit}) > 0, '{drug}', NULL)" for drug, bit in drug_bits.items()
    )
    return itemsets.filter(
        f"drug_set > 0 AND stays * {inverse_min_support} >= all_stays"
    ).selectExpr(
        f"concat_ws('+', {drug_names}) AS drugs",
        "bit_count(drug_set) AS set_size",
        "stays",
        "stays / all_stays AS support",
        "rate",
    )


def _rate_aggregates() -> list[Column]:
    stays, readmissions = count("*"), F.sum("label")
    return [
        stays.alias("stays"),
        readmissions.alias("readmissions"),
        (readmissions / stays).alias("rate"),
    ]
