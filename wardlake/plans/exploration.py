"""Exploratory reports on the hospital stays in ``encounters`` and their readmission rates.

Only the latest version of each stay is used. Its label is 1 for readmission within 30 days, 0 for later or no
readmission, and null while the outcome is unknown.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import follow_up, profiles, readmissions
from wardlake.plans import CUTOFF
from wardlake.sources.inputs import read_table


def profile_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each text column: missing and distinct counts, most frequent value and maximum length.

    Values are trimmed and lowercased first. An empty string or a question mark is treated as missing.
    """
    return profiles.profile_text_columns(read_table(spark, tables_dir, "encounters"))


def summarize_count_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize length of stay, procedures, medications and prior visits by outcome.

    Returns one row per count column and label, including the null label. Quartiles are exact.
    """
    return profiles.summarize_count_columns(read_table(spark, tables_dir, "encounters"))


def correlate_count_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations among the count columns and the label.

    This helps identify redundant and predictive features. Each pair uses all stays where both values are non-null.
    """
    return profiles.correlate_count_columns(read_table(spark, tables_dir, "encounters"))


def distinct_patients_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct patient counts per hospital and network-wide, by admission year and overall.

    A null hospital or year marks a total over that dimension, in which each patient is counted once. ``stays`` is
    exact, and ``patients`` is usually accurate to within one or two percent.
    """
    return profiles.estimate_distinct_patients(
        read_table(spark, tables_dir, "encounters")
    )


def input_drift(
    spark: SparkSession, tables_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Measure monthly feature drift against a baseline of stays admitted before ``cutoff``.

    Drift can reveal a stale model before outcomes are known. Returns a population stability index (PSI) per column
    for each admission month after the baseline; 0 means no drift.
    """
    return profiles.compute_feature_drift(
        read_table(spark, tables_dir, "encounters"), cutoff
    )


def readmission_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the readmission rate per category of each drug, test, payer, specialty and admission code column.

    Only labelled stays are used, and null is its own category. ``lift`` is the ratio of a category's rate to the
    overall rate for those stays.
    """
    return readmissions.compute_rates_by_category(
        read_table(spark, tables_dir, "encounters")
    )


def readmission_by_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute stay counts, patient counts and readmission rates by race, gender and age, with all subtotals.

    Only labelled stays are used. ``grouped_by`` lists each row's grouping columns, to distinguish a missing value
    from a subtotal.
    """
    return readmissions.compute_rates_by_demographics(
        read_table(spark, tables_dir, "encounters")
    )


def readmission_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the readmission rate for each diagnosis and each pair of co-occurring diagnoses.

    Codes are truncated at the decimal point, and a stay's three diagnosis columns are treated as unordered. Rows
    for a single diagnosis have a null ``second_diagnosis``.
    """
    return readmissions.compute_rates_by_diagnosis(
        read_table(spark, tables_dir, "encounters")
    )


def readmission_by_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each hospital's observed readmissions with the number expected from its case mix.

    Unadjusted rates would penalize hospitals with sicker patients. A ``ratio`` above 1 means more readmissions than
    the network average for similar stays.
    """
    return readmissions.compute_rates_by_hospital(
        read_table(spark, tables_dir, "encounters")
    )


def frequent_drug_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent drug combinations and their readmission rates.

    The minimum support is 0.1% of stays. A stay supports an itemset if it includes every drug in the set, with or
    without other drugs.
    """
    return readmissions.find_frequent_drug_sets(
        read_table(spark, tables_dir, "encounters")
    )


def a1c_testing_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare readmissions after stays with and without an HbA1c test, stratified by case mix.

    Returns an odds ratio and 95% confidence interval per diagnosis group. A ratio below 1 means tested patients are
    readmitted less often.
    """
    return readmissions.estimate_a1c_testing_effect(
        read_table(spark, tables_dir, "encounters")
    )


def time_to_readmission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the time from discharge to readmission per diagnosis group, to guide follow-up timing.

    The curves span the full observation period and are derived from admissions rather than the reported labels. A
    transfer on the day of discharge does not count as a readmission.
    """
    return follow_up.estimate_time_to_readmission(
        read_table(spark, tables_dir, "encounters")
    )
