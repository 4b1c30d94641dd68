"""Deduplication shuffles only stays with multiple versions, and its results match a full shuffle."""

from collections import Counter

import pytest

from tests.support.plans import count_rows_shuffled_by
from wardlake.operators import key_filter, readmissions
from wardlake.operators.stays import (
    current_stays,
    labelled_stays,
    might_have_multiple_versions,
    validate_stays,
)
from wardlake.schemas import ENCOUNTER_TYPES
from wardlake.sources.inputs import read_table
from wardlake.workspace import materialize


def create_encounter_versions(spark, count, partitions=4, **exprs):
    """Build an ``encounters`` DataFrame from SQL expressions over ``id``. The remaining columns are null."""
    exprs = {"encounter_id": "id", "updated_at": "timestamp_seconds(id)", **exprs}
    columns = [
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in ENCOUNTER_TYPES.items()
    ]
    return materialize(
        spark.range(count, numPartitions=partitions).selectExpr(*columns)
    )


def test_validation_shuffles_only_revised_stays(spark):
    # The first 100 of 2,000 stays have a second version that fills in the patient number.
    validated = validate_stays(
        create_encounter_versions(
            spark, 2100, encounter_id="id % 2000", patient_nbr="IF(id < 2000, NULL, id)"
        )
    )
    rows = validated.collect()
    assert sorted(row.encounter_id for row in rows) == list(range(2000))
    assert sorted(
        row.encounter_id for row in rows if "missing_patient" not in row.problems
    ) == list(range(100))
    assert 100 <= count_rows_shuffled_by(validated, "encounter_id") < 250


def test_rates_by_category_shuffle_only_revised_stays(spark, monkeypatch):
    # Skip materializing the counts so that their shuffles appear in the result's query plan.
    monkeypatch.setattr(readmissions, "materialize", lambda df: df)
    label = "IF(id < 2000, 'NO', '<30')"
    encounters = create_encounter_versions(
        spark, 2100, encounter_id="id % 2000", insulin="'Up'", readmitted=label
    )
    rates = readmissions.compute_rates_by_category(encounters, ["insulin"])
    assert rates.collect() == [("insulin", "up", 2000, 100, 0.05, 1.0)]
    assert 100 <= count_rows_shuffled_by(rates, "encounter_id") < 250


def test_rates_by_category_count_each_labelled_current_version_once(spark):
    # Stay 1's latest label is null, stay 2 is duplicated, stay 3 has no label, and the last two rows have null IDs.
    encounters = create_encounter_versions(
        spark,
        7,
        encounter_id="get(array(0, 1, 1, 2, 3, NULL, NULL), int(id))",
        insulin="get(array(' UP ', 'Down', 'Down', 'up', 'No', 'No', '?'), int(id))",
        readmitted="get(array('<30', '<30', NULL, 'NO', '?', '<30', '>30'), int(id))",
    )
    rates = readmissions.compute_rates_by_category(
        encounters.union(encounters.filter("encounter_id = 2")), ["insulin"]
    )
    assert set(rates.collect()) == {
        ("insulin", "up", 2, 1, 0.5, 1.5),
        ("insulin", None, 1, 0, 0.0, 0.0),
    }
    assert readmissions.compute_rates_by_category(encounters.limit(0)).collect() == []


def test_stay_with_many_versions_is_reduced_before_shuffle(spark):
    validated = validate_stays(
        create_encounter_versions(
            spark, 2000, encounter_id="IF(id % 5 = 0, -1, id)", patient_nbr="id"
        )
    )
    assert [
        row.patient_nbr for row in validated.collect() if row.encounter_id == -1
    ] == [1995]
    assert count_rows_shuffled_by(validated, "encounter_id") < 100


@pytest.mark.parametrize("filter_words", [1, key_filter.MAX_WORDS])
@pytest.mark.parametrize("pick", [current_stays, labelled_stays])
def test_edge_cases_match_full_shuffle_at_any_filter_saturation(
    spark, awkward_dir, monkeypatch, pick, filter_words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", filter_words)
    edge_cases = create_encounter_versions(
        spark,
        300,
        encounter_id="IF(id < 3, NULL, 1000000 + id % 200)",
        updated_at="IF(id % 7 = 0, NULL, timestamp_seconds(id))",
        patient_nbr="id",
        readmitted="get(array('<30', ' NO ', '?', NULL, ''), int(id % 3 + id DIV 100))",
    )
    encounters = edge_cases.union(edge_cases.filter("patient_nbr % 10 = 0")).union(
        read_table(spark, awkward_dir, "encounters")
    )
    actual = pick(
        encounters, *ENCOUNTER_TYPES, revised=might_have_multiple_versions(encounters)
    )
    expected = pick(encounters, *ENCOUNTER_TYPES)
    assert actual.dtypes == expected.dtypes and Counter(actual.collect()) == Counter(
        expected.collect()
    )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_null_encounter_ids_deduplicate_to_one_stay(spark, count):
    validated = validate_stays(
        create_encounter_versions(spark, count, encounter_id="NULL", patient_nbr="id")
    )
    assert (
        validated.select("encounter_id", "patient_nbr").collect()
        == [(None, count - 1)][:count]
    )
