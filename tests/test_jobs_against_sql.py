"""Jobs that can be expressed in SQL match the columns, types and rows of their reference queries."""

import pytest

from tests.support.tables import run_sql
from wardlake.plans import (
    exploration,
    exploration_sql,
    listings,
    listings_sql,
    stays,
    store,
)


def test_size_quantiles_are_within_rank_error(spark, tables_dir):
    sizes_by_folder = dict(
        run_sql(tables_dir, listings_sql.SORTED_SIZES_BY_TOP_FOLDER)[1]
    )
    estimates = listings.object_size_quantiles(spark, tables_dir).collect()
    assert sorted(row.top_folder for row in estimates) == sorted(sizes_by_folder)
    for top_folder, object_count, max_bytes, *quantiles in estimates:
        sizes = sizes_by_folder[top_folder]
        assert (object_count, max_bytes) == (len(sizes), sizes[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank for rank, size in enumerate(sizes, start=1) if size == estimate
            ]
            assert any(
                abs(rank - probability * object_count) <= 0.001 * object_count + 1
                for rank in ranks
            )


def test_patient_estimates_are_within_five_percent(spark, tables_dir):
    expected_dtypes, exact_rows = run_sql(
        tables_dir, exploration_sql.EXACT_DISTINCT_PATIENTS
    )
    result = exploration.distinct_patients_estimate(spark, tables_dir)
    estimates = {row[:2]: row for row in result.collect()}
    assert result.dtypes == expected_dtypes and len(estimates) == len(exact_rows)
    for hospital, year, stay_count, patient_count in exact_rows:
        assert estimates[hospital, year].stays == stay_count
        assert abs(estimates[hospital, year].patients - patient_count) <= max(
            2, 0.05 * patient_count
        )
