"""Models are evaluated on held-out stays, using the number of prior inpatient visits as the baseline."""

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Row
from tests.support.sequential import auc
from tests.support.tables import read_rows
from wardlake.models.importance import with_permuted_columns
from wardlake.models.promotion import PromotionPolicy
from wardlake.operators.stays import current_stays
from wardlake.sources.inputs import read_table
from wardlake.sources.local import create_local_df
from wardlake.workspace import materialize

CUTOFF = datetime(2024, 1, 1)


def get_latest_stays(versions):
    """Return the latest version of each stay with its label, keyed by encounter ID."""
    stays = {
        row["encounter_id"]: row
        for row in sorted(versions, key=lambda row: row["updated_at"])
    }
    labels = {"<30": 1, ">30": 0, "no": 0}
    return {
        key: row | {"label": labels.get((row["readmitted"] or "").strip().lower())}
        for key, row in stays.items()
    }


def is_training(stay):
    return stay["admitted_at"] is not None and stay["admitted_at"] < CUTOFF


def baseline_auc(stays):
    return auc(
        [stay["label"] for stay in stays],
        [stay["number_inpatient"] or 0 for stay in stays],
    )


@pytest.fixture(scope="module", params=["sample", "planted"])
def stays_dir(request):
    """Return the directory of the sample tables, or of small tables with edge cases and a known readmission signal."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def stays(stays_dir):
    return get_latest_stays(read_rows(stays_dir, "encounters"))


@pytest.fixture(scope="module")
def labelled(stays):
    return [stay for stay in stays.values() if stay["label"] is not None]


@pytest.fixture(scope="module")
def held_out(labelled):
    return [stay for stay in labelled if not is_training(stay)]


def test_columns_are_permuted_across_all_partitions(spark):
    stays = spark.range(0, 400, numPartitions=4).selectExpr(
        "id AS encounter_id", "id AS value"
    )
    permutation = dict(
        with_permuted_columns(stays, ["value"], seed=1)
        .select("value", "donor.value")
        .collect()
    )
    assert sorted(permutation) == sorted(permutation.values()) == list(range(400))
    assert (
        sum(
            original // 100 != permuted // 100
            for original, permuted in permutation.items()
        )
        > 250
    )


@pytest.mark.parametrize(
    "stay_count, area, brier, approved",
    [
        (500, 0.71, 0.09, True),
        (500, 0.701, 0.09, False),
        (500, 0.8, 0.11, False),
        (50, 0.9, 0.01, False),
    ],
)
def test_promotion_requires_auc_margin_no_brier_regression_and_enough_stays(
    stay_count, area, brier, approved
):
    incumbent = Row(stays=stay_count, auc=0.7, brier=0.1)
    assert (
        PromotionPolicy().approves(
            Row(stays=stay_count, auc=area, brier=brier), incumbent
        )
        is approved
    )
