"""Small tables with a known readmission signal and some edge-case rows. All encounters are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from tests.support.awkward import EDGE_CASE_VALUES, shuffle_with_duplicates
from tests.support.tables import write_tables
from tests.support.zips import make_zip
from wardlake.schemas import ENCOUNTER_TYPES

NUM_STAYS = 4000


def write_synthetic_signal_tables(tables_dir, seed=0):
    """Write tables in which only emergency visits and discharge to further care increase readmission risk."""
    rng = random.Random(seed)
    stays = [_generate_stay(rng, encounter_id) for encounter_id in range(-5, NUM_STAYS)]
    stale_versions = [
        _generate_stay(rng, stay["encounter_id"]) | {"updated_at": datetime(2020, 1, 1)}
        for stay in stays[::40]
    ]
    predictions = [
        (
            index,
            stay["encounter_id"],
            "guess",
            stay["updated_at"] - timedelta(days=30),
            rng.uniform(-0.1, 0.6),
        )
        for index, stay in enumerate(stays)
    ]
    csv_buffer = io.StringIO()
    writer = csv.DictWriter(csv_buffer, list(ENCOUNTER_TYPES))
    writer.writeheader()
    writer.writerows(stays + stale_versions)
    return write_tables(
        tables_dir,
        encounters=shuffle_with_duplicates(rng, stays + stale_versions),
        prediction_log=shuffle_with_duplicates(rng, predictions),
        ingest_requests=[(1, "stays.zip"), (2, None), (3, "stays.zip", "copy")],
        origin_responses=[
            (
                "stays.zip",
                200,
                None,
                make_zip(("diabetic_data.csv", csv_buffer.getvalue().encode())),
            )
        ],
    )


def _generate_stay(rng, encounter_id):
    emergency_visits = rng.choice([0, 0, 0, 1, 2, 6])
    disposition = rng.choice([1, 1, 3])
    readmission_prob = 1 / (
        1 + math.exp(4 - 1.5 * math.log1p(emergency_visits) - 2 * (disposition == 3))
    )
    admitted_at = datetime(2022, 7, 1) + timedelta(days=rng.randrange(900))
    stay = {
        "encounter_id": encounter_id,
        "patient_nbr": rng.randrange(NUM_STAYS // 2),
        "hospital_id": rng.choice([1, 1, 2, 3]),
        "admitted_at": None if rng.random() < 0.02 else admitted_at,
        "discharged_at": admitted_at + timedelta(days=3),
        "updated_at": admitted_at + timedelta(days=33),
        "gender": rng.choice(["Female", "Male"]),
        "a1c_result": "None",
        "number_inpatient": rng.choice([0, 0, 1]),
        "number_emergency": emergency_visits,
        "discharge_disposition_id": disposition,
        "readmitted": (
            None
            if rng.random() < 0.15
            else "<30" if rng.random() < readmission_prob else "NO"
        ),
    }
    return stay | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.02
    }
