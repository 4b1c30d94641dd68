"""Small examples with hand-computed expected results. All stays, URLs and objects are synthetic."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from tests.support.sequential import md5
from tests.support.tables import assert_rows, write_tables
from wardlake.plans import exploration, listings, stays, store
from wardlake.schemas import COUNT_COLUMNS

DATA = "raw-data/diabetic_data.csv"
MAPPING = "raw-data/IDS_mapping.csv"
FIRST = datetime(2024, 1, 1)
THIRD = datetime(2024, 1, 3)
DECEMBER = date(2023, 12, 1)
MARCH = date(2024, 3, 1)


def make_stay(encounter_id, dates, bed_days, readmitted, **overrides):
    """Build an encounter record. ``dates`` holds the space-separated admission, discharge and update dates."""
    times = dict(
        zip(
            ("admitted_at", "discharged_at", "updated_at"),
            map(datetime.fromisoformat, dates.split()),
        )
    )
    defaults = {
        "patient_nbr": 1,
        "hospital_id": 7,
        "gender": "Female",
        "age": "[60-70)",
        "admission_type_id": 1,
    }
    fields = {
        "encounter_id": encounter_id,
        "time_in_hospital": bed_days,
        "readmitted": readmitted,
        "diag_1": "428",
    }
    return dict.fromkeys(COUNT_COLUMNS, 0) | defaults | times | fields | overrides


# Patient 1 is transferred on the day of discharge and readmitted 100 days later. Patient 2's outcome is pending.
ENCOUNTERS = [
    make_stay(
        1,
        "2023-12-01 2023-12-03 2023-12-20",
        2,
        "<30",
        diag_2="250.4",
        insulin="Up",
        metformin=" steady",
    ),
    make_stay(2, "2023-12-03 2023-12-07 2023-12-08", 4, "<30", hospital_id=9),
    make_stay(
        2,
        "2023-12-03 2023-12-07 2024-01-20",
        4,
        " no ",
        hospital_id=8,
        insulin="Steady",
        a1c_result=">7",
    ),
    *[
        make_stay(
            3, "2024-03-16 2024-03-22 2024-04-01", 6, ">30", gender="Male", diag_1="v57"
        )
    ]
    * 2,
    make_stay(
        4,
        "2024-03-20 2024-03-21 2024-03-25",
        999,
        None,
        patient_nbr=2,
        gender="?",
        diag_1="42",
        admission_type_id=5,
    ),
]

TABLES = {
    "encounters": ENCOUNTERS,
    "mapping_lines": list(
        enumerate(["admission_type_id,description", "1,Emergency", "1,Other"], start=1)
    ),
    "prediction_log": [
        (0, 3, "v1", datetime(2024, 3, 31), 0.9),
        *[
            (n, n, "v1", datetime(2024, 4, 2), score)
            for n, score in enumerate([0.8, 0.8, 0.2, 0.5], start=1)
        ],
        (5, 1, "v1", datetime(2024, 4, 3), 1.5),
    ],
    "ingest_requests": [
        *[
            (1, "http://a", "a"),
            (2, "http://a", "a"),
            (3, "HTTP://hop", None),
            (4, "", "a"),
        ],
        *[(5, "loop", "a"), (6, "http://busy", ".."), (7, "http://busy", "a")],
    ],
    "origin_responses": [
        *[("http://a", 200, None, b"1"), ("HTTP://hop", 302, "http://a")],
        *[("http://busy", 503), ("loop", 301, "loop")],
    ],
    "store_containers": [("a",), ("empty",)],
    "stored_objects": [("a", "x", b"1"), ("a", "z", b""), ("b", "x", b"1")],
    "pending_uploads": [
        (1, 9, "a", "x", b"22"),
        *[(2, 0, "a", "x", b"333")] * 2,
        (1, 1, "a", "../new", b""),
    ],
    "store_listings": [
        *[
            ("a", DATA, FIRST, 10),
            ("a", "gone", FIRST, 6),
            ("a", "same", FIRST, 0, FIRST),
        ],
        *[
            ("a", DATA, THIRD, 262_144),
            ("a", MAPPING, THIRD, 0),
            *[("a", "same", THIRD, 0, THIRD)] * 2,
        ],
    ],
}


def make_example_param(job, *rows, columns="*", where="true"):
    return pytest.param(job, columns.split(), where, rows, id=job.__name__)


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


def test_future_dated_stay_does_not_extend_follow_up(spark, tmp_path):
    recent_stay = make_stay(
        5, "2024-02-28 2024-03-01 2024-04-01", 2, None, patient_nbr=5
    )
    future_stay = make_stay(
        6, "2099-01-01 2099-01-02 2024-04-01", 1, None, patient_nbr=6
    )
    tables_dir = write_tables(
        tmp_path, encounters=[*ENCOUNTERS, recent_stay, future_stay]
    )
    assert_rows(
        exploration.time_to_readmission(spark, tables_dir),
        [("circulatory", 100, 1, 1, 1.0)],
    )
