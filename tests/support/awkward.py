"""Small edge-case input tables. All people, addresses and corrupt files are synthetic."""

import random
from datetime import datetime, timedelta

from tests.support.tables import write_tables
from tests.support.zips import make_zip
from wardlake.schemas import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    DRUG_COLUMNS,
    TEXT_COLUMNS,
)

EDGE_CASE_NAMES = [
    *(
        ".hidden",
        "_SUCCESS",
        "__MACOSX/._x",
        "copy._COPYING_",
        "sp ace%20é.txt",
        "run 1:2.log",
        "old\\name",
    ),
    *(
        "scan[1]{a,b}*",
        "lot=1/x",
        "Notes",
        "notes",
        "e\u0301",
        "\u00e9",
        "📋",
        "Ａ",
        "padded ",
        "v1..2",
        "x.gz",
    ),
    *(
        "./dotted",
        "two//slashes",
        "%",
        "%.",
        "...",
        "line\nbreak",
        "/".join(["deep" * 20] * 9),
    ),
    *("lot=1", "long" * 80),
]

# Exceeds the maximum path length of any local file system.
TOO_LONG_NAME = "x" * 5000

ENCOUNTER_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b"\n1\n2,3\n",
    b"encounter_id",
    b"race,gender\nWhite,Male\n",
    b'"encounter_id,race\n1\n',
    b"\xef\xbb\xbf ENCOUNTER_ID ,Race,race,ward,,\r\n1, White ,Black,x,,\r\n\r\n2,caf\xe9,,,,\r\n \r\n1,?,,,,",
    b'encounter_id,race\n3,"a, b"\n4,"say ""hi"" "\n5,"open\n6,5"10\n7,"a"b\n8, "a,b"\n9,""\n10,""""\n"11",a\rb\n'
    b'12,"""\n13,"a""\nencounter_id,race\n14\n15,a,b\n,a\n?,a\n16,a""b\n17,last\r',
    b"encounter_id,num_procedures\n+1,-0\n007,2147483647\n1,2147483648\n9223372036854775807,1\n9223372036854775808,1\n"
    b"-9223372036854775808,1\n1.0,1\n1,1e3\n\t1,1\n1,\xd9\xa3\n-,1\n,x\n1,5L\n",
    b"encounter_id,updated_at,diag_1\n1,2024-02-29 23:59:59,038\n2,2023-02-29 00:00:00,1\n3,2024-01-01,1\n"
    b"4,2024-01-01T00:00:00,1\n5,2024-01-01 24:00:00,1\n6,2024-01-01 23:59:60,1\n7,0000-01-01 00:00:00,1\n"
    b"8,0001-01-01 00:00:00,v57\n9,2024-03-10 02:30:00,1\n10,1582-10-10 00:00:00,1\n11,2024-1-01 00:00:00,1\n"
    b"1,2024-02-29 23:59:59,250\n",
    b'encounter_id,medical_specialty\n20,"' + b'long, ""text"" ' * 5000 + b'"\n',
]

MAPPING_LINES = [
    *(
        "1,Before any section",
        " Admission_Type_ID , DESCRIPTION ",
        '1," Urgent, ""now"" "',
        "01,Said again",
    ),
    *(
        "2,NULL",
        "2,Too late",
        "3,",
        "4,null",
        "5,a,b",
        '6,"open',
        "1234567890,Too long",
        "-7,Signed",
        ",",
        "",
    ),
    *(
        "discharge_disposition_id,description",
        "11,Died",
        "1,Home",
        "admission_type_id,description",
        "7,Reopened",
    ),
    *(
        "1,Reopened too late",
        "8,description",
        "9,In a section named 8",
        ",description",
        "1,In a nameless one",
    ),
]

# Candidate values for each encounter column.
EDGE_CASE_VALUES = {
    **dict.fromkeys(
        TEXT_COLUMNS,
        [
            None,
            "",
            " ",
            "?",
            " ? ",
            "None",
            "NONE ",
            "a b",
            "É",
            "é",
            "📋",
            "Ａ",
            "\tx",
        ],
    ),
    **dict.fromkeys(COUNT_COLUMNS, [None, -1, 0, 0, 1, 2, 3, 7, 998, 999, 2**31 - 1]),
    **dict.fromkeys(CODE_COLUMNS, [None, -1, 1, 2, 3, 4, 7, 11, 12, 99]),
    **dict.fromkeys(
        DRUG_COLUMNS, [None, "No", "No", "no", " Steady", "UP", "Down ", "maybe"]
    ),
    **dict.fromkeys(
        DIAGNOSIS_COLUMNS,
        [
            None,
            "?",
            ".5",
            "?.1",
            "038",
            "38",
            "139",
            "140",
            "250.41",
            " 250 ",
            "250 .1",
            "250.411",
            "2500",
        ]
        + ["428.", "459", "460", "999", "V57", "v57.1", "E884", "e88", "٢٥٠", "428\n"],
    ),
    "hospital_id": [None, 1, 1, 2, 2**40],
    "patient_nbr": [None, *[7] * 20, *range(100, 140)],
    "age": [None, "[0-10)", " [60-70) ", "[90-100)", "[100-110)", "[10-30)", "65"],
    "weight": [None, "?"],
    "num_procedures": [None, 4],
    "readmitted": [None, "<30", " <30", ">30", "NO", "no ", "maybe", "?"],
}


def write_edge_case_tables(tables_dir, seed=0):
    rng = random.Random(seed)
    archives = _build_archives()
    responses = _build_responses(archives)
    urls = [row[0] for row in responses] + [
        None,
        "",
        " ",
        "HTTP://Unknown.example:80/x",
        "ftp://",
        "no-scheme",
    ]
    containers = [
        None,
        "patient-data",
        "a",
        "A",
        "new",
        "%",
        ".dot",
        "",
        ".",
        "..",
        "x/y",
    ]
    requests = [(url, f"own-{index}") for index, url in enumerate(urls)]
    requests += [
        (rng.choice(urls[: len(archives)] * 3 + urls), rng.choice(containers))
        for _ in range(150)
    ]
    requests += [(urls[1], "idle")]
    mapping_csv = "\r\n".join(MAPPING_LINES).encode("utf-8-sig")
    objects = [
        *[("a", f"raw-data/{name}", name.encode()[:3]) for name in EDGE_CASE_NAMES],
        *[
            ("a", f"raw-data/lot:{n}/diabetic_data.csv", content)
            for n, content in enumerate(ENCOUNTER_FILES)
        ],
        *[
            ("A", f"incoming/{n}.{'ZIP' if n % 2 else 'zip'}", body or b"")
            for n, body in enumerate(archives)
        ],
        *[
            ("A", key, ENCOUNTER_FILES[9])
            for key in ("raw-data/DIABETIC_DATA.CSV", "backup/diabetic_data.csv")
        ],
        *[
            ("A", key, archives[0])
            for key in ("incoming/zip", "other/incoming/x.zip", "raw-data/same")
        ],
        *[
            ("patient-data", f"raw-data/{key}", mapping_csv)
            for key in ("IDS_mapping.csv", "_x/ids_MAPPING.csv")
        ],
        *[("flat", key, b"") for key in ("raw-data", "incoming", "trailing/")],
    ]
    upload_keys = [
        "raw-data/../x",
        "/rooted",
        "..",
        "raw-data/same",
        *[f"raw-data/{name}" for name in EDGE_CASE_NAMES],
    ]
    uploads = [
        (
            source_id,
            index,
            rng.choice(containers[1:]),
            rng.choice(upload_keys),
            rng.randbytes(rng.randrange(3)),
        )
        for source_id in range(-3, 30)
        for index in range(10)
    ]
    encounters = _generate_encounters(rng)
    return write_tables(
        tables_dir,
        ingest_requests=[
            (source_id, *request)
            for source_id, request in zip(rng.sample(range(-9, 999), 999), requests)
        ],
        origin_responses=responses,
        store_containers=[
            (name,) for name in ("a", "patient-data", "idle", "zeros", "never-listed")
        ],
        stored_objects=objects,
        pending_uploads=shuffle_with_duplicates(rng, uploads),
        store_listings=shuffle_with_duplicates(rng, _generate_listings(rng)),
        encounters=shuffle_with_duplicates(rng, encounters),
        mapping_lines=list(enumerate(MAPPING_LINES, start=1))[::-1],
        prediction_log=shuffle_with_duplicates(rng, _generate_predictions(rng)),
    )


def shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _build_archives():
    simple_zip = make_zip(("d/", b""), ("d/a.csv", bytes(range(256))), ("same", b"one"))
    entries = [("first", b"1"), ("same", b"two"), ("third", b"3")]
    nested_zip = make_zip(
        ("in.ZIP", simple_zip),
        ("empty.zip", make_zip()),
        ("fake.zip", b"no"),
        ("plain.bin", simple_zip),
    )
    return [
        simple_zip,
        make_zip(),
        make_zip(("only/", b""), ("../folders/", b"")),
        make_zip(*[(name, name.encode()) for name in EDGE_CASE_NAMES]),
        make_zip(
            *[
                (f"{n}/diabetic_data.csv", content)
                for n, content in enumerate(ENCOUNTER_FILES)
            ]
        ),
        make_zip(("same", b"first"), ("between", b""), ("same", b"second!")),
        make_zip(
            ("same", b"first"), ("between", b""), ("same", b"second!"), corrupt=[0]
        ),
        make_zip(
            ("same", b"first"), ("between", b""), ("same", b"second!"), corrupt=[2]
        ),
        make_zip(("same", b"first"), ("../between", b""), ("same", b"last")),
        make_zip(*entries, corrupt=[1]),
        make_zip(*entries, encrypted=[1], corrupt=[1, 2]),
        make_zip(("ok", b""), ("/rooted", b"x")),
        make_zip(("a/..", b"x"), ("ok", b"")),
        make_zip(("cafX", b"x")).replace(b"cafX", b"caf\x82"),
        make_zip(
            ("d/", b""),
            ("outer.zip", nested_zip),
            ("broken.zip", nested_zip),
            ("../up.zip", simple_zip),
            corrupt=[2],
        ),
        simple_zip[:-10],
        b"<html>moved</html>",
        b"",
        None,
    ]


def _build_responses(archives):
    host = "https://files.example"
    responses = [
        (f"{host}/{index}.zip", 200, None, body) for index, body in enumerate(archives)
    ]
    responses += [
        (f"http://Mirror.example?s={status}", status, None, archives[0])
        for status in (204, 206, 404, None)
    ]
    responses += [
        (f"{host}/hop/{n}", 301 + n % 3, f"{host}/hop/{n - 1}", b"")
        for n in range(1, 40)
    ]
    return responses + [
        (f"{host}/hop/0", 200, f"{host}/ignored", archives[0]),
        (f"{host}/loop", 307, f"{host}/loop", None),
        (f"{host}/dead-end", 308, f"{host}/nowhere", None),
        (f"{host}/no-target", 302, "", None),
        (f"{host}/not-modified", 304, f"{host}/0.zip", None),
    ]


def _generate_listings(rng):
    keys = [
        *EDGE_CASE_NAMES,
        "",
        "/",
        "a//b.csv",
        "a/",
        "raw-data/diabetic_data.csv",
        "raw-data/IDS_mapping.csv",
    ]
    sizes = [0, 0, 1, 52_428, 52_429, 262_144, 786_432, 1_310_720, 2**40 + 262_144]
    rows = [("zeros", "x", datetime(2024, 1, 1), 0, None)]
    for container in ("a", "A", "patient-data", "gone"):
        for day in rng.sample(range(12), 5):
            listed_at = datetime(
                2024, 3, 5, 2, 30, 0, rng.randrange(10**6)
            ) + timedelta(days=day)
            for key in rng.sample(keys, 24):
                modified_at = rng.choice(
                    [None, datetime(2024, 1, 1), datetime(2024, 1, 2)]
                )
                rows.append((container, key, listed_at, rng.choice(sizes), modified_at))
    return rows


def _generate_encounters(rng):
    """Generate versioned encounters with boundary timestamps, skewed so that one patient has a third of them."""
    day_offsets = [-800, -367, -366, -365, -364, -31, -30, -1, 0, 0, 30, 31, 60]
    rows = []
    for encounter_id in range(-5, 600):
        for updated_day in rng.sample(range(-2, 3), rng.choice([1, 1, 2, 4])):
            admitted_at = datetime(2024, 1, 1) + timedelta(
                days=rng.choice(day_offsets), hours=rng.choice([0, 0, 23])
            )
            discharged_at = admitted_at + timedelta(hours=rng.choice([-1, 0, 0, 1, 24]))
            rows.append(
                {name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()}
                | {
                    "encounter_id": encounter_id,
                    "updated_at": datetime(2024, 1, 1) + timedelta(days=updated_day),
                    "admitted_at": rng.choice([None, *[admitted_at] * 12]),
                    "discharged_at": rng.choice([None, *[discharged_at] * 12]),
                }
            )
    return rows


def _generate_predictions(rng):
    scores = [
        None,
        float("nan"),
        -0.1,
        1.1,
        -0.0,
        0.0,
        1.0,
        0.07,
        0.29,
        0.57,
        0.58,
        0.069999999999,
        0.5,
        0.5,
        0.005,
    ]
    timestamps = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 1, 7),
        datetime(2024, 3, 10, 2, 30),
    ]
    rows = [
        (
            index,
            rng.choice([None, *range(650)]),
            rng.choice(["v1", "V1", "v2"]),
            rng.choice(timestamps),
            rng.choice(scores),
        )
        for index in range(2500)
    ]
    return rows + [
        (-encounter_id, encounter_id, f"used-once-{encounter_id}", timestamps[0], 0.3)
        for encounter_id in range(1, 9)
    ]
