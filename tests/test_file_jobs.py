"""Test the CSV jobs against a line-by-line reference implementation built on Python's csv module."""

import re
from collections import defaultdict
from datetime import datetime

import pytest

from tests.support import sequential
from tests.support.tables import assert_rows
from wardlake.plans import streams


def read_data_files(tables_dir):
    return sequential.read_landed_files(
        sequential.load_stored_objects(tables_dir), "diabetic_data.csv"
    )


def code_lists(mapping_files):
    codes = {}
    for key, lines in mapping_files.items():
        section = None
        for fields, quotes_closed in map(sequential.split, lines):
            if quotes_closed and len(fields) == 2:
                if fields[1].lower() == "description":
                    section = fields[0].lower()
                elif section is not None and re.fullmatch("[0-9]{1,9}", fields[0]):
                    codes.setdefault(
                        (*key, section, int(fields[0])),
                        None if fields[1] in ("", "NULL") else fields[1],
                    )
    return codes


def load_code_mappings(tables_dir):
    return code_lists(
        sequential.read_landed_files(
            sequential.load_stored_objects(tables_dir), "ids_mapping.csv"
        )
    )


def group_lines_by_stay(objects):
    versions = defaultdict(list)
    for *source_location, error, values in sequential.parse_data_lines(objects):
        if not error:
            updated_at = values["updated_at"]
            versions[values["encounter_id"]].append(
                (bool(updated_at), updated_at or datetime.min, source_location, values)
            )
    return versions


def test_stream_encounter_files(spark, tables_dir):
    def parse_encounter_id(record):
        try:
            return record and sequential.cast_value(
                record.get("encounter_id"), "bigint"
            )
        except ValueError:
            return None

    expected = []
    for key, lines in read_data_files(tables_dir).items():
        encounter_ids = [
            parse_encounter_id(record) for _, record in sequential.records(lines)
        ]
        expected.append(
            (
                *key,
                len(encounter_ids) - encounter_ids.count(None),
                encounter_ids.count(None),
                len(set(encounter_ids) - {None}),
            )
        )
    assert_rows(streams.stream_encounter_files(spark, tables_dir), expected)
