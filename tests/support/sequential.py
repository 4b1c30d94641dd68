"""Sequential reference implementations that compute expected results for the archive and file jobs."""

import csv
import hashlib
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime

from tests.support.tables import read_rows
from wardlake.schemas import ENCOUNTER_TYPES

# Sentinel response for a URL that exceeds the redirect limit.
REDIRECT_LOOP_RESPONSE = {"status_code": None}


def md5(content):
    return hashlib.md5(content).hexdigest()


def get_size_and_md5(content):
    return (None, None) if content is None else (len(content), md5(content))


def try_open_zip(body):
    try:
        return zipfile.ZipFile(io.BytesIO(body or b""))
    except zipfile.BadZipFile:
        return None


def try_read_entry(archive, entry):
    try:
        return archive.read(entry)
    except Exception:
        return None


def is_unsafe_path(name):
    return name[:1] == "/" or "/../" in f"/{name}/"


def members(body):
    """Return ``(index, name, content, error)`` for each file in an archive, up to and including the first failure."""
    archive = try_open_zip(body)
    if archive is None:
        return [(None, None, None, "bad_archive")]
    results = []
    for index, name in enumerate(archive.namelist()):
        if name[-1:] != "/" and not (results and results[-1][3]):
            content = None if is_unsafe_path(name) else try_read_entry(archive, name)
            results.append(
                (index, name, content, "bad_member" if content is None else None)
            )
    return results


def load_response_bodies(tables_dir):
    responses = read_rows(tables_dir, "origin_responses")
    return {
        row["url"]: row["body"] or b"" for row in responses if row["status_code"] == 200
    }


def load_stored_objects(tables_dir):
    return {
        (row["container"], row["object_key"]): row["content"]
        for row in read_rows(tables_dir, "stored_objects")
    }


class ReferenceIngest:
    """Run all ingest requests in order against an in-memory object store."""

    def __init__(self, tables_dir):
        self.responses = {
            row["url"]: row for row in read_rows(tables_dir, "origin_responses")
        }
        self.before = load_stored_objects(tables_dir)
        self.after = dict(self.before)
        self.writers = defaultdict(dict)
        self.outcomes = []
        for request in sorted(
            read_rows(tables_dir, "ingest_requests"), key=lambda row: row["source_id"]
        ):
            container = (
                "patient-data" if request["container"] is None else request["container"]
            )
            error = self._run(request["source_id"], request["url"], container)
            self.outcomes.append(
                (request["source_id"], request["url"], container, error)
            )

    def answer(self, url, redirects_left=30):
        response = self.responses.get(url)
        if (
            response
            and response["status_code"] in (301, 302, 303, 307, 308)
            and response["redirect_url"]
        ):
            return (
                self.answer(response["redirect_url"], redirects_left - 1)
                if redirects_left
                else REDIRECT_LOOP_RESPONSE
            )
        return response

    def _run(self, source_id, url, container):
        if not url:
            return "missing_url"
        response = self.answer(url)
        if response is None or response["status_code"] is None:
            return "transport"
        if response["status_code"] != 200:
            return "http_status"
        if container in ("", ".", "..") or "/" in container:
            return "container"
        for _, name, content, error in members(response["body"]):
            if error:
                return error
            key = (container, f"raw-data/{name}")
            self.after[key] = self.writers[key][source_id] = content
        return None


def read_landed_files(objects, file_name):
    """Return the lines of each file with the given name under the ``raw-data/`` prefix."""
    return {
        key: re.split("\r?\n", content.decode("utf-8-sig", "replace"))
        for key, content in objects.items()
        if key[1].startswith("raw-data/")
        and key[1].rsplit("/", 1)[1].lower() == file_name
    }


def split(line):
    """Return a CSV line's trimmed fields and whether all quoted fields are closed."""
    reader = csv.reader([line.replace("\r", "\0"), ""])
    fields = [field.replace("\0", "\r").strip(" ") for field in next(reader)]
    return fields, reader.line_num == 1


def records(lines):
    """Yield ``(line_no, raw fields by column)`` for each data line, or ``(line_no, None)`` if it is malformed."""
    columns = [name.lower() for name in split(lines[0])[0]]
    for line_no, line in enumerate(lines[1:], start=2):
        if line:
            fields, quotes_closed = split(line)
            yield line_no, (
                dict(zip(columns[::-1], fields[::-1]))
                if quotes_closed and len(fields) == len(columns)
                else None
            )


def cast_value(text, data_type):
    if text in (None, "", "?"):
        return None
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return datetime(*map(int, re.split("[- :]", text)))
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type, 0)
    if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def parse_data_lines(objects):
    """Yield ``(container, key, line_no, error, typed values by column)`` for each data line of each data file."""
    for key, lines in read_landed_files(objects, "diabetic_data.csv").items():
        for line_no, record in records(lines):
            try:
                values = record and {
                    name: cast_value(record.get(name), data_type)
                    for name, data_type in ENCOUNTER_TYPES.items()
                }
                error = (
                    "field_count"
                    if not values
                    else "missing_id" if values["encounter_id"] is None else None
                )
            except ValueError:
                error = "bad_value"
            yield *key, line_no, error, (
                dict.fromkeys(ENCOUNTER_TYPES) if error else values
            )


def auc(labels, scores):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    counts = defaultdict(lambda: [0, 0])
    for label, score in zip(labels, scores, strict=True):
        counts[score][label] += 1
    concordant_pairs, cumulative_negatives = 0, 0
    for _, (negatives, positives) in sorted(counts.items()):
        concordant_pairs += positives * (cumulative_negatives + negatives / 2)
        cumulative_negatives += negatives
    return concordant_pairs / (sum(labels) * cumulative_negatives)
