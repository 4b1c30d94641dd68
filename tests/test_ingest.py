"""Tests for ingesting archives into the store, including reruns, interruptions and very large archives."""

import io
import os
import zipfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.support.awkward import TOO_LONG_NAME
from tests.support.tables import assert_rows, read_store_files
from tests.support.zips import make_zip
from wardlake.functions.sql import register_functions
from wardlake.functions.zips import (
    CHUNK_BYTES,
    BadMemberError,
    Entry,
    DirectAccessZip,
    list_file_entries,
    decompress_entry,
    open_zip,
)
from wardlake.operators.archives import expand_nested_archives, extract_members
from wardlake.operators.ingest import (
    IngestPlan,
    ingest_and_report,
    ingest_archives,
    resume_ingest,
)
from wardlake.schemas import TABLE_SCHEMAS
from wardlake.sources.origins import RecordedOrigin
from wardlake.sources.store import ObjectStore

CODECS = [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]


def make_recorded_origin(spark, **bodies):
    rows = [
        (url, 404 if body is None else 200, None, body) for url, body in bodies.items()
    ]
    return RecordedOrigin(
        spark.createDataFrame(rows, TABLE_SCHEMAS["origin_responses"])
    )


def manifest(spark, *requests):
    rows = [
        (source_id, *request) for source_id, request in enumerate(requests, start=1)
    ]
    return spark.createDataFrame(rows, "source_id bigint, url string, container string")


def test_dataset_is_written_unchanged_to_default_container(spark, store):
    data = os.urandom(3 << 20) * 6
    mapping = b"\xef\xbb\xbfid,description\r\n"
    origin = make_recorded_origin(
        spark,
        dataset=make_zip(("diabetic_data.csv", data), ("IDS_mapping.csv", mapping)),
    )
    report = ingest_and_report(manifest(spark, ("dataset", None)), origin, store)
    expected = {
        "patient-data/raw-data/diabetic_data.csv": data,
        "patient-data/raw-data/IDS_mapping.csv": mapping,
    }
    assert read_store_files(store) == expected
    assert_rows(report.totals, [("patient-data", 2, len(data) + len(mapping), 18.0)])


@pytest.mark.parametrize("job", [ingest_archives, ingest_and_report])
def test_ingest_requires_store(spark, job):
    with pytest.raises(ValueError, match="store location"):
        job(manifest(spark, ("url", "c")), None, None)


def test_containers_are_created_after_download_and_totals_exclude_failures(
    spark, store, tmp_path, monkeypatch
):
    corrupt_zip = make_zip(("a", b"1"), ("b", b"2"), ("c", b"3"), corrupt=[1])
    origin = make_recorded_origin(
        spark, empty=make_zip(), html=b"<html>", gone=None, partial=corrupt_zip
    )
    requests = manifest(
        spark, *[(name, name) for name in ("empty", "html", "gone", "partial")]
    )
    # Use an isolated directory, since other applications may be spooling to the session's shared one.
    shared_path = tmp_path / "shared"
    monkeypatch.setattr(
        "wardlake.workspace.shared_dir", lambda _: f"file:{shared_path}"
    )

    report = ingest_and_report(requests, origin, store)
    errors = [
        ("empty", None),
        ("html", "bad_archive"),
        ("gone", "http_status"),
        ("partial", "bad_member"),
    ]
    assert_rows(report.outcomes.select("container", "error"), errors)
    assert_rows(report.totals, [("empty", 0, 0, 0.0)])
    assert sorted(store.containers()) == ["empty", "html", "partial"]
    assert read_store_files(store) == {"partial/raw-data/a": b"1"}
    assert shared_path.is_dir() and not any(shared_path.glob("spool-*"))


def test_later_ingest_upserts_without_deleting_objects(spark, store):
    origin = make_recorded_origin(
        spark,
        old=make_zip(("a", b"1"), ("b", b"1")),
        new=make_zip(("b", b"2"), ("c", b"2")),
    )
    for url in ("old", "new"):
        ingest_archives(manifest(spark, (url, "c")), origin, store)
    assert read_store_files(store) == {
        "c/raw-data/a": b"1",
        "c/raw-data/b": b"2",
        "c/raw-data/c": b"2",
    }


def test_store_error_fails_all_affected_requests(spark, store):
    Path(store.root, "blocked").write_bytes(b"")
    zip_a, zip_b = (make_zip((TOO_LONG_NAME, content)) for content in (b"1", b"2"))
    origin = make_recorded_origin(
        spark, one=zip_a, two=zip_b, sound=make_zip(("a", b"3")), empty=make_zip()
    )
    requests = manifest(
        spark,
        ("one", "c"),
        ("two", "c"),
        ("sound", "c"),
        ("empty", "blocked"),
        ("empty", "c"),
    )
    outcomes = ingest_archives(requests, origin, store).outcomes
    assert_rows(
        outcomes.select("source_id", "error"),
        [(1, "write"), (2, "write"), (3, None), (4, "write"), (5, None)],
    )
    assert "too long" in outcomes.filter("source_id = 1").first().message


def test_large_member_is_chunked_and_large_nested_archive_is_opened_in_place(spark):
    inner = make_zip(
        ("big", bytes(2 * CHUNK_BYTES)), ("small", b"1"), compression=zipfile.ZIP_STORED
    )
    archives = spark.createDataFrame(
        [(make_zip(("in.zip", inner), ("bad", inner), corrupt=[1]),)], "content binary"
    )
    *chunks, failure = extract_members(archives).collect()
    assert [row.chunk_no for row in chunks] == [0, 1, 2] and b"".join(
        row.content for row in chunks
    ) == inner
    assert (failure.name, failure.error, failure.content) == ("bad", "bad_member", None)
    expected = [("0", len(inner)), ("0/0", 2 * CHUNK_BYTES), ("0/1", 1), ("1", None)]
    assert_rows(
        expand_nested_archives(archives).select("entry_path", "size_bytes"), expected
    )


def test_member_is_read_by_locator_without_central_directory():
    body = make_zip(("a", b"1"), ("é", b"22"))
    locator = list_file_entries(open_zip(io.BytesIO(body)))[1].locator
    truncated_zip = DirectAccessZip(io.BytesIO(body[: body.index(b"PK\x01\x02")]))
    assert (
        b"".join(decompress_entry(truncated_zip, Entry.located("é", locator))) == b"22"
    )


def test_resumed_ingest_skips_completed_downloads_and_writes(spark, store, tmp_path):
    origin = make_recorded_origin(
        spark,
        first=make_zip(("a", b"1"), ("b", b"1")),
        second=make_zip(("b", b"2"), ("c", b"2")),
    )
    requests = manifest(spark, ("first", "c"), ("second", "c"))
    journal = str(tmp_path / "journal")
    store.put("c", "raw-data/c", [b"0"])

    partial_result = resume_ingest(requests, origin, store, journal, stop_after=1)
    assert_rows(partial_result.outcomes.select("source_id", "success"), [(1, True)])
    assert read_store_files(store) == {
        "c/raw-data/a": b"1",
        "c/raw-data/b": b"1",
        "c/raw-data/c": b"0",
    }
    for expected_actions in (["skipped", "written", "written"], ["skipped"] * 3):
        receipts = resume_ingest(requests, None, store, journal).receipts
        assert [
            row.action for row in receipts.orderBy("object_key").collect()
        ] == expected_actions
        assert read_store_files(store) == {
            "c/raw-data/a": b"1",
            "c/raw-data/b": b"2",
            "c/raw-data/c": b"2",
        }
    with pytest.raises(ValueError, match="another manifest"):
        ingest_and_report(
            manifest(spark, ("first", "c"), ("second", "d")),
            origin,
            store,
            journal_dir=journal,
        )


def test_tasks_that_crash_mid_write_are_retried_and_leave_no_staging_files(
    spark, store
):
    class CrashingStore(ObjectStore):
        def put(self, container, key, chunks):
            def yield_then_crash():
                yield from chunks
                if key.endswith("last") and TaskContext.get().attemptNumber() == 0:
                    os._exit(1)

            super().put(container, key, yield_then_crash())

    origin = make_recorded_origin(spark, url=make_zip(("first", b"1"), ("last", b"2")))
    requests = manifest(spark, *[("url", f"c{i}") for i in range(20)])
    outcomes, receipts = ingest_archives(
        requests, origin, CrashingStore(store.filesystem, store.root)
    )
    assert outcomes.filter("success").count() == 20 and receipts.count() == 40
    assert read_store_files(store) == {
        f"c{n}/raw-data/{k}": v
        for n in range(20)
        for k, v in [("first", b"1"), ("last", b"2")]
    }
    assert len(list(Path(store.root).iterdir())) == 20


def test_entries_can_be_listed_from_sql(spark):
    register_functions(spark)
    bodies = [
        ("sound", make_zip(("d/", b""), ("d/a", b"1"))),
        ("html", b"<html>"),
        ("absent", None),
    ]
    archives = spark.createDataFrame(bodies, "url string, content binary")
    entries = spark.sql(
        "SELECT url, entry_index, name FROM {archives}, LATERAL zip_entries(content)",
        archives=archives,
    )
    assert_rows(entries, [("sound", 0, "d/"), ("sound", 1, "d/a")])


@settings(max_examples=8, deadline=None)
@given(
    members=st.dictionaries(st.text("abé_ :", min_size=1), st.binary(), max_size=8),
    codec=st.sampled_from(CODECS),
)
def test_archive_members_round_trip(spark, members, codec):
    archives = spark.createDataFrame(
        [(make_zip(*members.items(), compression=codec),)], "content binary"
    )
    assert_rows(extract_members(archives).select("name", "content"), members.items())


@settings(max_examples=1500, deadline=None)
@given(
    codec=st.sampled_from(CODECS),
    mutations=st.dictionaries(st.integers(0, 400), st.integers(0, 255), max_size=6),
)
def test_corrupt_bytes_never_cause_wrong_content_or_unexpected_errors(codec, mutations):
    # Inject synthetic corruption by overwriting arbitrary bytes.
    body = bytearray(make_zip(("é", b"text " * 20), ("b", b""), compression=codec))
    for offset, value in mutations.items():
        body[offset % len(body)] = value
    archive = open_zip(io.BytesIO(body))
    for entry in list_file_entries(archive) if archive else []:
        try:
            assert b"".join(decompress_entry(archive, entry)) in (b"text " * 20, b"")
        except BadMemberError:
            pass
