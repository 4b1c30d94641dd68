"""Test the archive and ingest jobs against the sequential reference implementation."""

import re
from collections import Counter, defaultdict

from tests.support import sequential
from tests.support.sequential import get_size_and_md5, try_read_entry, try_open_zip
from tests.support.tables import assert_rows
from wardlake.plans import archives, ingest, streams


def load_readable_archives(tables_dir):
    return {
        url: archive
        for url, body in sequential.load_response_bodies(tables_dir).items()
        if (archive := try_open_zip(body))
    }


def test_list_entries(spark, tables_dir):
    expected = [
        (
            url,
            index,
            name,
            name.endswith("/"),
            None if name.endswith("/") else f"raw-data/{name}",
        )
        for url, archive in load_readable_archives(tables_dir).items()
        for index, name in enumerate(archive.namelist())
    ]
    assert_rows(archives.list_entries(spark, tables_dir), expected)
    assert_rows(
        archives.drop_directories(spark, tables_dir),
        [row[:3] for row in expected if not row[3]],
    )


def test_count_entries(spark, tables_dir):
    expected = [
        (
            url,
            len(archive.infolist()),
            sum(not entry.is_dir() for entry in archive.infolist()),
        )
        for url, archive in load_readable_archives(tables_dir).items()
    ]
    assert_rows(archives.count_entries(spark, tables_dir), expected)


def test_extract_members(spark, tables_dir):
    expected = [
        (url, index, name, *get_size_and_md5(content), error)
        for url, body in sequential.load_response_bodies(tables_dir).items()
        for index, name, content, error in sequential.members(body)
    ]
    assert_rows(archives.extract_members(spark, tables_dir), expected)
    expected_with_keys = [
        (url, index, f"raw-data/{name}", *details)
        for url, index, name, *details, error in expected
        if not error
    ]
    assert_rows(archives.with_object_key(spark, tables_dir), expected_with_keys)


def test_audit_archives(spark, tables_dir):
    def audit(archive):
        files = [entry for entry in archive.infolist() if not entry.is_dir()]
        encrypted = sum(entry.flag_bits & 1 for entry in files)
        unreadable = sum(try_read_entry(archive, entry) is None for entry in files)
        unsafe = sum(sequential.is_unsafe_path(entry.filename) for entry in files)
        shadowed = sum(archive.getinfo(entry.filename) is not entry for entry in files)
        return (
            True,
            len(files),
            encrypted,
            unreadable - encrypted,
            unsafe,
            shadowed,
            sum(e.file_size for e in files),
        )

    expected = [
        (
            url,
            len(body),
            *(
                audit(try_open_zip(body))
                if try_open_zip(body)
                else (False, *[None] * 6)
            ),
        )
        for url, body in sequential.load_response_bodies(tables_dir).items()
    ]
    assert_rows(archives.audit_archives(spark, tables_dir), expected)


def test_expand_nested_archives(spark, tables_dir):
    def expand(archive, index_path):
        for index, entry in enumerate(archive.infolist()):
            if not entry.is_dir():
                content = try_read_entry(archive, entry)
                nested_zip = (
                    try_open_zip(content)
                    if entry.filename.lower().endswith(".zip")
                    else None
                )
                yield "/".join([*index_path, str(index)]), len(
                    index_path
                ), entry.filename, bool(nested_zip), *get_size_and_md5(content)
                if nested_zip:
                    yield from expand(nested_zip, [*index_path, str(index)])

    expected = [
        (url, *row)
        for url, archive in load_readable_archives(tables_dir).items()
        for row in expand(archive, [])
    ]
    assert_rows(archives.expand_nested_archives(spark, tables_dir), expected)


def test_ingest_archives(spark, tables_dir):
    outcomes = sequential.ReferenceIngest(tables_dir).outcomes
    expected = [
        (source_id, container, error is None, error)
        for source_id, _, container, error in outcomes
    ]
    assert_rows(ingest.ingest_archives(spark, tables_dir), expected)


def test_ingest_and_report(spark, tables_dir, output):
    reference = sequential.ReferenceIngest(tables_dir)
    sizes_by_container = {container: {} for *_, container, _ in reference.outcomes}
    for *_, container, error in reference.outcomes:
        if error:
            sizes_by_container.pop(container, None)
    for (container, key), content in reference.after.items():
        sizes_by_container.get(container, {})[key] = len(content)

    totals = [
        (name, len(sizes), sum(sizes.values()))
        for name, sizes in sizes_by_container.items()
    ]
    totals = [
        (name, count, size, round(size / 2**20, 1)) for name, count, size in totals
    ]
    assert_rows(ingest.ingest_and_report(spark, tables_dir, output.path), totals)
    objects = [
        (name, key, size, round(size / 2**20, 1))
        for name, sizes in sizes_by_container.items()
        for key, size in sizes.items()
    ]
    assert_rows(output.read("inventory"), objects)
    assert_rows(
        output.read("ingest_outcomes").select("source_id", "url", "container", "error"),
        reference.outcomes,
    )


def test_resume_ingest(spark, tables_dir):
    expected = [
        (*key, *get_size_and_md5(content))
        for key, content in sequential.ReferenceIngest(tables_dir).after.items()
    ]
    assert_rows(ingest.resume_ingest(spark, tables_dir), expected)


def test_stream_ingest_archives(spark, tables_dir):
    reference = sequential.ReferenceIngest(tables_dir)
    expected = [
        (*key, max(writers), *get_size_and_md5(reference.after[key]))
        for key, writers in reference.writers.items()
    ]
    assert_rows(streams.stream_ingest_archives(spark, tables_dir), expected)


def test_unpack_stored_archives(spark, tables_dir, output):
    objects = sequential.load_stored_objects(tables_dir)
    written = {}
    failures = []
    for (container, archive_key), body in sorted(objects.items()):
        if archive_key.startswith("incoming/") and archive_key.lower().endswith(".zip"):
            for _, name, content, error in sequential.members(body):
                if error:
                    failures.append((container, archive_key, error))
                else:
                    written[container, f"raw-data/{name}"] = (
                        archive_key,
                        *get_size_and_md5(content),
                    )

    expected = [(*key, *details, key in objects) for key, details in written.items()]
    assert_rows(ingest.unpack_stored_archives(spark, tables_dir, output.path), expected)
    assert_rows(
        output.read("failed_archives").select("container", "archive_key", "error"),
        failures,
    )


def test_plan_ingest(spark, tables_dir):
    reference = sequential.ReferenceIngest(tables_dir)
    expected = []
    for key, writers in reference.writers.items():
        old_content = reference.before.get(key)
        new_content = reference.after[key]
        action = (
            "create"
            if old_content is None
            else "same" if old_content == new_content else "change"
        )
        expected.append(
            (
                *key,
                max(writers),
                action,
                get_size_and_md5(old_content)[0],
                len(new_content),
            )
        )
    assert_rows(ingest.plan_ingest(spark, tables_dir), expected)


def test_overwritten_keys(spark, tables_dir):
    reference = sequential.ReferenceIngest(tables_dir)
    expected = []
    for key, writers in reference.writers.items():
        overwritten = set(writers.values()) - {reference.after[key]}
        if len(writers) > 1:
            expected.append(
                (
                    *key,
                    len(writers),
                    len(overwritten) + 1,
                    min(writers),
                    max(writers),
                    sum(map(len, overwritten)),
                )
            )
    assert_rows(ingest.overwritten_keys(spark, tables_dir), expected)


def test_origin_failure_report(spark, tables_dir):
    grouped_urls = defaultdict(list)
    host_counts = Counter()
    for _, url, _, error in sequential.ReferenceIngest(tables_dir).outcomes:
        host = re.split("[/:?#]", (url or "").partition("://")[2])[0].lower() or None
        grouped_urls[host, error or "success"].append(url)
        host_counts[host] += 1
    expected = [
        (
            host,
            outcome,
            len(urls),
            len(set(urls) - {None}),
            len(urls) / host_counts[host],
        )
        for (host, outcome), urls in grouped_urls.items()
    ]
    assert_rows(ingest.origin_failure_report(spark, tables_dir), expected)


def test_diagnose_failed_ingests(spark, tables_dir):
    reference = sequential.ReferenceIngest(tables_dir)
    expected = []
    for source_id, url, container, error in filter(
        lambda outcome: outcome[3], reference.outcomes
    ):
        response = url and reference.answer(url) or {}
        cause = error
        progress = (None, None, None)
        if error == "transport":
            cause = (
                "too_many_redirects"
                if response is sequential.REDIRECT_LOOP_RESPONSE
                else "no_answer"
            )
        elif error == "bad_member":
            archive, (*stored, (_, name, _, _)) = try_open_zip(
                response["body"]
            ), sequential.members(response["body"])
            is_encrypted = archive.getinfo(name).flag_bits & 1
            cause = (
                "unsafe_name"
                if sequential.is_unsafe_path(name)
                else "encrypted" if is_encrypted else "corrupt"
            )
            progress = (
                name,
                len(stored),
                sum(not entry.is_dir() for entry in archive.infolist())
                - len(stored)
                - 1,
            )
        expected.append(
            (source_id, container, error, cause, response.get("status_code"), *progress)
        )
    diagnostics_df = ingest.diagnose_failed_ingests(spark, tables_dir)
    assert_rows(diagnostics_df.filter("message != ''").drop("message"), expected)
