"""Test the deployed ingest entry point and the CLI. The HTTP transport is mocked, so no socket is opened."""

import io
import pickle
from datetime import datetime
from urllib.parse import urlparse

import pytest
import requests
from requests.adapters import HTTPAdapter
from urllib3 import HTTPResponse

from tests.support.tables import (
    assert_matches_sql,
    assert_rows,
    read_store_files,
    write_tables,
)
from tests.support.zips import make_zip
from wardlake import cli
from wardlake.deployment import ingest_from_environment, store_from_environment
from wardlake.plans import ingest, streams_sql
from wardlake.sources.connection_strings import parse_connection_string
from wardlake.sources.inputs import read_manifest, read_table
from wardlake.sources.store import ObjectStore
from wardlake.sources.web import HttpOrigin


def mock_origin_server(body):
    """Mock an origin: serve ``/<status>``, redirect ``/hop/<n>`` n times, truncate ``/cut`` and refuse other paths."""

    class MockAdapter(HTTPAdapter):
        def send(self, request, timeout, **_):
            assert timeout > 0
            status, headers = 200, {}
            match urlparse(request.url).path.split("/")[1:]:
                case ["hop", "0"]:
                    pass
                case ["hop", redirects_left]:
                    status = 302
                    headers = {"Location": str(int(redirects_left) - 1)}
                case ["cut"]:
                    headers = {"Content-Length": str(len(body) + 1)}
                case [code] if code.isdigit():
                    status = int(code)
                case _:
                    raise requests.ConnectionError
            return self.build_response(
                request,
                HTTPResponse(io.BytesIO(body), headers, status, preload_content=False),
            )

    return HttpOrigin(adapter=MockAdapter())


def test_http_responses_map_to_ingest_outcomes(spark, store):
    errors_by_path = {
        "200": None,
        "hop/30": None,
        "hop/31": "transport",
        "cut": "transport",
        "refused": "transport",
    }
    expected_errors = {
        f"https://files.example/{path}": error for path, error in errors_by_path.items()
    }
    expected_errors |= {
        f"http://files.example/{status}": "http_status"
        for status in (204, 206, 404, 500)
    }
    expected_errors |= dict.fromkeys([None, ""], "missing_url") | dict.fromkeys(
        [" ", "ftp://x", "http://["], "transport"
    )
    rows = [
        (source_id, url, f"c{source_id}")
        for source_id, url in enumerate(expected_errors)
    ]
    manifest_df = spark.createDataFrame(
        rows, "source_id bigint, url string, container string"
    )

    origin = mock_origin_server(make_zip(("a", b"1")))
    report = ingest_from_environment(
        spark, manifest_df, {"WARDLAKE_STORE": store.root}, origin
    )
    assert_rows(report.outcomes.select("url", "error"), expected_errors.items())
    assert read_store_files(store) == {"c0/raw-data/a": b"1", "c1/raw-data/a": b"1"}
    failures = {row.url: row for row in report.outcomes.filter("NOT success").collect()}
    assert all(row.message for row in failures.values())
    assert failures["https://files.example/hop/31"].cause == "too_many_redirects"
    refused = failures["https://files.example/refused"]
    assert refused.cause == "no_answer" and "ConnectionError" in refused.message


def test_ingest_defaults_to_configured_url_without_manifest(spark, store):
    environ = {
        "WARDLAKE_STORE": store.root,
        "DATA_SOURCE_URL": "https://files.example/200",
    }
    report = ingest_from_environment(
        spark, None, environ, mock_origin_server(make_zip(("a", b"12")))
    )
    assert_rows(report.inventory, [("patient-data", "raw-data/a", 2, 0.0)])


def test_connection_string_configures_blob_store():
    # The account and key are fake.
    connection_string = (
        "DefaultEndpointsProtocol=https;AccountName=madeup;AccountKey=bWFkZSB1cA==;"
    )
    store = store_from_environment(
        {"AZURE_STORAGE_CONNECTION_STRING": connection_string}
    )
    assert (store.filesystem.type_name, store.root) == ("abfs", "")
    assert (
        "bWFkZSB1cA" not in repr(store) and pickle.loads(pickle.dumps(store)) == store
    )
    with pytest.raises(ValueError, match="AccountName"):
        store_from_environment({"AZURE_STORAGE_CONNECTION_STRING": "nonsense"})


# The accounts, keys and signatures are fake.
@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "BlobEndpoint=https://madeup.blob.example.net/;SharedAccessSignature=sv=1&sig=a%3D",
            [
                "madeup",
                "https",
                ".blob.example.net",
                "https",
                ".dfs.example.net",
                "?sv=1&sig=a%3D",
            ],
        ),
        (
            "DefaultEndpointsProtocol=http;AccountName=madeup;AccountKey=a2V5;EndpointSuffix=example.cn",
            ["madeup", "http", ".blob.example.cn", "http", ".dfs.example.cn", "a2V5"],
        ),
        (
            "accountname=madeup;AccountKey=a2V5;BlobEndpoint=http://blobs.example:10000/madeup",
            [
                "madeup",
                "http",
                "blobs.example:10000",
                "http",
                "blobs.example:10000",
                "a2V5",
            ],
        ),
    ],
)
def test_parses_endpoints_protocols_and_signatures(text, expected):
    assert list(parse_connection_string(text).values()) == expected
    assert ObjectStore.at(text).is_blob_service


def test_shared_key_rejects_endpoint_without_account_name():
    with pytest.raises(ValueError, match="must hold the AccountName"):
        ObjectStore.at(
            "AccountName=madeup;AccountKey=a2V5;BlobEndpoint=https://files.example"
        )


@pytest.mark.parametrize("command", ["ingest", "report", "load"])
def test_commands_require_store_location(monkeypatch, capsys, command):
    for name in ("WARDLAKE_STORE", "AZURE_STORAGE_CONNECTION_STRING"):
        monkeypatch.delenv(name, raising=False)
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "store location is required" in capsys.readouterr().err


def test_failed_request_returns_nonzero_exit_code(spark, store, monkeypatch, capsys):
    monkeypatch.setenv("WARDLAKE_STORE", store.root)
    monkeypatch.delenv("DATA_SOURCE_URL", raising=False)
    assert cli.main(["ingest"]) == 1
    assert "missing_url" in capsys.readouterr().out


def test_report_lists_specified_containers(spark, store, output, monkeypatch):
    store.put("a", "x", [b"123"])
    store.put("b", "y", [b""])
    monkeypatch.setenv("WARDLAKE_STORE", store.root)
    assert cli.main(["report", "a", "--output", output.path]) == 0
    assert_rows(
        output.read("store_report"), [("a", "x", 1, 3, 0.0), ("a", None, 1, 3, 0.0)]
    )
    monkeypatch.setenv("AZURE_CONTAINER_NAME", "b")
    assert cli.main(["report", "--output", output.path]) == 0
    assert_rows(
        output.read("store_report"), [("b", "y", 1, 0, 0.0), ("b", None, 1, 0, 0.0)]
    )


def test_job_rerun_overwrites_output_tables(spark, awkward_dir, output):
    for _ in range(2):
        assert (
            cli.main(
                [
                    "run",
                    "validate_encounters",
                    "--tables",
                    awkward_dir,
                    "--output",
                    output.path,
                ]
            )
            == 0
        )
    stays_df = output.read("validated_stays")
    assert stays_df.count() == stays_df.select("encounter_id").distinct().count() > 0
    assert stays_df.filter("valid != (status = 'accepted')").isEmpty()
    violation_counts = dict(output.read("stay_problems").collect())
    assert (
        violation_counts["missing_hospital"]
        == stays_df.filter("hospital_id IS NULL").count()
    )


def test_load_output_is_valid_job_input(spark, store, output, monkeypatch):
    # The encounters are synthetic.
    header = b"encounter_id,updated_at,hospital_id,readmitted\n"
    store.put("a", "raw-data/diabetic_data.csv", [header, b"1,,7,NO\n2,,7,NO\nbad\n"])
    store.put(
        "b", "raw-data/diabetic_data.csv", [header, b"1,2024-01-01 00:00:00,7,<30\n"]
    )
    store.put(
        "b", "raw-data/IDS_mapping.csv", [b"admission_type_id,description\n1,Urgent\n"]
    )
    monkeypatch.setenv("WARDLAKE_STORE", store.root)
    assert cli.main(["load", "--output", output.path]) == 0
    assert (
        cli.main(
            [
                "run",
                "readmission_by_hospital",
                "--tables",
                output.path,
                "--output",
                output.path,
            ]
        )
        == 0
    )
    assert_rows(output.read("readmission_by_hospital"), [(7, 2, 1, 0.5, 1.0, 1.0)])
    assert_rows(
        output.read("code_lists").select("code", "description"), [(1, "Urgent")]
    )


def test_stream_resumes_from_checkpoint(spark, awkward_dir, output, tmp_path):
    encounters_df = read_table(spark, awkward_dir, "encounters")
    for batch_filter in ("updated_at >= '2024-01-01'", "updated_at <= '2024-01-01'"):
        encounters_df.filter(batch_filter).write.parquet(
            f"{tmp_path}/encounters.parquet", mode="append"
        )
        assert (
            cli.main(
                [
                    "stream",
                    "readmissions",
                    "--tables",
                    str(tmp_path),
                    "--output",
                    output.path,
                ]
            )
            == 0
        )
    monthly_df = output.read("monthly_readmissions")
    assert_matches_sql(
        monthly_df.filter("stays > 0"), awkward_dir, streams_sql.MONTHLY_READMISSIONS
    )


def test_stream_loads_each_listed_file_once(
    spark, store, output, tmp_path, monkeypatch
):
    key = "raw-data/diabetic_data.csv"
    content = b"encounter_id\n1\n1\nx\n"
    store.put("a", key, [content])
    monkeypatch.setenv("WARDLAKE_STORE", store.root)
    listings_dir = write_tables(
        tmp_path / "listed",
        store_listings=[("a", key, datetime(2024, 1, 1), len(content))],
    )
    for _ in range(2):
        read_table(spark, listings_dir, "store_listings").write.parquet(
            f"{tmp_path}/store_listings.parquet", mode="append"
        )
        assert (
            cli.main(
                ["stream", "files", "--tables", str(tmp_path), "--output", output.path]
            )
            == 0
        )
    assert_rows(
        output.read("loaded_files").drop("listed_at", "size_bytes", "stamp"),
        [("a", key, 0, 2, 1, 1)],
    )


def test_read_manifest_excludes_rejected_requests(spark, awkward_dir, output):
    valid_df = (
        ingest.validate_requests(spark, awkward_dir, output.path)
        .filter("verdict = 'ok'")
        .select("source_id")
    )
    assert_rows(
        read_manifest(spark, f"{output.path}/manifest").select("source_id"),
        map(tuple, valid_df.collect()),
    )
    assert (
        read_manifest(spark, f"{awkward_dir}/ingest_requests.parquet").count()
        > valid_df.count()
        > 0
    )
