"""Test paginated blob listing against a mock service. The account, key and SAS signature are fake."""

import base64
import hmac
import io
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from wardlake.sources import blob_listing
from wardlake.sources.store import ObjectStore
from wardlake.tasks import BATCH_ROWS, _map_with_prefetch

ACCOUNT_KEY_CONNECTION_STRING = "AccountName=madeup;AccountKey=a2V5"
SAS_CONNECTION_STRING = (
    "BlobEndpoint=https://madeup.blob.example.net;SharedAccessSignature=sig=s3cret"
)
PAGES, PER_PAGE = 30, 1000


def make_blob_xml(name, size, encoded="false"):
    properties = f"<Properties><Content-Length>{size}</Content-Length></Properties>"
    return f'<Blob><Name Encoded="{encoded}">{name}</Name>{properties}</Blob>'


@pytest.fixture
def requests_made(monkeypatch):
    recorded_requests = []

    def mock_urlopen(request, timeout):
        recorded_requests.append(request)
        url = urlsplit(request.full_url)
        page = int(dict(parse_qsl(url.query)).get("marker", 0))
        next_marker = ""
        if url.path == "/":
            listing_xml = (
                "<Containers><Container><Name>flat</Name></Container></Containers>"
            )
        elif url.path == "/odd":
            prefix_xml = "<BlobPrefix><Name>a b/sub/</Name></BlobPrefix>"
            listing_xml = f"<Blobs>{make_blob_xml('a b/', 0)}{make_blob_xml('a b/x%01', 1, 'true')}{make_blob_xml('a b/%41', 2)}{prefix_xml}</Blobs>"
        elif url.path == "/flat":
            listing_xml = f"<Blobs>{''.join(make_blob_xml(f'raw-data/{page}-{n}', n) for n in range(PER_PAGE))}</Blobs>"
            next_marker = page + 1 if page + 1 < PAGES else ""
        else:
            raise HTTPError(request.full_url, 404, "no such container", None, None)
        return io.BytesIO(
            f"<Results>{listing_xml}<NextMarker>{next_marker}</NextMarker></Results>".encode(
                "utf-8-sig"
            )
        )

    monkeypatch.setattr(blob_listing, "urlopen", mock_urlopen)
    return recorded_requests


def test_large_listing_is_paginated_lazily(requests_made):
    store = ObjectStore.at(SAS_CONNECTION_STRING)
    [rows] = _map_with_prefetch(store.children, [("flat", "raw-data/")], store.threads)
    assert list(islice(rows, 2)) == [("raw-data/0-0", 0), ("raw-data/0-1", 1)]
    assert len(requests_made) == BATCH_ROWS // PER_PAGE
    assert len(set(rows)) == PAGES * PER_PAGE - 2
    assert all(request.full_url.endswith("&sig=s3cret") for request in requests_made)


def test_lists_containers_prefixes_and_encoded_names(requests_made):
    store = ObjectStore.at(ACCOUNT_KEY_CONNECTION_STRING)
    assert list(store.containers()) == ["flat"]
    assert list(store.children("odd", "a b/")) == [
        ("a b/x\x01", 1),
        ("a b/%41", 2),
        ("a b/sub/", None),
    ]


def test_shared_key_signs_headers_path_and_query(requests_made):
    ObjectStore.at(ACCOUNT_KEY_CONNECTION_STRING).children("odd", "a b/")
    [request] = requests_made
    string_to_sign = (
        "GET"
        + "\n" * 12
        + f"x-ms-date:{request.get_header('X-ms-date')}\nx-ms-version:2021-08-06\n/madeup/odd\n"
    )
    string_to_sign += (
        "comp:list\ndelimiter:/\nmaxresults:5000\nprefix:a b/\nrestype:container"
    )
    expected = base64.b64encode(
        hmac.digest(b"key", string_to_sign.encode(), "sha256")
    ).decode()
    assert request.get_header("Authorization") == f"SharedKey madeup:{expected}"


def test_missing_container_raises_without_leaking_sas_signature(requests_made):
    with pytest.raises(FileNotFoundError) as exc_info:
        ObjectStore.at(SAS_CONNECTION_STRING).lister.entries("absent")
    assert "s3cret" not in str(exc_info.value)
