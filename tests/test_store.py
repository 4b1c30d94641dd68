"""Tests for object store writes, listings and reads."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from tests.support.sequential import get_size_and_md5
from tests.support.tables import assert_rows, read_store_files
from wardlake.operators.inventory import summarize_objects, with_size
from wardlake.sources.store import ObjectStore, StoreError

UPLOADS_SCHEMA = "source_id bigint, entry_index int, container string, object_key string, content binary"

LOCAL_FS = fs.LocalFileSystem()

KEY_SEGMENTS = [
    "",
    ".",
    "..",
    "a",
    "a",
    "é ",
    "%",
    "%00",
    "\0",
    ".%file-a",
    ".%upload-1",
    "x" * 255,
    "📋" * 130,
]
KEY_STRATEGY = st.lists(st.sampled_from(KEY_SEGMENTS), min_size=1, max_size=3).map(
    "/".join
) | st.text("%./a é", max_size=12)


def containers(spark, *names):
    return spark.createDataFrame(zip(names), "container string")


@pytest.mark.parametrize("location", [None, "", "  "])
def test_store_requires_location(location):
    with pytest.raises(ValueError, match="store location"):
        ObjectStore.at(location)


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_local_paths_are_not_url_decoded(prefix):
    assert ObjectStore.at(f"{prefix}/data/a b%20c/").root == "/data/a b%20c"


def list_objects_recursively(store, container, folder=""):
    for key, size in store.children(container, folder):
        yield from (
            list_objects_recursively(store, container, key)
            if size is None
            else [(key, size)]
        )


@pytest.mark.parametrize(
    "filesystem",
    [LOCAL_FS, fs.SubTreeFileSystem("/", LOCAL_FS)],
    ids=["local", "other"],
)
@settings(deadline=None)
@given(
    container=st.sampled_from(KEY_SEGMENTS[3:]),
    keys=st.lists(KEY_STRATEGY, unique=True, min_size=1, max_size=12),
)
def test_arbitrary_keys_round_trip_without_escaping_container(
    tmp_path_factory, filesystem, container, keys
):
    store = ObjectStore(filesystem, str(tmp_path_factory.mktemp("store")))
    for content in (b"old", b""):
        for key in keys:
            store.put(container, key, [content, key.encode()])
    assert list(store.containers()) == [container]
    assert sorted(list_objects_recursively(store, container)) == sorted(
        (key, len(key.encode())) for key in keys
    )
    assert all(b"".join(store.chunks(container, key)) == key.encode() for key in keys)
    assert all(store.size(container, key) == len(key.encode()) for key in keys)
    assert (
        len(read_store_files(store)) == len(keys)
        and len(list(Path(store.root).iterdir())) == 1
    )


def test_write_succeeds_when_conflicting_directory_is_created_concurrently(store):
    def yield_after_conflicting_write():
        store.put("c", "a/b", [b"inner"])
        yield b"outer"

    store.put("c", "a", yield_after_conflicting_write())
    assert sorted(list_objects_recursively(store, "c")) == [("a", 5), ("a/b", 5)]


@pytest.mark.parametrize("as_blob_service", [False, True])
def test_interrupted_write_keeps_existing_object_and_leaves_no_temp_files(
    store, monkeypatch, as_blob_service
):
    def yield_then_fail():
        yield b"half"
        raise ConnectionError

    monkeypatch.setattr(ObjectStore, "is_blob_service", as_blob_service)
    store.put("c", "k", [b"old"])
    with pytest.raises(ConnectionError):
        store.put("c", "k", yield_then_fail())
    assert (
        read_store_files(store) == {"c/k": b"old"}
        and len(list(Path(store.root).iterdir())) == 1
    )


def test_failed_read_raises_store_error(store):
    with pytest.raises(StoreError):
        store.open("c", "absent")


def test_sizes_round_half_even_to_one_decimal(spark):
    sizes = {
        0: 0.0,
        52_428: 0.0,
        52_429: 0.1,
        262_144: 0.2,
        786_432: 0.8,
        1_310_720: 1.2,
        2**60 + 262_144: 2**40 + 0.2,
    }
    assert (
        dict(
            with_size(spark.createDataFrame(zip(sizes), "size_bytes bigint")).collect()
        )
        == sizes
    )
    assert with_size(
        spark.createDataFrame([(b"x" * 52_429,)], "content binary")
    ).first()[1:] == (52_429, 0.1)


def test_totals_are_summed_before_rounding(spark):
    inventory = spark.createDataFrame(
        [("c", 40_000)] * 3, "container string, size_bytes bigint"
    )
    assert_rows(
        summarize_objects(inventory, containers(spark, "c", "e")),
        [("c", 3, 120_000, 0.1), ("e", 0, 0, 0.0)],
    )
