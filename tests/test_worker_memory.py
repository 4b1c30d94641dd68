"""A Python worker keeps only a few files in memory at a time, regardless of how many its task processes."""

import tracemalloc
import uuid
import zipfile

import pyarrow as pa
import pytest

from tests.support.tables import assert_rows, read_store_files
from tests.support.zips import make_zip
from tests.test_ingest import manifest, make_recorded_origin
from wardlake.operators.ingest import ingest_and_report
from wardlake.sources import origins
from wardlake.tasks import flat_map

FILES, FILE_BYTES = 48, 1 << 20
FEW_FILES_BYTES = 4 * FILE_BYTES


@pytest.fixture
def files(spark):
    """Return a single-partition DataFrame of objects with synthetic content."""
    content = f"binary(rpad(string(id), {FILE_BYTES}, 'x')) AS content"
    return spark.range(FILES, numPartitions=1).selectExpr(
        "'ward' AS container", "string(id) AS object_key", content
    )


@pytest.fixture
def largest_batch(files, monkeypatch, tmp_path_factory):
    """Return a function that reports the size in bytes of the largest Arrow batch sent to or from a worker."""
    metrics_dir = tmp_path_factory.mktemp("batches")
    map_in_arrow = type(files).mapInArrow

    def record_sizes(batches):
        for batch in batches:
            (metrics_dir / uuid.uuid4().hex).write_text(str(batch.nbytes))
            yield batch

    def map_with_metrics(df, func, schema):
        return map_in_arrow(
            df, lambda batches: record_sizes(func(record_sizes(batches))), schema
        )

    monkeypatch.setattr(type(files), "mapInArrow", map_with_metrics)
    return lambda: max(int(path.read_text()) for path in metrics_dir.iterdir())


@pytest.fixture
def most_allocated(files, monkeypatch, tmp_path_factory):
    """Return a function that reports the peak Python memory allocation of any task, in bytes."""
    metrics_dir = tmp_path_factory.mktemp("peaks")
    map_in_arrow = type(files).mapInArrow

    def record_peak_memory(batches):
        # Arrow imports pandas on a worker's first array. Trigger that now so it isn't counted against the task.
        pa.array([0])
        tracemalloc.start()
        try:
            yield from batches
            (metrics_dir / uuid.uuid4().hex).write_text(
                str(tracemalloc.get_traced_memory()[1])
            )
        finally:
            tracemalloc.stop()

    def map_with_metrics(df, func, schema):
        return map_in_arrow(
            df, lambda batches: record_peak_memory(func(batches)), schema
        )

    monkeypatch.setattr(type(files), "mapInArrow", map_with_metrics)
    return lambda: max(int(path.read_text()) for path in metrics_dir.iterdir())


def test_recorded_bodies_are_spooled_in_small_batches(
    files, store, largest_batch, monkeypatch
):
    monkeypatch.setattr(origins, "widen", lambda df: df)
    response_columns = (
        "200 AS status_code",
        "string(NULL) AS redirect_url",
        "content AS body",
    )
    responses = files.selectExpr("object_key AS url", *response_columns)
    downloads = origins.RecordedOrigin(responses).download(
        responses.select("url"), store
    )
    assert [row.size_bytes for row in downloads.collect()] == [FILE_BYTES] * FILES
    assert largest_batch() < FEW_FILES_BYTES


def test_flat_map_does_not_copy_entire_large_batch(files):
    def measure_allocated_bytes(_content):
        yield (tracemalloc.get_traced_memory()[0],)

    def trace_memory(func):
        def wrapper(batches):
            batches = list(batches)
            tracemalloc.start()
            try:
                return iter(list(func(batches)))
            finally:
                tracemalloc.stop()

        return wrapper

    map_in_arrow = type(files).mapInArrow
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(
            type(files),
            "mapInArrow",
            lambda df, func, schema: map_in_arrow(df, trace_memory(func), schema),
        )
        allocated_bytes = [
            row.held
            for row in flat_map(
                files, measure_allocated_bytes, ["content"], "held bigint"
            ).collect()
        ]
    assert (
        len(allocated_bytes) == FILES
        and FILE_BYTES <= allocated_bytes[0] < FEW_FILES_BYTES
    )


def test_long_strings_are_returned_to_spark_in_small_batches(spark, largest_batch):
    texts = flat_map(
        spark.range(FILES, numPartitions=1),
        lambda _: [("x" * FILE_BYTES,)],
        ["id"],
        "text string",
    )
    assert texts.selectExpr("sum(length(text))").first()[0] == FILES * FILE_BYTES
    assert largest_batch() < FEW_FILES_BYTES


def test_writer_container_cache_is_bounded(store, monkeypatch):
    monkeypatch.setattr("wardlake.sources.store.REMEMBERED_CONTAINERS", 10)
    keys = [(f"ward-{i}", key) for key in "ab" for i in range(50)]
    with store.staged() as staged_store:
        for container, key in keys:
            staged_store.put(container, key, [b"1"])
            assert len(staged_store._created) <= 10
    assert read_store_files(store) == {
        f"{container}/{key}": b"1" for container, key in keys
    }


@pytest.mark.parametrize(
    "codec", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_large_member_is_ingested_in_chunks(spark, store, most_allocated, codec):
    payload = b"x" * (FILES * FILE_BYTES)
    origin = make_recorded_origin(
        spark, large=make_zip(("stays.csv", payload), compression=codec)
    )
    report = ingest_and_report(manifest(spark, ("large", "ward")), origin, store)
    assert_rows(report.totals, [("ward", 1, len(payload), float(FILES))])
    assert read_store_files(store) == {"ward/raw-data/stays.csv": payload}
    # The LZMA dictionary accounts for half of this memory budget.
    assert most_allocated() < 16 * FILE_BYTES
