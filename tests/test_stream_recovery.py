"""A stream restarted after a failure between any two table writes matches an uninterrupted run."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import sequential
from tests.support.tables import assert_matches_sql, assert_rows
from wardlake.plans import listings_sql, store_sql, streams, streams_sql
from wardlake.schemas import TABLE_SCHEMAS
from wardlake.sources.inputs import read_table_stream
from wardlake.sources.local import create_local_df
from wardlake.sources.tables import Output, Table
from wardlake.streaming.arrivals import deduplicate_stream
from wardlake.streaming.job import StreamJob
from wardlake.streaming.landing import ContainerTotals, EncounterFileLoader


@pytest.fixture
def crashes(monkeypatch):
    """Inject a failure after each table write in the second micro-batch, restarting the stream until it completes."""
    original_append = Table.append
    original_start = StreamJob.start
    crashed_paths = set()

    def append_then_crash(table, df, batch=None):
        written = original_append(table, df, batch)
        if batch == 1 and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise RuntimeError("planned stop")
        return written

    def start_with_retries(job, *sources):
        while True:
            query = original_start(job, *sources)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "planned stop" in str(error)

    monkeypatch.setattr(Table, "append", append_then_crash)
    monkeypatch.setattr(StreamJob, "start", start_with_retries)
    return crashed_paths


@pytest.mark.parametrize(
    "job, sql",
    [
        (streams.stream_upsert_objects, store_sql.OBJECTS_WITH_UPLOAD_COUNTS),
        (streams.stream_container_totals, listings_sql.LATEST_LISTING_TOTALS),
        (streams.stream_monthly_readmissions, streams_sql.MONTHLY_READMISSIONS),
        (streams.stream_prediction_outcomes, streams_sql.WEEKLY_OUTCOMES),
    ],
    ids=["uploads", "listings", "stays", "predictions"],
)
def test_totals_are_correct_after_recovery(spark, awkward_dir, crashes, job, sql):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)
    assert len(crashes) >= 2


def test_ingest_records_one_outcome_per_request(spark, awkward_dir, tmp_path, crashes):
    reference = sequential.ReferenceIngest(awkward_dir)
    expected = [
        (*key, max(writers), *sequential.get_size_and_md5(reference.after[key]))
        for key, writers in reference.writers.items()
    ]
    assert_rows(
        streams.stream_ingest_archives(spark, awkward_dir, str(tmp_path)), expected
    )
    outcomes = Output(spark, str(next(tmp_path.iterdir()))).read("request_outcomes")
    assert_rows(
        outcomes.select("source_id", "url", "container", "error"), reference.outcomes
    )


def test_each_line_of_each_file_is_appended_exactly_once(
    spark, awkward_dir, tmp_path, crashes
):
    streams.stream_encounter_files(spark, awkward_dir, str(tmp_path))
    output = Output(spark, str(next(tmp_path.iterdir())))
    key_columns = ["container", "object_key", "line_no"]
    accepted, rejected = (
        output.read(name).select(key_columns)
        for name in ("raw_encounters", "rejected_lines")
    )
    files = sequential.read_landed_files(
        sequential.load_stored_objects(awkward_dir), "diabetic_data.csv"
    )
    expected = [
        (*key, line_no)
        for key, lines in files.items()
        for line_no, _ in sequential.records(lines)
    ]
    assert_rows(accepted.union(rejected), expected)
    assert len(crashes) == 3


def test_late_listing_rows_are_not_dropped(spark, output, tmp_path):
    job = ContainerTotals(output)
    schema = TABLE_SCHEMAS["store_listings"]
    for batch in ([("x", 20)], [("x", 20), ("y", 20), ("x", 15), ("x", 1)]):
        df = create_local_df(
            spark,
            [("c", key, datetime(2024, 1, day), 5, None) for key, day in batch],
            schema,
        )
        df.write.parquet(f"{tmp_path}/store_listings.parquet", mode="append")
        job.start(
            read_table_stream(spark, str(tmp_path), "store_listings")
        ).awaitTermination()
    assert_rows(job.result(), [("c", 3, datetime(2024, 1, 20), 2, 10, 0.0)])


def test_overwritten_file_is_reloaded_and_missing_file_is_recorded(
    spark, store, output, tmp_path
):
    job = EncounterFileLoader(output, store)
    key = "raw-data/diabetic_data.csv"

    def process_listings(*listings):
        rows = [
            (name, key, datetime(2024, 1, day), size, datetime(2023, 1, modified_day))
            for name, day, size, modified_day in listings
        ]
        listings_df = create_local_df(spark, rows, TABLE_SCHEMAS["store_listings"])
        listings_df.write.parquet(f"{tmp_path}/store_listings.parquet", mode="append")
        job.start(
            read_table_stream(spark, str(tmp_path), "store_listings")
        ).awaitTermination()
        return sorted(row.encounter_id for row in job.records().collect())

    store.put("a", key, [b"encounter_id\n1\n2\n"])
    assert process_listings(("a", 1, 15, 1), ("a", 2, 17, 2), ("gone", 2, 5, 2)) == [
        "1",
        "2",
    ]
    store.put("a", key, [b"encounter_id\n2\n3\n"])
    assert process_listings(("a", 3, 17, 3)) == ["2", "3"]
    assert (
        process_listings(("a", 1, 15, 1)) == ["2", "3"]
        and job.accepted.read().count() == 4
    )
    assert_rows(job.result(), [("a", key, 2, 0, 2)])
    assert_rows(job.missing.read().select("container"), [("gone",)])


def test_redelivered_file_is_reloaded_only_if_changed(spark, output, tmp_path):
    job = EncounterFileLoader(output)
    key = "raw-data/diabetic_data.csv"
    for batch in ([("a", 1), ("a", 1), ("b", 2)], [("a", 1), ("b", 3)]):
        rows = [
            (container, key, b"encounter_id\n%d" % encounter_id)
            for container, encounter_id in batch
        ]
        files = create_local_df(spark, rows, TABLE_SCHEMAS["stored_objects"])
        files.write.parquet(f"{tmp_path}/stored_objects.parquet", mode="append")
        job.start(
            read_table_stream(spark, str(tmp_path), "stored_objects")
        ).awaitTermination()
    assert_rows(
        job.records().select("container", "encounter_id"), [("a", "1"), ("b", "3")]
    )
    assert job.accepted.read().count() == 3


def test_duplicates_are_combined_before_shuffle_and_emitted_once(
    spark, tmp_path, capsys
):
    for i in range(3):
        df = spark.range(300, numPartitions=1).selectExpr(
            f"IF(id < 298, NULL, id + {i}) AS value"
        )
        df.write.parquet(f"{tmp_path}/inbox", mode="append")
    stream = (
        spark.readStream.schema("value bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    writer = (
        deduplicate_stream(stream)
        .writeStream.outputMode("update")
        .format("memory")
        .queryName("arrived")
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert_rows(spark.table("arrived"), zip([None, 298, 299, 300, 301]))
    query.explain()
    assert "partial_max" in capsys.readouterr().out.partition("Exchange")[2]


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, awkward_dir, output):
    job = ContainerTotals(output)
    job.containers.append(spark.sql("SELECT 'c' AS container"), batch=0)
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        job.start(read_table_stream(spark, awkward_dir, "store_listings"))
