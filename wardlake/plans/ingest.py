"""Ingest jobs, run against the recorded ``origin_responses`` and a fresh copy of ``stored_objects``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from wardlake.operators import dry_run, fetch, ingest
from wardlake.schemas import OBJECT_KEY
from wardlake.sources.inputs import (
    read_table,
    load_recorded_origin,
    create_store_from_snapshot,
)
from wardlake.sources.objects import digest_objects, list_containers, list_objects
from wardlake.sources.spool import temporary_spool_dir
from wardlake.sources.tables import Output
from wardlake.workspace import qualify_path, scratch_scope


def validate_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate requests before downloading, write the valid ones to a manifest and quarantine the rest.

    This catches typos and redundant requests early. Each request is assigned a ``verdict``. The ``manifest`` table
    stores ``ok`` requests as accepted and all others as quarantined.
    """
    containers = read_table(spark, tables_dir, "store_containers")
    validated = fetch.validate_requests(_read_manifest(spark, tables_dir), containers)
    validated = Output(spark, output_dir).write_with_quarantine(
        "manifest", validated, col("verdict") == "ok"
    )
    return validated.select(
        "source_id", "container", "verdict", "superseded_by", "new_container"
    )


def fetch_archives(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Download every requested URL, save the response bodies and return each request's status or error.

    Redirects are followed, and only a final status of 200 is a success. URLs are deduplicated before downloading.
    The ``fetches`` table records the path of each request's response body under ``downloads/``.
    """
    fetched = _fetch(spark, tables_dir, output_dir)
    return fetched.select(
        "source_id", "container", "status_code", "error", "size_bytes", "md5"
    )


def filter_fetched(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Download every requested URL and return only the successful requests.

    Each request with a final status of 200 is returned with the size and checksum of its response body.
    """
    fetched = fetch.filter_fetched(_fetch(spark, tables_dir, output_dir))
    return fetched.select("source_id", "url", "container", "size_bytes", "md5")


def retry_manifest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a manifest of retryable downloads: no response, a timeout, throttling or a transient server error.

    The manifest has one request per URL and container and is written to the ``retries`` table. Permanent failures,
    such as a 404 or a malformed URL, are excluded.
    """
    manifest = _read_manifest(spark, tables_dir)
    origin = load_recorded_origin(spark, tables_dir)
    with scratch_scope(spark):
        outcomes = fetch.with_answers(
            manifest, origin.answers(fetch.requested_urls(manifest))
        )
        return Output(spark, output_dir).write(
            "retries", fetch.retry_manifest(outcomes)
        )


def ingest_archives(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every requested archive into the store and return each request's success flag and error.

    Members are written unchanged under ``raw-data/``. On a key conflict, the request with the highest ``source_id``
    takes precedence. The outcomes are also written to the ``ingest_outcomes`` table.
    """
    return _run_ingest(spark, tables_dir, output_dir).select(
        "source_id", "container", "success", "error"
    )


def diagnose_failed_ingests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all requests and report the cause, failing member and progress of each failed request.

    ``cause`` supports triage by distinguishing, for example, a redirect loop from an unreachable host, or an
    encrypted member from a corrupt one. If the store rejected a write, ``message`` holds its error message. These
    details are also written to the ``ingest_outcomes`` table.
    """
    failed = _run_ingest(spark, tables_dir, output_dir).filter("NOT success")
    progress_columns = ("member", "members_stored", "members_skipped")
    return failed.select(
        "source_id",
        "container",
        "error",
        "cause",
        "status_code",
        *progress_columns,
        "message"
    )


def ingest_and_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all requests, then list and summarize each container whose requests all succeeded.

    This is the main job. Containers with a failed request may be incomplete, so they are excluded. Totals cover all
    objects in a container after the ingest, including pre-existing ones. Request outcomes are written to the
    ``ingest_outcomes`` table, and the size of each reported object to ``inventory``.
    """
    store = create_store_from_snapshot(spark, tables_dir, empty_containers=True)
    manifest = _read_manifest(spark, tables_dir)
    origin = load_recorded_origin(spark, tables_dir)
    with scratch_scope(spark):
        return ingest.ingest_and_report(manifest, origin, store, output_dir).totals


def resume_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate failure recovery: stop an ingest after half of its requests, resume it and read back the store.

    Returns one row per object with its size and checksum. The result matches that of an uninterrupted run.
    """
    store = create_store_from_snapshot(spark, tables_dir)
    manifest = _read_manifest(spark, tables_dir)
    origin = load_recorded_origin(spark, tables_dir)
    median_source_id = manifest.agg(percentile_approx("source_id", 0.5)).first()[0]
    with scratch_scope(spark), temporary_spool_dir(spark) as journal_dir:
        ingest.resume_ingest(
            manifest, origin, store, journal_dir, stop_after=median_source_id
        )
        ingest.resume_ingest(manifest, origin, store, journal_dir)
    return digest_objects(list_objects(list_containers(spark, store), store), store)


def unpack_stored_archives(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archives in each container's incoming folder and return metadata for the objects written.

    This supports providers who upload files to the store instead of publishing a URL. Returns one row per written
    key, with its source archive and whether it ``replaced`` an existing object. Failures are recorded in the
    ``failed_archives`` table.
    """
    store = create_store_from_snapshot(spark, tables_dir)
    outcomes, write_results = ingest.unpack_stored_archives(spark, store)
    Output(spark, output_dir).write("failed_archives", outcomes.filter("NOT success"))
    existing_keys = read_table(spark, tables_dir, "stored_objects").selectExpr(
        *OBJECT_KEY, "true AS replaced"
    )
    written = (
        write_results.filter("action = 'written'")
        .join(existing_keys, list(OBJECT_KEY), "left")
        .fillna(False)
    )
    return digest_objects(written, store).select(
        *OBJECT_KEY, "archive_key", "size_bytes", "md5", "replaced"
    )


def plan_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: report which objects an ingest would create, update or leave unchanged.

    Returns one row per target key, with the request that takes precedence and the old and new sizes. Contents are
    compared by checksum, so same-size changes are detected. The store is not accessed.
    """
    return dry_run.get_planned_changes(
        _build_plan(spark, tables_dir), read_table(spark, tables_dir, "stored_objects")
    )


def overwritten_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: find keys written by multiple requests and measure the resulting data loss.

    Overwrites raise no error, so two sources that share a container can silently replace each other's files.
    ``lost_bytes`` is the total size of a key's distinct contents, excluding the final version.
    """
    return dry_run.find_overwritten_keys(_build_plan(spark, tables_dir))


def origin_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: report request failures by host and cause.

    Returns one row per host and outcome, including successes, with its ``share`` of the host's requests.
    """
    return dry_run.count_outcomes_by_host(_build_plan(spark, tables_dir).outcomes())


def _read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_requests")


def _run_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> DataFrame:
    store = create_store_from_snapshot(spark, tables_dir, empty_containers=True)
    with scratch_scope(spark):
        result = ingest.ingest_archives(
            _read_manifest(spark, tables_dir),
            load_recorded_origin(spark, tables_dir),
            store,
        )
        return Output(spark, output_dir).write("ingest_outcomes", result.outcomes)


def _build_plan(spark: SparkSession, tables_dir: str) -> ingest.IngestPlan:
    return ingest.plan_dry_run(
        _read_manifest(spark, tables_dir), load_recorded_origin(spark, tables_dir)
    )


def _fetch(spark: SparkSession, tables_dir: str, output_dir: str | None) -> DataFrame:
    output = Output(spark, output_dir)
    manifest = _read_manifest(spark, tables_dir)
    origin = load_recorded_origin(spark, tables_dir)
    with scratch_scope(spark):
        return output.write(
            "fetches",
            fetch.fetch_archives(manifest, origin, qualify_path(spark, output.path)),
        )
