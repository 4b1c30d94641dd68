"""Archive ingestion: download archives and store their members unchanged under the raw folder.

Requests run in parallel, but the result is the same as running them sequentially in ``source_id`` order:
the last write to a key wins, an archive's members are stored up to its first bad one, and nothing
is ever deleted. Writes are idempotent, so task retries and full reruns are safe.
"""

from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    create_map,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from wardlake.functions.names import INCOMING_FOLDER, is_valid_container
from wardlake.functions.zips import MEMBER_ERROR_MESSAGES
from wardlake.operators.fetch import (
    fetch_archives,
    filter_fetched,
    requested_urls,
    with_answers,
    with_default_container,
)
from wardlake.operators.inventory import summarize_objects, with_size
from wardlake.operators.joins import salted_join
from wardlake.operators.latest import get_latest_per_key
from wardlake.operators.unpack import inspect_members, unpack_members
from wardlake.operators.uploads import with_object_key
from wardlake.schemas import OBJECT_KEY
from wardlake.sources.objects import list_containers, list_objects
from wardlake.sources.origins import Origin, RecordedOrigin
from wardlake.sources.spool import temporary_spool_dir
from wardlake.sources.store import ObjectStore
from wardlake.sources.tables import Output
from wardlake.workspace import materialize, qualify_path

_DOWNLOAD_FAILURE_COLUMNS = ("error", "cause", "message")
_FAILURE_FIELD_TYPES = {
    **dict.fromkeys((*_DOWNLOAD_FAILURE_COLUMNS, "member"), "string"),
    **dict.fromkeys(("members_stored", "members_skipped"), "bigint"),
}


class IngestResult(NamedTuple):
    """``outcomes`` has each request's ``success`` and ``error``; ``receipts`` has a row per key written."""

    outcomes: DataFrame
    receipts: DataFrame


class IngestReport(NamedTuple):
    """Per-request outcomes, plus the inventory and totals for containers whose requests all succeeded."""

    outcomes: DataFrame
    inventory: DataFrame
    totals: DataFrame


@dataclass(frozen=True)
class IngestPlan:
    """A metadata-only description of the writes an ingest will perform.

    ``requests`` has ``source_id, container, archive`` and the download's ``error, cause, message``. ``members``
    is the result of ``inspect_members`` for those archives.
    """

    requests: DataFrame
    members: DataFrame

    def placements(self) -> DataFrame:
        """Deduplicate valid requests by archive and target container, keeping the latest ``source_id``."""
        valid_requests = self.requests.filter(
            isnull("error") & is_valid_container("container")
        )
        return valid_requests.groupBy("archive", "container").agg(
            F.max("source_id").alias("source_id"),
            F.min("source_id").alias("first_source_id"),
            count("*").alias("requests"),
        )

    def writes(self) -> DataFrame:
        """Return one row per placement and valid member, with the member's ``object_key``."""
        members = with_object_key(self.members.filter("error IS NULL").drop("error"))
        return salted_join(
            self.placements(), members, "archive", spread_by=["container"]
        )

    def winning_writes(self) -> DataFrame:
        """Return the latest write for each key, by ``source_id``."""
        return get_latest_per_key(
            self.writes().drop("first_source_id", "requests"), OBJECT_KEY, ["source_id"]
        )

    def outcomes(self, receipts: DataFrame | None = None) -> DataFrame:
        """Return requests with ``success`` and the first applicable ``error``; ``receipts`` supplies write failures.

        Each failure has a ``cause`` and a ``message``. A ``bad_member`` also has the ``member`` name and the
        counts of ``members_stored`` before it and ``members_skipped`` after it.
        """
        member_error = create_map(
            *(lit(text) for pair in MEMBER_ERROR_MESSAGES.items() for text in pair)
        )[col("cause")]
        message = coalesce(
            concat(lit("a member "), member_error),
            lit("the body is not a readable ZIP archive"),
        )
        archive_failure = _failure_struct(
            col("error"),
            col("cause"),
            message,
            *map(col, ("name", "files_before", "files_after")),
        )
        failed_archives = self.members.filter("error IS NOT NULL").select(
            "archive", archive_failure.alias("damage")
        )
        results = self.requests.join(failed_archives, "archive", "left")
        failures = [
            when(
                col("error").isNotNull(),
                _failure_struct(*map(col, _DOWNLOAD_FAILURE_COLUMNS)),
            ),
            when(
                ~is_valid_container("container"),
                _failure_struct("container", "container", "the name is not allowed"),
            ),
            col("damage"),
        ]
        if (
            receipts is not None
            and not (failed_writes := receipts.filter("action = 'failed'")).isEmpty()
        ):
            results = results.join(
                self._placements_hit_by(failed_writes), ["archive", "container"], "left"
            )
            failures.append(col("refusal"))
        request_columns = [
            name
            for name in self.requests.columns
            if name not in ("archive", *_DOWNLOAD_FAILURE_COLUMNS)
        ]
        results = results.select(*request_columns, coalesce(*failures).alias("failure"))
        return results.select(
            *request_columns, isnull("failure").alias("success"), "failure.*"
        )

    def apply(
        self,
        archive_store: ObjectStore,
        store: ObjectStore,
        writes: DataFrame | None = None,
        skip_equal: bool = False,
    ) -> IngestResult:
        """Unpack archives from ``archive_store`` into ``store``. ``writes`` defaults to the latest write per key."""
        writes = self.winning_writes() if writes is None else writes
        receipts = unpack_members(
            writes, self.placements(), archive_store, store, skip_equal
        )
        return IngestResult(
            self.outcomes(receipts), receipts.filter("object_key IS NOT NULL")
        )

    def _placements_hit_by(self, failed_writes: DataFrame) -> DataFrame:
        """Return placements affected by failed writes. A failed key fails every request for it, not just the latest."""
        failed_writes = failed_writes.select(*OBJECT_KEY, "reason")
        key_failures = (
            self.writes()
            .join(failed_writes, list(OBJECT_KEY))
            .select("archive", "container", "reason")
        )
        container_failures = self.placements().join(
            failed_writes.filter("object_key IS NULL"), "container"
        )
        affected = key_failures.union(
            container_failures.select(key_failures.columns)
        ).groupBy("archive", "container")
        return affected.agg(
            _failure_struct("write", "write", F.min("reason")).alias("refusal")
        )


def _failure_struct(*values: Column | str) -> Column:
    """Build a ``_FAILURE_FIELD_TYPES`` struct from its leading field values, padding the rest with nulls."""
    fields = zip_longest(_FAILURE_FIELD_TYPES.items(), values)
    return struct(
        *(lit(value).cast(dtype).alias(name) for (name, dtype), value in fields)
    )


def plan_downloads(
    manifest: DataFrame, origin: Origin, spool: ObjectStore
) -> IngestPlan:
    """Download a manifest's archives into ``spool`` and inspect them."""
    fetched = fetch_archives(manifest, origin, spool)
    requests = materialize(fetched.drop("size_bytes", "md5"))
    archives = filter_fetched(requests).select("archive").distinct()
    return IngestPlan(requests, inspect_members(archives, spool))


def plan_dry_run(manifest: DataFrame, origin: RecordedOrigin) -> IngestPlan:
    """Build a dry-run plan by reading recorded responses in place. It supports reporting but can't be applied."""
    responses = origin.answers(requested_urls(manifest))
    members = inspect_members(
        origin.bodies(responses).withColumnRenamed("final_url", "archive")
    )
    return IngestPlan(
        with_answers(manifest, responses.withColumnRenamed("final_url", "archive")),
        members,
    )


def ingest_archives(
    manifest: DataFrame, origin: Origin, store: ObjectStore | str
) -> IngestResult:
    """Ingest a manifest's archives into ``store``, blocking until all writes finish.

    A request's error is the first of ``missing_url``, ``transport``, ``http_status``, ``container``,
    ``bad_archive``, ``bad_member`` and ``write``. Its container is created once the download has succeeded,
    even if the archive is empty or corrupt.
    """
    store = ObjectStore.at(store)
    with temporary_spool_dir(manifest.sparkSession) as spool_dir:
        spool = ObjectStore.at(spool_dir)
        return plan_downloads(manifest, origin, spool).apply(spool, store)


def ingest_and_report(
    manifest: DataFrame,
    origin: Origin,
    store: ObjectStore | str,
    output_dir: str | None = None,
    journal_dir: str | None = None,
) -> IngestReport:
    """Run the ingest, then list and summarize the objects in each container whose requests all succeeded.

    The outcomes and inventory are written as tables in ``output_dir``. With a ``journal_dir``, the ingest resumes
    from where an earlier call stopped; see ``resume_ingest``.
    """
    store = ObjectStore.at(store)
    output = Output(manifest.sparkSession, output_dir)
    if journal_dir:
        result = resume_ingest(manifest, origin, store, journal_dir)
    else:
        result = ingest_archives(manifest, origin, store)
    outcomes = output.write("ingest_outcomes", result.outcomes)
    successful_containers = (
        outcomes.groupBy("container")
        .agg(bool_and("success").alias("sound"))
        .filter("sound")
    )
    inventory = output.write(
        "inventory", with_size(list_objects(successful_containers, store))
    )
    return IngestReport(
        outcomes, inventory, summarize_objects(inventory, successful_containers)
    )


def resume_ingest(
    manifest: DataFrame,
    origin: Origin,
    store: ObjectStore | str,
    journal_dir: str,
    stop_after: int | None = None,
) -> IngestResult:
    """Run an ingest that can be interrupted at any point and resumed by calling again with the same journal.

    The journal is tied to one manifest. It checkpoints the downloads and the plan, so a restart downloads nothing
    again, and objects whose content already matches aren't rewritten. With ``stop_after``, only requests up to
    and including that ``source_id`` are applied; the rest are deferred to the next call.
    """
    spark = manifest.sparkSession
    store = ObjectStore.at(store)
    journal = Output(spark, journal_dir)
    spool = ObjectStore.at(qualify_path(spark, journal_dir))
    requests = journal.table("requests")
    members = journal.table("members")
    if not members.exists():
        plan = plan_downloads(manifest, origin, spool)
        requests.replace(plan.requests)
        members.replace(plan.members)
    elif not _manifests_match(with_default_container(manifest), requests.read()):
        raise ValueError(f"the journal at {journal_dir} belongs to another manifest")
    should_apply = lit(True) if stop_after is None else col("source_id") <= stop_after
    return IngestPlan(requests.read().filter(should_apply), members.read()).apply(
        spool, store, skip_equal=True
    )


def unpack_stored_archives(
    spark: SparkSession, store: ObjectStore | str
) -> IngestResult:
    """Unpack each ``*.zip`` in a container's incoming folder into that container, leaving the archive in place.

    Outcomes and receipts include the ``archive_key``. On write conflicts, the greatest ``archive_key`` wins.
    """
    store = ObjectStore.at(store)
    incoming = list_objects(list_containers(spark, store), store, INCOMING_FOLDER)
    requests = incoming.filter(lower("object_key").endswith(".zip")).selectExpr(
        "object_key AS source_id",
        "container",
        "concat(container, '/', object_key) AS archive",
        *(f"string(NULL) AS {name}" for name in _DOWNLOAD_FAILURE_COLUMNS),
    )
    result = IngestPlan(
        requests, inspect_members(requests.select("archive"), store)
    ).apply(store, store)
    return IngestResult(
        *(df.withColumnRenamed("source_id", "archive_key") for df in result)
    )


def _manifests_match(left: DataFrame, right: DataFrame) -> bool:
    """Compare manifests by XORing their row hashes: matching requests cancel out, so no rows are shuffled."""
    hashes = [
        requests.selectExpr("xxhash64(source_id, url, container) AS hash")
        for requests in (left, right)
    ]
    return not hashes[0].union(hashes[1]).selectExpr("bit_xor(hash)").first()[0]
