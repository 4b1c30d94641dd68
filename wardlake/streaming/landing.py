"""Streaming jobs that maintain the object store and its metadata tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    md5,
    struct,
)

from wardlake.functions import csv
from wardlake.functions.names import DATA_FILE, is_landed_file
from wardlake.functions.sizes import byte_length, bytes_to_mib
from wardlake.operators.encounter_files import LINE_KEY, split_records
from wardlake.operators.ingest import plan_downloads
from wardlake.operators.key_filter import bloom_filter_anti_join
from wardlake.operators.latest import get_latest_per_key, get_latest_with_count
from wardlake.operators.uploads import with_digest
from wardlake.schemas import ENCOUNTER_TYPES, LISTING_KEY, OBJECT_KEY, UPLOAD_ORDER
from wardlake.sources.lines import content_blocks, read_blocks
from wardlake.sources.objects import digest_objects, measure_objects
from wardlake.sources.origins import Origin
from wardlake.sources.spool import temporary_spool_dir
from wardlake.sources.store import ObjectStore
from wardlake.sources.tables import Output
from wardlake.streaming.arrivals import deduplicate_stream
from wardlake.streaming.job import StreamJob
from wardlake.workspace import materialize


class ArchiveIngest(StreamJob):
    """Ingests a stream of download requests.

    The ``object_writers`` table tracks which request wrote each key, so a late-arriving request cannot overwrite
    one with a higher ``source_id``. ``request_outcomes`` has one row per request.
    """

    def __init__(
        self, output: Output, origin: Origin, store: ObjectStore | str
    ) -> None:
        super().__init__(output)
        self.origin = origin
        self.store = ObjectStore.at(store)
        self.outcomes = output.keyed_table("request_outcomes", key=["source_id"])
        self.writers = output.keyed_table("object_writers", key=OBJECT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.writers.written_by(batch_id) is not None:
            return
        with temporary_spool_dir(self.spark) as spool_dir:
            spool = ObjectStore.at(spool_dir)
            plan = plan_downloads(
                batch_df.dropDuplicates(["source_id"]), self.origin, spool
            )
            writes = plan.winning_writes()
            if self.writers.exists():
                writes = self.writers.newer_rows(
                    materialize(writes), newest=["source_id"]
                )
            outcomes, write_results = plan.apply(spool, self.store, writes)
        self.outcomes.append(outcomes, batch_id)
        self.writers.append(
            write_results.filter("action = 'written'").select(*OBJECT_KEY, "source_id"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return each written key with its ``source_id`` and the stored object's ``size_bytes`` and ``md5``."""
        return digest_objects(self.writers.read(), self.store)


class ObjectUpserts(StreamJob):
    """Upserts a stream of uploads into the ``objects`` table, which is initialized from ``existing_df``.

    Late and duplicate uploads never overwrite a newer write. Only the latest content for each key is written.
    """

    def __init__(self, output: Output, existing_df: DataFrame) -> None:
        super().__init__(output)
        self.objects = output.keyed_table("objects", key=OBJECT_KEY)
        self.counts = output.keyed_table("upload_counts", key=OBJECT_KEY)
        if not self.objects.exists():
            null_source_cols = ("bigint(NULL) AS source_id", "int(NULL) AS entry_index")
            self.objects.replace(
                with_digest(
                    existing_df.selectExpr(*OBJECT_KEY, *null_source_cols, "content")
                )
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Only the counts need deduplication, so the content bypasses that step and its shuffle.
        uploads = stream_df.select(*OBJECT_KEY, *UPLOAD_ORDER, "content")
        return uploads.unionByName(
            deduplicate_stream(uploads.drop("content")), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.objects.merge(
            with_digest(batch_df.filter("content IS NOT NULL")), UPLOAD_ORDER, batch_id
        )
        self.counts.increment(
            batch_df.filter("content IS NULL").selectExpr(*OBJECT_KEY, "1L AS uploads"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return each object with its latest upload, distinct ``uploads`` count and ``md5``."""
        joined_df = (
            self.objects.read()
            .join(self.counts.read(), list(OBJECT_KEY), "left")
            .fillna({"uploads": 0})
        )
        return joined_df.select(*OBJECT_KEY, *UPLOAD_ORDER, "uploads", "md5")


class ContainerTotals(StreamJob):
    """Aggregates a stream of listing rows into ``container_totals``, using each container's latest listing.

    Late data is always accepted. The state holds only the latest listing per object, so it doesn't grow with the number
    of listings. The ``seen_listings`` table records every listing, but its totals are complete only for the latest.
    """

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self.listings = output.keyed_table("seen_listings", key=LISTING_KEY)
        self.containers = output.keyed_table("container_totals", key=["container"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        objects = deduplicate_stream(
            stream_df.select(*OBJECT_KEY, "listed_at", "size_bytes"),
            ["listed_at", "size_bytes"],
        )
        deltas_df = objects.selectExpr(
            *LISTING_KEY, "1L AS file_count", "size_bytes AS total_bytes"
        )
        return deltas_df.union(stream_df.selectExpr(*LISTING_KEY, "0L", "0L"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_listings = self.listings.lookup(
            self.listings.increment(batch_df, batch_id).select("container")
        )
        latest_listings = get_latest_with_count(
            affected_listings, ["container"], ["listed_at"], "listings"
        )
        totals_df = latest_listings.select(
            "container", "listings", "listed_at", "file_count", "total_bytes"
        )
        self.containers.append(
            totals_df.withColumn("total_mib", bytes_to_mib("total_bytes")), batch_id
        )

    def result(self) -> DataFrame:
        """Return each container's ``listings`` count and the totals for its latest listing."""
        return self.containers.read()


class EncounterFileLoader(StreamJob):
    """Incrementally loads landed data files from a stream of ``container`` and ``object_key`` rows.

    With a ``store``, the stream contains listing rows; otherwise it includes each file's ``content``. Only new or
    changed files are read, and a reload supersedes the file's earlier lines. Well-formed lines with a numeric
    ``encounter_id`` are appended to ``raw_encounters`` as string columns, and the rest to ``rejected_lines``.
    A file's current lines are those with the ``batch`` recorded in ``loaded_files``. Listed files that no longer
    exist are recorded in ``missing_files``.
    """

    def __init__(self, output: Output, store: ObjectStore | None = None) -> None:
        super().__init__(output)
        self.store = store
        self.accepted = output.table("raw_encounters")
        self.rejected = output.table("rejected_lines")
        self.missing = output.table("missing_files")
        self.files = output.keyed_table("loaded_files", key=OBJECT_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        landed_df = stream_df.filter(is_landed_file("object_key", DATA_FILE))
        if self.store:
            return landed_df.selectExpr(
                *OBJECT_KEY, "listed_at", "size_bytes", "string(modified_at) AS stamp"
            )
        metadata_cols = [
            byte_length("content").alias("size_bytes"),
            md5("content").alias("stamp"),
        ]
        null_listed_at = lit(None).cast("timestamp_ntz").alias("listed_at")
        return landed_df.select(
            *OBJECT_KEY,
            null_listed_at,
            *metadata_cols,
            "content",
            expr("uuid() AS delivery"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.files.written_by(batch_id) is not None:
            return
        files = self._changed(batch_df.drop("content"))
        if self.store:
            file_sizes = materialize(measure_objects(files, self.store))
            self.missing.append(
                file_sizes.filter("stored_bytes IS NULL").select(
                    *OBJECT_KEY, "listed_at"
                ),
                batch_id,
            )
            files = file_sizes.filter("stored_bytes IS NOT NULL")
            blocks = read_blocks(
                files.selectExpr(*OBJECT_KEY, "stored_bytes AS size_bytes"), self.store
            )
        else:
            files = materialize(files)
            skipped_deliveries = materialize(
                batch_df.select("delivery").join(files, "delivery", "left_anti")
            )
            blocks = content_blocks(
                bloom_filter_anti_join(batch_df, skipped_deliveries, ["delivery"])
            )
        self._load(files, blocks, batch_id)

    def records(self) -> DataFrame:
        """Return the accepted lines from each file's latest load."""
        return (
            self.accepted.read()
            .join(self.files.read(), [*OBJECT_KEY, "batch"], "left_semi")
            .drop("batch")
        )

    def result(self) -> DataFrame:
        """Return each data file's ``accepted`` and ``rejected`` line counts and its number of distinct ``stays``."""
        return self.files.read().select(*OBJECT_KEY, "accepted", "rejected", "stays")

    def _changed(self, incoming_df: DataFrame) -> DataFrame:
        """Return each file's latest version in the batch, unless the same or a newer version is already loaded."""
        latest_df = get_latest_per_key(incoming_df, OBJECT_KEY, ["listed_at", "stamp"])
        if not self.files.exists():
            return latest_df
        loaded_df = self.files.lookup(incoming_df.select(*OBJECT_KEY))
        loaded_df = loaded_df.select(
            *OBJECT_KEY, struct("listed_at", "size_bytes", "stamp").alias("loaded")
        )
        has_changed = "size_bytes != loaded.size_bytes OR stamp IS NOT NULL AND NOT stamp <=> loaded.stamp"
        should_load = f"loaded IS NULL OR (listed_at < loaded.listed_at) IS NOT TRUE AND ({has_changed})"
        return (
            latest_df.join(loaded_df, list(OBJECT_KEY), "left")
            .filter(should_load)
            .drop("loaded")
        )

    def _load(self, files: DataFrame, blocks: DataFrame, batch_id: int) -> None:
        encounter_id = expr(
            f"IF(well_formed, {csv.typed('encounter_id', 'bigint')}, NULL)"
        )
        lines = split_records(blocks).withColumn("stay", encounter_id)
        lines = materialize(
            lines.withColumn("line_text", expr("IF(stay IS NULL, line_text, NULL)"))
        )
        batch_col = lit(batch_id).cast("bigint").alias("batch")
        self.accepted.append(
            lines.filter("stay IS NOT NULL").select(
                *LINE_KEY, *ENCOUNTER_TYPES, batch_col
            ),
            batch_id,
        )
        self.rejected.append(
            lines.filter("stay IS NULL").select(*LINE_KEY, "line_text", batch_col),
            batch_id,
        )
        counts = lines.groupBy(*OBJECT_KEY).agg(
            count("stay").alias("accepted"),
            count_if(isnull("stay")).alias("rejected"),
            count_distinct("stay").alias("stays"),
        )
        file_versions = files.select(
            *OBJECT_KEY, "listed_at", "size_bytes", "stamp", batch_col
        )
        self.files.append(
            file_versions.join(counts, list(OBJECT_KEY), "left").fillna(0), batch_id
        )
