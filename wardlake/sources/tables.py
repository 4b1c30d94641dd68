"""Versioned Parquet output tables that support overwrite, append and upsert without deleting files.

Each write goes to a new numbered subdirectory and is committed once Spark writes its ``_SUCCESS`` marker.
A failed job therefore leaves the table unchanged, and a job can read the table it is about to update.
Concurrent writers are not supported.
"""

import logging
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, width_bucket
from pyspark.sql.types import NumericType, StructType

from wardlake.operators.joins import null_safe_join
from wardlake.operators.latest import get_latest_per_key
from wardlake.workspace import (
    list_dir,
    unique_dir_path,
    resolve_hadoop_path,
    materialize,
)

logger = logging.getLogger(__name__)

# A keyed table is compacted into a single snapshot once it accumulates this many incremental versions.
COMPACTION_THRESHOLD = 32

MAX_LOOKUP_RANGES = 32

_VERSION_NAME_PATTERN = re.compile(r"(\d{12})-(whole|changes|batch\d+)-[0-9a-f]{32}")


class _Version(NamedTuple):
    number: int
    kind: str
    path: str


class Table:
    """A table at ``path``, consisting of its latest snapshot and any rows appended since.

    Writes with a ``batch`` ID are idempotent: a retry returns the rows already committed for that batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._finished: set[_Version] = set()
        self._last_schema: dict[_Version, StructType] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_versions())

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._scan(self._current_versions())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``keys_df`` on all of its columns.

        Range predicates on the first column are pushed down to skip files, row groups and pages. Using several ranges
        means that a single late-arriving key adds little I/O instead of widening one range to a full table scan.
        """
        candidates_df = self._scan(self._current_versions()).filter(
            _build_range_filter(keys_df)
        )
        return null_safe_join(
            candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(rows, self._next_version("whole"), partition_by)

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        if batch is None:
            return self._write(rows, self._next_version("changes"))
        committed_df = self.written_by(batch)
        return (
            self._write(rows, self._next_version(f"batch{batch}"))
            if committed_df is None
            else committed_df
        )

    def written_by(self, batch: int) -> DataFrame | None:
        """Return the rows committed by ``batch``, or None if it has not committed."""
        attempts = [
            version for version in self._versions() if version.kind == f"batch{batch}"
        ]
        committed_versions = list(filter(self._is_finished, attempts))
        return self._scan(committed_versions) if committed_versions else None

    def superseded_paths(self) -> list[str]:
        """Return the paths of versions older than the latest snapshot, for cleanup by a retention job."""
        snapshots = [
            version for version in self._current_versions() if version.kind == "whole"
        ]
        return [
            version.path
            for version in self._versions()
            if snapshots and version < snapshots[0]
        ]

    def _write(
        self, rows: DataFrame, version: _Version, partition_by: str | None = None
    ) -> DataFrame:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(version.path, partitionBy=partition_by)
        logger.info("wrote %s", version.path)
        self._last_schema = {version: rows.schema}
        return self._scan([version])

    def _scan(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        paths = [version.path for version in versions]
        return self.spark.read.load(
            paths, "parquet", schema=self._last_schema.get(versions[-1])
        )

    def _next_version(self, kind: str) -> _Version:
        version_number = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        return _Version(
            version_number,
            kind,
            f"{self.path}/{version_number:012d}-{kind}-{uuid.uuid4().hex}",
        )

    def _versions(self) -> list[_Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, list_dir(self.spark, self.path))
        )
        return sorted(
            _Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        )

    def _current_versions(self) -> list[_Version]:
        """Return the latest snapshot and all versions committed since, oldest first."""
        active_versions = []
        for version in filter(self._is_finished, reversed(self._versions())):
            active_versions.append(version)
            if version.kind == "whole":
                break
        return active_versions[::-1]

    def _is_finished(self, version: _Version) -> bool:
        if version not in self._finished:
            filesystem, marker_path = resolve_hadoop_path(
                self.spark, f"{version.path}/_SUCCESS"
            )
            if filesystem.exists(marker_path):
                self._finished.add(version)
        return version in self._finished


class KeyedTable(Table):
    """A merge-on-read table in which appended rows are upserted by ``key``. Only changes are written."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame:
        versions = self._current_versions()
        base = self._scan(versions[:1]).drop("_version", "replaced")
        if len(versions) == 1:
            return base
        # The base version is by far the largest. The anti join avoids shuffling it while the changes are small.
        changes = self._scan(versions[1:])
        return null_safe_join(base, changes, self.key, "left_anti").unionByName(
            self._last(changes, len(versions) - 1)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, which contains some or all of the key columns."""
        return self._last(super().lookup(keys_df), len(self._current_versions()))

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return the written rows."""
        if len(self._current_versions()) > COMPACTION_THRESHOLD:
            self.replace(self.read().repartitionByRange(*self.key))
        return super().append(rows, batch).drop("_version")

    def merge(
        self,
        rows: DataFrame,
        newest: Sequence[str],
        batch: int | None = None,
        capture: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``rows``, updating an existing key only if the incoming row is greater by the ``newest`` columns.

        Stale and duplicate rows are ignored. Returns the upserted rows, each with a ``replaced`` struct holding
        the previous row's ``newest`` and ``capture`` columns, or null for an insert.
        """
        return self.append(self.newer_rows(rows, newest, capture), batch)

    def newer_rows(
        self, rows: DataFrame, newest: Sequence[str], capture: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows that ``merge`` would upsert, without writing them."""
        existing_df = (
            self.lookup(rows.select(*self.key)) if self.exists() else rows.limit(0)
        )
        existing_df = existing_df.select(
            *self.key, struct(*newest, *capture).alias("replaced")
        )
        is_newer = struct(*newest) > struct(*[f"replaced.{name}" for name in newest])
        joined_df = null_safe_join(
            get_latest_per_key(rows, self.key, newest), existing_df, self.key, "left"
        )
        return joined_df.filter(col("replaced").isNull() | is_newer)

    def increment(
        self, deltas_df: DataFrame, batch: int | None = None, **derived_cols: Column
    ) -> DataFrame:
        """Add the non-key columns of ``deltas_df`` to each key's running totals and recompute ``derived_cols``."""
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in deltas_df.dtypes
            if name not in self.key
        ]
        totals_df = deltas_df.groupBy(*self.key).agg(*sum_exprs)
        if self.exists():
            increments_df = materialize(totals_df)
            existing_df = self.lookup(increments_df.select(*self.key)).select(
                increments_df.columns
            )
            totals_df = (
                increments_df.union(existing_df).groupBy(*self.key).agg(*sum_exprs)
            )
        return self.append(totals_df.withColumns(derived_cols), batch)

    def _write(
        self, rows: DataFrame, version: _Version, partition_by: str | None = None
    ) -> DataFrame:
        version_col = (
            lit(version.number)
            .cast("bigint")
            .alias("_version", metadata={"key": self.key})
        )
        sorted_df = rows.select("*", version_col).sortWithinPartitions(self.key[0])
        return super()._write(sorted_df, version, partition_by).drop("_version")

    def _last(self, rows: DataFrame, version_count: int) -> DataFrame:
        latest_df = (
            get_latest_per_key(rows, self.key, ["_version"])
            if version_count > 1
            else rows
        )
        return latest_df.drop("_version", "replaced")


class Output:
    """The output directory for a job's tables. ``path`` defaults to a unique directory in shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or unique_dir_path(spark, "output")

    def table(self, name: str) -> Table:
        """Return the named table in this directory."""
        return Table(self.spark, f"{self.path}/{name}")

    def keyed_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return the named keyed table in this directory."""
        return KeyedTable(self.spark, f"{self.path}/{name}", key)

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows, detecting from its schema whether it is keyed."""
        df = self.table(name).read()
        if "_version" in df.columns:
            return self.keyed_table(name, df.schema["_version"].metadata["key"]).read()
        return df

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return the written rows."""
        return self.table(name).replace(rows)

    def write_with_quarantine(
        self, name: str, rows: DataFrame, is_valid: Column
    ) -> DataFrame:
        """Overwrite a table in one pass, partitioned into ``status=accepted`` and ``status=quarantined``."""
        status = when(is_valid, "accepted").otherwise("quarantined")
        return self.table(name).replace(
            rows.withColumn("status", status), partition_by="status"
        )


def _build_range_filter(keys_df: DataFrame) -> Column:
    """Build a predicate of at most ``MAX_LOOKUP_RANGES`` ranges covering every value of the first column."""
    key = col(keys_df.columns[0])
    if isinstance(keys_df.schema[0].dataType, NumericType):
        min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
        bucket = width_bucket(key, lit(min_key), lit(max_key), MAX_LOOKUP_RANGES - 1)
    else:
        bucket = pmod(F.hash(key), MAX_LOOKUP_RANGES)
    ranges = (
        keys_df.filter(key.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (key.between(low, high) for _, low, high in ranges), key.isNull()
    )
