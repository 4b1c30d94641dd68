"""Origins that archives are downloaded from. See ``wardlake.sources.web`` for live servers."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame

from wardlake.operators.key_filter import build_bloom_filter
from wardlake.operators.redirects import resolve_redirects
from wardlake.sources.spool import BODY_COLUMNS, discard_bodies, spool_body
from wardlake.sources.store import ObjectStore
from wardlake.tasks import flat_map, small_arrow_batches, widen
from wardlake.workspace import materialize


class Origin(Protocol):
    """Interface for downloading archives by URL."""

    def download(self, urls: DataFrame, spool: ObjectStore) -> DataFrame:
        """Eagerly fetch each distinct ``url``, and write the bodies of HTTP 200 responses to the spool.

        Returns ``url, status_code, archive, size_bytes, md5, cause, message``, where ``archive`` is the body's
        ``<container>/<key>`` in the spool. A URL with no response has either no row or a null status. In the latter
        case, ``cause`` is ``too_many_redirects`` or null, and ``message`` may give details.
        """


@dataclass(frozen=True)
class RecordedOrigin:
    """Replays responses from a table of ``url, status_code, redirect_url, body``, for test runs and backfills."""

    responses: DataFrame
    ends: DataFrame | None = None

    def resolved(self) -> "RecordedOrigin":
        """Return a copy with its redirects resolved and materialized, for jobs that download repeatedly."""
        return replace(self, ends=materialize(resolve_redirects(self.responses)))

    def answers(self, urls: DataFrame) -> DataFrame:
        """Return ``url, status_code, final_url, cause, message`` for each given URL that has a recorded response."""
        resolved = resolve_redirects(self.responses) if self.ends is None else self.ends
        error_cols = [
            "IF(outcome = 'too_many', 'too_many_redirects', NULL) AS cause",
            "string(NULL) AS message",
        ]
        return materialize(
            resolved.join(urls, "url", "left_semi").selectExpr(
                "url", "status_code", "final_url", *error_cols
            )
        )

    def bodies(self, resolved_urls: DataFrame) -> DataFrame:
        """Return one ``final_url, content`` row per final URL with status 200, plus Bloom filter false positives.

        Removing the false positives would require a join, which would shuffle all the bodies.
        """
        served_bodies = get_served_bodies(self.responses).withColumnRenamed(
            "url", "final_url"
        )
        return served_bodies.filter(
            build_bloom_filter(resolved_urls.filter("status_code = 200"), ["final_url"])
        )

    def download(self, urls: DataFrame, spool: ObjectStore) -> DataFrame:
        def write_body(content: bytes) -> Iterator[tuple]:
            yield spool_body(spool, [content])

        resolved_urls = self.answers(urls)
        bodies = self.bodies(resolved_urls)
        spooled = flat_map(
            bodies,
            write_body,
            ["content"],
            BODY_COLUMNS,
            keep=["final_url"],
            threads=spool.threads,
        )
        with small_arrow_batches(spooled.sparkSession):
            spooled = materialize(spooled)
        discard_bodies(
            spooled.join(resolved_urls, "final_url", "left_anti").select("archive"),
            spool,
        )
        return resolved_urls.join(spooled, "final_url", "left").drop("final_url")


def get_served_bodies(responses: DataFrame) -> DataFrame:
    """Return ``url, content`` for the recorded responses with status 200, treating a null body as empty."""
    return (
        widen(responses)
        .filter("status_code = 200")
        .selectExpr("url", "coalesce(body, X'') AS content")
    )
