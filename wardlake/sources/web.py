"""Downloads from live HTTP servers. This is the only module that depends on ``requests``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from wardlake.functions.failures import describe_failure
from wardlake.operators.redirects import MAX_REDIRECTS
from wardlake.sources.spool import BODY_COLUMNS, spool_body
from wardlake.sources.store import ObjectStore
from wardlake.tasks import flat_map, repartition_evenly
from wardlake.workspace import materialize

try:
    import requests
    from requests.adapters import BaseAdapter, HTTPAdapter, Retry
except ImportError:
    requests = None

CHUNK_BYTES = 1 << 20
NO_BODY = (None, None, None)


class HttpOrigin:
    """Fetches URLs over HTTP. Each task runs up to ``threads`` concurrent downloads with its own copy of ``adapter``.

    The default adapter pools connections and retries on connection failures and transient HTTP errors.
    """

    def __init__(
        self,
        timeout_seconds: float = 60,
        threads: int = 4,
        adapter: BaseAdapter | None = None,
    ) -> None:
        if requests is None:
            raise ImportError("downloading over HTTP needs the package 'requests'")
        self.timeout_seconds = timeout_seconds
        self.threads = threads
        self.adapter = adapter or _create_retry_adapter(threads)

    def download(self, urls_df: DataFrame, spool: ObjectStore) -> DataFrame:
        """See ``Origin.download``. Response bodies are streamed to the spool rather than buffered in memory."""
        adapter = self.adapter
        timeout_seconds = self.timeout_seconds

        def fetch(url: str) -> Iterator[tuple]:
            try:
                with _create_session(adapter).get(
                    url, stream=True, timeout=timeout_seconds
                ) as response:
                    if response.status_code == 200:
                        yield 200, *spool_body(
                            spool, response.iter_content(CHUNK_BYTES)
                        ), None, None
                    else:
                        yield response.status_code, *NO_BODY, None, None
            # No complete response was received. Some malformed URLs and redirect targets raise a plain ValueError.
            except (requests.RequestException, ValueError) as error:
                cause = (
                    "too_many_redirects"
                    if isinstance(error, requests.TooManyRedirects)
                    else None
                )
                yield None, *NO_BODY, cause, describe_failure(error)

        schema = f"status_code int, {BODY_COLUMNS}, cause string, message string"
        return materialize(
            flat_map(
                repartition_evenly(urls_df),
                fetch,
                ["url"],
                schema,
                keep=["url"],
                threads=self.threads,
            )
        )


def _create_retry_adapter(pool_size: int) -> BaseAdapter:
    # Ignore Retry-After, since honoring it could block a task for hours.
    retry = Retry(
        total=3,
        backoff_factor=1,
        status_forcelist=(429, 502, 503, 504),
        raise_on_status=False,
        respect_retry_after_header=False,
    )
    return HTTPAdapter(pool_maxsize=pool_size, max_retries=retry)


def _create_session(adapter: BaseAdapter) -> requests.Session:
    """Create a session for a single download so that cookies do not leak between downloads."""
    session = requests.Session()
    session.max_redirects = MAX_REDIRECTS
    for scheme in ("http://", "https://"):
        session.mount(scheme, adapter)
    return session
