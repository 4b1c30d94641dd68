"""Paginated listing of a blob storage account. ``pyarrow.fs`` would hold a folder's entire listing in memory."""

import base64
import hmac
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from email.utils import formatdate
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlencode, urlsplit
from urllib.request import Request, urlopen
from xml.etree import ElementTree

# The Blob service REST API version, and its maximum number of results per page.
API_VERSION = "2021-08-06"
PAGE_SIZE = 5000

TIMEOUT_SECONDS = 60

# The number of standard headers in the Shared Key string-to-sign. List requests send none of them.
_UNUSED_HEADER_COUNT = 11


@dataclass(frozen=True)
class BlobLister:
    """Lists blobs with an account key or SAS token, given ``connection_strings.parse_connection_string`` settings."""

    settings: Mapping[str, str] = field(repr=False)

    def entries(self, path: str) -> Iterator[tuple[str, int | None]]:
        """List ``(name, size)`` for the direct children of ``<container>/<folder>``.

        An empty path lists the containers. The size is ``None`` for folders and containers. The first page is
        fetched eagerly, so a missing container raises ``FileNotFoundError`` immediately.
        """
        container, _, folder = path.partition("/")
        prefix, query = folder and f"{folder}/", {
            "comp": "list",
            "maxresults": str(PAGE_SIZE),
        }
        if container:
            query |= {"restype": "container", "delimiter": "/"} | (
                {"prefix": prefix} if prefix else {}
            )

        def iter_entries(page: ElementTree.Element) -> Iterator[tuple[str, int | None]]:
            while True:
                for entry in page.iterfind("*/*[Name]"):
                    name_el = entry.find("Name")
                    size = entry.findtext("Properties/Content-Length")
                    name = (
                        unquote(name_el.text)
                        if name_el.get("Encoded") == "true"
                        else name_el.text
                    )[len(prefix) :]
                    # Skip the folder's own placeholder blob, whose name is empty once the prefix is removed.
                    if name:
                        yield (
                            (name, int(size))
                            if entry.tag == "Blob"
                            else (name.removesuffix("/"), None)
                        )
                if not (marker := page.findtext("NextMarker")):
                    return
                page = self._page(container, query | {"marker": marker})

        return iter_entries(self._page(container, query))

    def _page(self, container: str, query: Mapping[str, str]) -> ElementTree.Element:
        try:
            with urlopen(
                self._request(container, query), timeout=TIMEOUT_SECONDS
            ) as response:
                return ElementTree.parse(response).getroot()
        except HTTPError as error:
            # Don't chain the original error: it contains the URL, which could leak the SAS token.
            error_type = FileNotFoundError if error.code == 404 else OSError
            raise error_type(
                f"the listing was refused: {error.code} {error.reason}"
            ) from None

    def _request(self, container: str, query: Mapping[str, str]) -> Request:
        account = self.settings["account_name"]
        authority = self.settings["blob_storage_authority"]
        host = (
            account + authority
            if authority.startswith(".")
            else f"{authority}/{account}"
        )
        url = f"{self.settings['blob_storage_scheme']}://{host}/{quote(container)}?{urlencode(query, quote_via=quote)}"
        headers = {"x-ms-date": formatdate(usegmt=True), "x-ms-version": API_VERSION}
        if token := self.settings.get("sas_token"):
            return Request(f"{url}&{token.removeprefix('?')}", headers=headers)

        lines_to_sign = [
            "GET",
            *[""] * _UNUSED_HEADER_COUNT,
            *_canonicalize_fields(headers),
            f"/{account}{urlsplit(url).path}",
            *_canonicalize_fields(query),
        ]
        digest = hmac.digest(
            base64.b64decode(self.settings["account_key"]),
            "\n".join(lines_to_sign).encode(),
            "sha256",
        )
        headers["Authorization"] = (
            f"SharedKey {account}:{base64.b64encode(digest).decode()}"
        )
        return Request(url, headers=headers)


def _canonicalize_fields(fields: Mapping[str, str]) -> list[str]:
    return [f"{name}:{value}" for name, value in sorted(fields.items())]
