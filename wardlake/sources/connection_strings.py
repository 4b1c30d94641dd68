"""Parsing of blob storage connection strings. Error messages never include any part of the string."""

import re
from urllib.parse import urlsplit

DEFAULT_PROTOCOL = "https"
DEFAULT_SUFFIX = "core.windows.net"


def is_connection_string(location: str) -> bool:
    """Return whether ``location`` is a storage account connection string rather than a path."""
    return bool(re.search(r"(?i)(^|;)\s*(AccountName|BlobEndpoint)=", location))


def parse_connection_string(connection_string: str) -> dict[str, str]:
    """Parse a connection string into ``AzureFileSystem`` arguments: endpoint, protocol, and key or SAS token."""
    pairs = (field.strip().partition("=") for field in connection_string.split(";"))
    fields = {name.lower(): value for name, _, value in pairs if value}
    account_name = fields.get("accountname")
    account_key = fields.get("accountkey")
    if not (account_name or "blobendpoint" in fields):
        raise ValueError(
            "the connection string has neither an AccountName nor a BlobEndpoint"
        )
    protocol = fields.get("defaultendpointsprotocol", DEFAULT_PROTOCOL)
    default_endpoint = f"{protocol}://{account_name}.blob.{fields.get('endpointsuffix', DEFAULT_SUFFIX)}"
    endpoint = urlsplit(fields.get("blobendpoint", default_endpoint))

    # The account is either the endpoint's path, or the first label of its host.
    endpoint_account = endpoint.path.strip("/")
    authority = endpoint.netloc
    if not endpoint_account:
        endpoint_account = authority.partition(".")[0]
        authority = authority.removeprefix(endpoint_account)
    if endpoint.scheme not in ("http", "https") or not authority:
        raise ValueError(
            "the connection string's endpoint is not an HTTP address of an account"
        )
    if account_key and endpoint_account != account_name:
        raise ValueError(
            "with an AccountKey, the endpoint must hold the AccountName; else use a shared signature"
        )

    settings = {
        "account_name": endpoint_account,
        "blob_storage_scheme": endpoint.scheme,
        "blob_storage_authority": authority,
        "dfs_storage_scheme": endpoint.scheme,
        "dfs_storage_authority": authority.replace(".blob.", ".dfs.", 1),
    }
    if account_key:
        settings["account_key"] = account_key
    elif sas_token := fields.get("sharedaccesssignature"):
        settings["sas_token"] = "?" + sas_token.removeprefix("?")
    return settings
