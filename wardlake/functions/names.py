"""Column expressions for validating and parsing URLs, container names and object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    endswith,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
)

# The dataset's landing location and file names.
DEFAULT_CONTAINER = "patient-data"
RAW_FOLDER = "raw-data/"
DATA_FILE = "diabetic_data.csv"
MAPPING_FILE = "IDS_mapping.csv"

# Folder where upstream systems drop archives for extraction.
INCOMING_FOLDER = "incoming/"


def is_missing_url(url: str) -> Column:
    """Check whether a URL is null or empty. A whitespace-only URL isn't missing; it fails at request time."""
    return col(url).isNull() | (col(url) == "")


def is_http_url(url: str) -> Column:
    """Check whether a URL starts with ``http://`` or ``https://`` (case-insensitive)."""
    return col(url).rlike("(?i)^https?://")


def url_host(url: str) -> Column:
    """Extract the lowercase host, or null if there is none. Unlike ``parse_url``, this accepts malformed URLs."""
    return nullif(lower(regexp_extract(url, "://([^/:?#]*)", 1)), lit(""))


def is_valid_container(container: str) -> Column:
    """Check whether a container name is exactly one path segment."""
    return ~col(container).isin("", ".", "..") & ~col(container).contains("/")


def is_path_traversal(key: str) -> Column:
    """Check whether a key or entry name could resolve to a path outside its container."""
    return col(key).rlike(r"^/|(^|/)\.\.(/|\z)")


def is_directory(name: Column | str) -> Column:
    """Check whether an archive entry is a directory."""
    return endswith(name, lit("/"))


def is_landed_file(key: str, file_name: str) -> Column:
    """Check whether a key is anywhere under the raw folder and has the given file name (case-insensitive)."""
    last_segment = substring_index(key, "/", -1)
    return col(key).startswith(RAW_FOLDER) & (lower(last_segment) == file_name.lower())
