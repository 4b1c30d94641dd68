"""Escaping of object key segments for use as file system names.

Most segments need no escaping. However, keys are arbitrary text, while a file system disallows empty names,
``.`` and ``..``, NUL characters, names over 255 bytes, and a file and folder with the same name. Such segments
are escaped with a prefix, and unescaped when listed.
"""

from urllib.parse import unquote

# Every escaped name starts with this prefix, followed by its type.
_ESCAPE_PREFIX = ".%"
FILE_PREFIX = f"{_ESCAPE_PREFIX}file-"
FOLDER_PREFIX = f"{_ESCAPE_PREFIX}folder-"
CONTINUATION_PREFIX = f"{_ESCAPE_PREFIX}more-"

_MAX_NAME_BYTES = 255

# A character takes at most four bytes, so a chunk of this length plus its prefix fits in one name.
_CHUNK_LENGTH = 60


def escape_if_needed(segment: str, prefix: str) -> str:
    """Escape an invalid or reserved segment with ``FILE_PREFIX`` or ``FOLDER_PREFIX``; return others unchanged."""
    is_reserved = segment in ("", ".", "..") or segment.startswith(_ESCAPE_PREFIX)
    if is_reserved or "\0" in segment or len(segment.encode()) > _MAX_NAME_BYTES:
        return escape_segment(segment, prefix)
    return segment


def escape_segment(segment: str, prefix: str) -> str:
    """Escape a segment to a unique name. A long segment's leading chunks become ``CONTINUATION_PREFIX`` folders."""
    chunks = (
        segment[start : start + _CHUNK_LENGTH]
        for start in range(0, len(segment) or 1, _CHUNK_LENGTH)
    )
    *leading, last = (
        chunk.replace("%", "%25").replace("\0", "%00") for chunk in chunks
    )
    return "/".join(
        [*(CONTINUATION_PREFIX + chunk for chunk in leading), prefix + last]
    )


def unescape_name(name: str) -> str:
    """Decode a file system name to the original key segment, or to one chunk of a long segment."""
    for prefix in (FILE_PREFIX, FOLDER_PREFIX, CONTINUATION_PREFIX):
        if name.startswith(prefix):
            return unquote(name.removeprefix(prefix))
    return name
