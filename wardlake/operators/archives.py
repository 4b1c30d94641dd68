"""Inspect and extract ZIP archives stored in a ``content`` column.

Each operator passes all other columns through to identify a row's source archive. None of them shuffles.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, posexplode

from wardlake.functions.digests import compute_size_and_digest
from wardlake.functions.names import is_directory
from wardlake.functions.sizes import byte_length
from wardlake.functions.zips import (
    CHUNK_BYTES,
    BadMemberError,
    Entry,
    index_entries_by_name,
    list_entry_names,
    list_file_entries,
    decompress_entry,
    open_zip,
    read_member,
)
from wardlake.tasks import flat_map

_MEMBER_COLUMNS = (
    "entry_index int, name string, size_bytes bigint, md5 string, error string"
)


def list_entries(archives: DataFrame) -> DataFrame:
    """Return ``entry_index`` and ``name`` for every entry in each readable archive, including directories."""
    entries = posexplode("names").alias("entry_index", "name")
    return _with_entry_names(archives).select(*_id_columns(archives), entries)


def count_entries(archives: DataFrame) -> DataFrame:
    """Return ``entry_count`` and ``file_count`` for each readable archive, including empty ones."""
    return _with_entry_names(archives).select(
        *_id_columns(archives),
        F.size("names").cast("bigint").alias("entry_count"),
        F.size(F.filter("names", lambda name: ~is_directory(name)))
        .cast("bigint")
        .alias("file_count"),
    )


def drop_directories(entries: DataFrame) -> DataFrame:
    """Filter out directory entries. Empty files, dotfiles and nested archives are kept."""
    return entries.filter(~is_directory("name"))


def describe_members(archives: DataFrame) -> DataFrame:
    """Return ``entry_index, name, size_bytes, md5, error`` per file, stopping after each archive's first bad member.

    A member that is encrypted, corrupt or unsafely named has the error ``bad_member``. An unreadable archive yields
    one row with ``bad_archive``. Duplicate names all resolve to the last entry with that name. The decompressed
    bytes never leave the task.
    """
    return _flat_map_archives(
        archives,
        lambda archive: (row for row, _ in _iter_validated_members(archive)),
        _MEMBER_COLUMNS,
    )


def extract_members(archives: DataFrame) -> DataFrame:
    """Return one row per member chunk, with the ``describe_members`` columns plus ``chunk_no`` and ``content``.

    Chunks are numbered from 0 and hold at most ``CHUNK_BYTES``, so a member may be of any size. An empty member
    yields one empty chunk, and a failure yields one row with null content.
    """

    def extract_chunks(archive: ZipFile | None) -> Iterator[tuple]:
        for row, chunks in _iter_validated_members(archive):
            yield from (
                (*row, chunk_no, chunk) for chunk_no, chunk in enumerate(chunks)
            )

    return _flat_map_archives(
        archives, extract_chunks, f"{_MEMBER_COLUMNS}, chunk_no int, content binary"
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Validate each file's own data, even if its name is duplicated, and count each archive's files by issue type.

    ``shadowed`` files are hidden by a later entry of the same name. ``declared_bytes`` is the uncompressed size
    according to the archive's metadata. All counts are null if the archive isn't ``readable``.
    """

    def audit_files(archive: ZipFile | None) -> Iterator[tuple]:
        if archive is None:
            yield (None,)
        else:
            files = list_file_entries(archive)
            yield (
                [
                    (
                        e.name,
                        e.info.file_size,
                        e.encrypted,
                        _is_corrupt(archive, e),
                        e.unsafe,
                    )
                    for e in files
                ],
            )

    result_type = "struct<name: string, size: bigint, encrypted: boolean, corrupt: boolean, unsafe: boolean>"
    archives_with_size = archives.withColumn(
        "body_bytes", coalesce(byte_length("content"), lit(0))
    )
    issue_types = ("encrypted", "corrupt", "unsafe")
    return _flat_map_archives(
        archives_with_size, audit_files, f"tested array<{result_type}>"
    ).selectExpr(
        *_id_columns(archives_with_size),
        "tested IS NOT NULL AS readable",
        "bigint(array_size(tested)) AS files",
        *[
            f"bigint(array_size(array_remove(tested.{issue}, false))) AS {issue}"
            for issue in issue_types
        ],
        "bigint(array_size(tested) - array_size(array_distinct(tested.name))) AS shadowed",
        "aggregate(tested.size, 0L, (total, size) -> total + size) AS declared_bytes",
    )


def expand_nested_archives(archives: DataFrame) -> DataFrame:
    """Recursively list all files as ``entry_path, depth, name, opened, size_bytes, md5``.

    ``entry_path`` joins the entry indexes from the outermost archive inwards, such as ``4/1``. A file
    named ``*.zip`` is ``opened`` if it is readable and differs from all its ancestors, which prevents infinite
    recursion on an archive that contains itself. Size and digest are null for encrypted and corrupt files.
    """
    output_schema = "entry_path string, depth int, name string, opened boolean, size_bytes bigint, md5 string"
    return flat_map(
        archives, _walk_nested, ["content"], output_schema, keep=_id_columns(archives)
    )


def _iter_validated_members(
    archive: ZipFile | None,
) -> Iterator[tuple[tuple, Iterable[bytes | None]]]:
    """Yield each member's metadata and chunks. Multi-chunk members are decompressed again only if consumed."""
    if archive is None:
        yield (None, None, None, None, "bad_archive"), [None]
        return
    entries_by_name = index_entries_by_name(archive)
    for position, name, _ in list_file_entries(archive):
        entry = entries_by_name[name]
        try:
            buffered = (
                [b"".join(read_member(archive, entry))]
                if entry.info.file_size <= CHUNK_BYTES
                else None
            )
            size, md5 = compute_size_and_digest(
                buffered or read_member(archive, entry), "md5"
            )
        except BadMemberError:
            yield (position, name, None, None, "bad_member"), [None]
            return
        yield (position, name, size, md5, None), buffered or (
            decompress_entry(archive, entry, CHUNK_BYTES) if size else [b""]
        )


def _walk_nested(content: bytes | None) -> Iterator[tuple]:
    """Traverse nested archives depth-first, so only the current entry's ancestors are open."""
    root = open_zip(io.BytesIO(content))
    stack = (
        []
        if root is None
        else [
            (
                root,
                iter(list_file_entries(root)),
                "",
                compute_size_and_digest([content], "sha256"),
            )
        ]
    )
    while stack:
        archive, entries, prefix, _ = stack[-1]
        if (entry := next(entries, None)) is None:
            stack.pop()
            continue
        path = f"{prefix}{entry.position}"
        nested_archive = None
        try:
            size, md5 = compute_size_and_digest(decompress_entry(archive, entry), "md5")
            if entry.name.lower().endswith(".zip"):
                fingerprint = compute_size_and_digest(
                    decompress_entry(archive, entry), "sha256"
                )
                if all(
                    fingerprint != ancestor_fingerprint
                    for *_, ancestor_fingerprint in stack
                ):
                    nested_archive = open_zip(_open_seekable(archive, entry, size))
        except BadMemberError:
            size = md5 = None
        yield path, len(stack) - 1, entry.name, nested_archive is not None, size, md5
        if nested_archive is not None:
            stack.append(
                (
                    nested_archive,
                    iter(list_file_entries(nested_archive)),
                    f"{path}/",
                    fingerprint,
                )
            )


def _open_seekable(archive: ZipFile, entry: Entry, size: int) -> BinaryIO:
    """Open a valid entry as a seekable stream. Large entries aren't buffered, so backward seeks decompress again."""
    return (
        archive.open(entry.info)
        if size > CHUNK_BYTES
        else io.BytesIO(archive.read(entry.info))
    )


def _is_corrupt(archive: ZipFile, entry: Entry) -> bool:
    try:
        for _ in decompress_entry(archive, entry):
            pass
    except BadMemberError:
        return not entry.encrypted
    return False


def _with_entry_names(archives: DataFrame) -> DataFrame:
    def read_entry_names(archive: ZipFile | None) -> Iterator[tuple]:
        if archive is not None:
            yield (list_entry_names(archive),)

    return _flat_map_archives(archives, read_entry_names, "names array<string>")


def _flat_map_archives(
    archives: DataFrame,
    func: Callable[[ZipFile | None], Iterator[tuple]],
    output_schema: str,
) -> DataFrame:
    def process_archive(content: bytes | None) -> Iterator[tuple]:
        return func(open_zip(io.BytesIO(content)))

    return flat_map(
        archives,
        process_archive,
        ["content"],
        output_schema,
        keep=_id_columns(archives),
    )


def _id_columns(archives: DataFrame) -> list[str]:
    return [name for name in archives.columns if name != "content"]
