"""Task-side object store client: named containers of objects on any ``pyarrow.fs`` file system.

Spark's built-in file sources are unsuitable here: its writers generate their own file names, and its readers skip
empty files and names that start with ``.`` or ``_``.
"""

import io
import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain
from posixpath import dirname, join
from typing import BinaryIO, TypeVar

import pyarrow as pa
from pyarrow import fs

from wardlake.sources.blob_listing import BlobLister
from wardlake.sources.connection_strings import (
    parse_connection_string,
    is_connection_string,
)
from wardlake.sources.key_names import (
    CONTINUATION_PREFIX,
    FILE_PREFIX,
    FOLDER_PREFIX,
    escape_segment,
    unescape_name,
    escape_if_needed,
)

READ_SIZE_BYTES = 4 << 20

# Maximum size of a task's cache of created containers. Creation is idempotent, so a miss only costs one request.
REMEMBERED_CONTAINERS = 10_000

# Sentinel for a listed object whose size was not fetched.
UNKNOWN_SIZE = -1

# Exceptions a file system raises for an invalid name or an I/O failure.
STORE_EXCEPTIONS = (OSError, pa.ArrowInvalid)

# These services cannot rename objects, but support server-side copy.
_BLOB_SERVICES = ("abfs", "gcs", "s3")

# Staging directories are siblings of the containers, so the name must be valid at that level in every blob service.
_STAGING_PREFIX = "wardlake-staging-"
_STAGING_NAME_PATTERN = re.compile(_STAGING_PREFIX + "[0-9a-f]{32}")

_Result = TypeVar("_Result")


class NoStoreError(ValueError):
    """No usable store location was given."""


class StoreError(Exception):
    """The store could not be read. Fails the task so that the read is retried rather than treated as bad data."""


@dataclass(frozen=True)
class ObjectStore:
    """Stores objects at ``<root>/<container>/<key>``. On a cluster, the root must be on shared storage."""

    filesystem: fs.FileSystem
    root: str
    lister: BlobLister | None = None
    _staging: str | None = field(default=None, repr=False, compare=False)
    _created: set[str] = field(default_factory=set, repr=False, compare=False)

    @classmethod
    def at(cls, location: "ObjectStore | str | None") -> "ObjectStore":
        """Return the store for a path, URI or connection string. There is no default: jobs must fail without one."""
        if isinstance(location, cls):
            return location
        if not location or not location.strip():
            raise NoStoreError("a store location is required")
        if is_connection_string(location):
            return cls.of_account(location)
        if location.startswith("file:") or not re.match(r"[\w+.-]+:/", location):
            return cls(
                fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", location))
            )
        filesystem, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
        return cls(filesystem, root.rstrip("/"))

    @classmethod
    def of_account(cls, connection_string: str) -> "ObjectStore":
        """Return a store backed by the containers of an Azure Blob Storage account."""
        try:
            settings = parse_connection_string(connection_string)
        except ValueError as error:
            raise NoStoreError(str(error)) from error
        has_credentials = "account_key" in settings or "sas_token" in settings
        return cls(
            fs.AzureFileSystem(**settings),
            "",
            BlobLister(settings) if has_credentials else None,
        )

    @property
    def is_blob_service(self) -> bool:
        """Whether the store is backed by cloud object storage rather than a file system."""
        return self.filesystem.type_name in _BLOB_SERVICES

    @property
    def threads(self) -> int:
        """Number of concurrent requests a task should use to hide storage latency."""
        return 16 if self.is_blob_service else 1

    def create_container(self, container: str) -> None:
        """Create a container if it does not exist."""
        if container not in self._created:
            self.filesystem.create_dir(self._path(container, [], FOLDER_PREFIX))
            if len(self._created) >= REMEMBERED_CONTAINERS:
                self._created.clear()
            self._created.add(container)

    @contextmanager
    def staged(self) -> Iterator["ObjectStore"]:
        """Yield a copy of the store with a new staging directory, shared by all tasks of a job.

        The directory is deleted on exit, including any files left by failed writers.
        """
        staging_dir = join(self.root, _STAGING_PREFIX + uuid.uuid4().hex)
        try:
            yield replace(self, _staging=staging_dir, _created=set())
        finally:
            # The directory is created on first write, so it is missing if nothing was written or creation failed.
            with suppress(*STORE_EXCEPTIONS):
                self.filesystem.delete_dir(staging_dir)

    def put(self, container: str, key: str, chunks: Iterable[bytes]) -> None:
        """Write or overwrite an object, creating its container if needed.

        The data is staged first so that the write is atomic: readers never see a partial object.
        """
        if self._staging is None:
            with self.staged() as store:
                return store.put(container, key, chunks)
        self.create_container(container)
        # File systems serialize changes to a directory, so use one per process to avoid contention.
        process_dir = join(self._staging, str(os.getpid()))
        if process_dir not in self._created:
            self.filesystem.create_dir(process_dir)
            self._created.add(process_dir)
        staged_path = join(process_dir, uuid.uuid4().hex)
        self._upload(staged_path, chunks)
        self._publish(staged_path, container, key.split("/"))

    def add(self, container: str, folder: str, chunks: Iterable[bytes]) -> str:
        """Write an object to a unique key in ``folder`` and return the key. Not staged, as no reader knows it yet."""
        name = uuid.uuid4().hex
        path = self._path(container, [folder, name], FILE_PREFIX)
        self.filesystem.create_dir(dirname(path))
        self._upload(path, chunks)
        return f"{folder}/{name}"

    def open(self, container: str, key: str) -> BinaryIO:
        """Open an object as a seekable stream, using range reads if it is large. Failures raise ``StoreError``."""
        try:
            file = self._with_path(
                self.filesystem.open_input_file, container, key.split("/")
            )
            if file.size() > READ_SIZE_BYTES:
                return io.BufferedReader(_RangeReader(file), READ_SIZE_BYTES)
            with file:
                return io.BytesIO(file.read())
        except STORE_EXCEPTIONS as error:
            raise StoreError(str(error)) from error

    def chunks(self, container: str, key: str) -> Iterator[bytes]:
        """Yield an object's content in chunks."""
        with self.open(container, key) as stream:
            while chunk := stream.read(READ_SIZE_BYTES):
                yield chunk

    def size(self, container: str, key: str) -> int | None:
        """Return an object's size in bytes, or None if it does not exist."""
        info = self.filesystem.get_file_info(
            self._path(container, key.split("/"), FILE_PREFIX)
        )
        if not info.is_file:
            info = self.filesystem.get_file_info(
                self._path(container, key.split("/"), FILE_PREFIX, look=True)
            )
        return info.size if info.is_file else None

    def containers(self) -> Iterator[str]:
        """List the names of all containers."""
        return (
            name
            for name, size in self._list(self.root)
            if size is None and not _STAGING_NAME_PATTERN.fullmatch(name)
        )

    def children(
        self, container: str, folder: str, measure: float = math.inf
    ) -> Iterable[tuple[str, int | None]]:
        """List a folder non-recursively: objects as ``(key, size)`` and subfolders as ``(folder, None)``.

        ``folder`` must be empty or end in ``/``. A missing folder has no entries; a missing container is an error.
        On a mounted file system each size costs a request, so entries after the first ``measure`` get ``UNKNOWN_SIZE``.
        """
        try:
            entries = self._with_path(
                partial(self._list, measure=measure),
                container,
                folder.split("/")[:-1],
                FOLDER_PREFIX,
            )
        except STORE_EXCEPTIONS as error:
            info = self.filesystem.get_file_info(
                self._path(container, [], FOLDER_PREFIX)
            )
            if (
                isinstance(error, (FileNotFoundError, NotADirectoryError))
                and info.type == fs.FileType.Directory
            ):
                return []
            raise StoreError(f"cannot list container {container!r}: {error}") from error
        return (
            (f"{folder}{segment}/" if size is None else folder + segment, size)
            for segment, size in entries
        )

    def _path(
        self, container: str, segments: list[str], leaf_prefix: str, look: bool = False
    ) -> str:
        """Build the escaped path of a file or folder. With ``look``, resolve file/directory name collisions."""
        path = join(self.root, escape_if_needed(container, FOLDER_PREFIX))
        for depth, segment in enumerate(segments, start=1):
            prefix = leaf_prefix if depth == len(segments) else FOLDER_PREFIX
            default_path = f"{path}/{escape_if_needed(segment, prefix)}"
            conflicting_type = (
                fs.FileType.Directory if prefix == FILE_PREFIX else fs.FileType.File
            )
            has_collision = (
                look
                and self.filesystem.get_file_info(default_path).type == conflicting_type
            )
            path = (
                f"{path}/{escape_segment(segment, prefix)}"
                if has_collision
                else default_path
            )
        return path

    def _with_path(
        self,
        operation: Callable[[str], _Result],
        container: str,
        segments: list[str],
        leaf_prefix: str = FILE_PREFIX,
    ) -> _Result:
        """Run ``operation`` on the default path, resolving name collisions and retrying only if it fails."""
        path = self._path(container, segments, leaf_prefix)
        while True:
            try:
                return operation(path)
            except OSError:
                failed_path, path = path, self._path(
                    container, segments, leaf_prefix, look=True
                )
                if path == failed_path:
                    raise

    def _make_room(self, path: str) -> str:
        if self.filesystem.get_file_info(path).type == fs.FileType.Directory:
            raise IsADirectoryError(path)
        self.filesystem.create_dir(dirname(path))
        return path

    def _list(
        self, path: str, measure: float = math.inf
    ) -> Iterator[tuple[str, int | None]]:
        """List a directory as decoded key segments with their sizes. Subdirectories have a size of None."""
        if self.lister:
            entries = self.lister.entries(path)
        elif self.filesystem.type_name == "local":
            # os.scandir is lazy, whereas pyarrow loads the entire listing into memory.
            indexed_entries = enumerate(os.scandir(path))
            entries = (
                (entry.name, _entry_size(entry, index < measure))
                for index, entry in indexed_entries
            )
        else:
            children = self.filesystem.get_file_info(fs.FileSelector(path))
            entries = (
                (child.base_name, child.size if child.is_file else None)
                for child in children
            )
        return chain.from_iterable(
            self._segments(path, name, size) for name, size in entries
        )

    def _segments(
        self, path: str, name: str, size: int | None
    ) -> Iterable[tuple[str, int | None]]:
        segment = unescape_name(name)
        if name.startswith(CONTINUATION_PREFIX):
            return (
                (segment + suffix, child_size)
                for suffix, child_size in self._list(join(path, name))
            )
        return [(segment, size)]

    def _upload(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write a new file, deleting any partial output on failure."""
        try:
            with self.filesystem.open_output_stream(path, compression=None) as stream:
                size = sum(map(stream.write, chunks))
            if (
                self.is_blob_service
                and self.filesystem.get_file_info(path).size != size
            ):
                raise OSError(f"the store did not take all {size} bytes")
        except BaseException:
            with suppress(*STORE_EXCEPTIONS):
                self.filesystem.delete_file(path)
            raise

    def _publish(self, staged_path: str, container: str, segments: list[str]) -> None:
        if self.is_blob_service:
            self.filesystem.copy_file(
                staged_path, self._path(container, segments, FILE_PREFIX)
            )
            with suppress(*STORE_EXCEPTIONS):
                self.filesystem.delete_file(staged_path)
            return
        try:
            self.filesystem.move(
                staged_path, self._with_path(self._make_room, container, segments)
            )
        except IsADirectoryError:
            # A concurrent task created a directory with the same name, so resolve the path again.
            self.filesystem.move(
                staged_path, self._with_path(self._make_room, container, segments)
            )


class _RangeReader(io.RawIOBase):
    """Reads a file by byte range, raising ``StoreError`` to distinguish storage failures from parser errors."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._offset = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        offset += {io.SEEK_SET: 0, io.SEEK_CUR: self._offset, io.SEEK_END: self._size}[
            whence
        ]
        if offset < 0:
            raise OSError("seek before the start of the object")
        self._offset = offset
        return offset

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._offset)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._offset)
                if bytes_to_read > 0
                else b""
            )
        except STORE_EXCEPTIONS as error:
            raise StoreError(str(error)) from error
        buffer[: len(data)] = data
        self._offset += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def _entry_size(entry: os.DirEntry, measure: bool) -> int | None:
    if entry.is_dir():
        return None
    return entry.stat().st_size if measure else UNKNOWN_SIZE
