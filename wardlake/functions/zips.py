"""Reading one ZIP archive inside a task."""

import bz2
import lzma
import struct
import zlib
from collections.abc import Iterator
from copy import copy
from typing import BinaryIO, NamedTuple
from zipfile import ZIP_BZIP2, ZIP_LZMA, ZIP_STORED, BadZipFile, ZipFile, ZipInfo

# A member is put into rows in chunks. Where it only passes through a task, it is read in smaller pieces.
CHUNK_BYTES = 8 << 20
PIECE_BYTES = 1 << 20

# Everything that damaged or unsupported data makes the ZIP reader and its codecs raise.
_CORRUPT_ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    NotImplementedError,
    OSError,
    OverflowError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

MEMBER_ERROR_MESSAGES = {
    "unsafe_name": "points outside its folder",
    "encrypted": "is encrypted",
    "corrupt": "is corrupt",
}

# What it takes to read and check an entry without the archive's directory. Older Pythons lack the last field.
_LOCATOR_FIELDS = tuple(
    name
    for name in (
        "header_offset",
        "compress_size",
        "file_size",
        "CRC",
        "compress_type",
        "flag_bits",
        "_end_offset",
    )
    if hasattr(ZipInfo, name)
)


class BadMemberError(Exception):
    """An archive entry that cannot or must not be unpacked. The ``cause`` is a key of ``MEMBER_FLAWS``."""

    def __init__(self, cause: str) -> None:
        super().__init__(cause)
        self.cause = cause


class Entry(NamedTuple):
    """A file in an archive: its place among all entries, its exact name, and its directory record."""

    position: int
    name: str
    info: ZipInfo

    @property
    def encrypted(self) -> bool:
        return bool(self.info.flag_bits & 1)

    @property
    def unsafe(self) -> bool:
        return self.name.startswith("/") or ".." in self.name.split("/")

    @property
    def locator(self) -> str:
        """The directory record as text, which can be handed to another task."""
        return ",".join(str(getattr(self.info, name)) for name in _LOCATOR_FIELDS)

    @classmethod
    def located(cls, name: str, locator: str) -> "Entry":
        """The entry that a ``locator`` stands for. Its position isn't known."""
        info = ZipInfo(name)
        for field, value in zip(_LOCATOR_FIELDS, locator.split(",")):
            setattr(info, field, int(value))
        return cls(-1, name, info)


class DirectAccessZip(ZipFile):
    """An archive whose directory isn't read, so that reading a few located entries of a huge one is cheap."""

    def _RealGetContents(self) -> None:
        pass


def open_zip(stream: BinaryIO) -> ZipFile | None:
    """The archive in a seekable stream, or None if it isn't a readable ZIP."""
    try:
        return ZipFile(stream)
    except _CORRUPT_ZIP_ERRORS:
        return None


def list_entry_names(archive: ZipFile) -> list[str]:
    """All entry names in archive order, as written: ``namelist`` would normalise some of them."""
    return [info.orig_filename for info in archive.infolist()]


def list_file_entries(archive: ZipFile) -> list[Entry]:
    """The entries that aren't directories, in archive order."""
    entries = (
        Entry(position, info.orig_filename, info)
        for position, info in enumerate(archive.infolist())
    )
    return [entry for entry in entries if not entry.name.endswith("/")]


def index_entries_by_name(archive: ZipFile) -> dict[str, Entry]:
    """The entry that each file name is read as, which is its last, in the order the names first occur."""
    return {entry.name: entry for entry in list_file_entries(archive)}


def decompress_entry(
    archive: ZipFile, entry: Entry, piece_bytes: int = PIECE_BYTES
) -> Iterator[bytes]:
    """An entry's bytes, piece by piece. Raises ``BadMember`` if it is encrypted or corrupt."""
    if entry.encrypted:
        raise BadMemberError("encrypted")
    try:
        if entry.info.compress_type in (ZIP_BZIP2, ZIP_LZMA):
            yield from _decompress_bounded(archive, entry.info, piece_bytes)
            return
        with archive.open(entry.info) as stream:
            while piece := stream.read(piece_bytes):
                yield piece
    except _CORRUPT_ZIP_ERRORS as error:
        raise BadMemberError("corrupt") from error


def read_member(archive: ZipFile, entry: Entry) -> Iterator[bytes]:
    """Like ``inflate``, but also refuses an unsafe name."""
    if entry.unsafe:
        raise BadMemberError("unsafe_name")
    return decompress_entry(archive, entry)


def _decompress_bounded(
    archive: ZipFile, info: ZipInfo, piece_bytes: int
) -> Iterator[bytes]:
    """The pieces of a bzip2 or LZMA entry, cut off at its declared size and checked against its CRC.

    For these two methods ``zipfile`` limits only the bytes that go in, and a few kilobytes may stand for gigabytes.
    """
    as_stored = copy(info)
    as_stored.compress_type, as_stored.file_size, as_stored.CRC = (
        ZIP_STORED,
        info.compress_size,
        None,
    )
    piece, left, crc = b"", info.file_size, 0
    with archive.open(as_stored) as stream:
        codec, compressed = _create_decompressor(
            info.compress_type, stream.read1(PIECE_BYTES)
        )
        while compressed or not codec.needs_input:
            data = codec.decompress(compressed, piece_bytes - len(piece))[:left]
            piece, left, crc = piece + data, left - len(data), zlib.crc32(data, crc)
            if len(piece) == piece_bytes:
                yield piece
                piece = b""
            if codec.eof:
                break
            compressed = (
                stream.read1(PIECE_BYTES) if left and codec.needs_input else b""
            )
    if crc != info.CRC:
        raise BadZipFile("the CRC does not match")
    if piece:
        yield piece


def _create_decompressor(
    method: int, start: bytes
) -> tuple[bz2.BZ2Decompressor | lzma.LZMADecompressor, bytes]:
    """The decompressor for an entry that begins with ``start``, and what is left of these bytes for it to read."""
    if method == ZIP_BZIP2:
        return bz2.BZ2Decompressor(), start
    # LZMA data follows a version, the length of its settings, and these settings. An empty file may have none of it.
    header_bytes = 4 + int.from_bytes(start[2:4], "little")
    if len(start) <= header_bytes:
        return lzma.LZMADecompressor(), b""
    bits, dict_size = struct.unpack("<BI", start[4:header_bytes])
    options = {
        "id": lzma.FILTER_LZMA1,
        "lc": bits % 9,
        "lp": bits // 9 % 5,
        "pb": bits // 45,
        "dict_size": dict_size,
    }
    return (
        lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=[options]),
        start[header_bytes:],
    )
