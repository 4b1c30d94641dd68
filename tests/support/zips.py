"""Build valid and deliberately corrupted ZIP archives for tests."""

import io
import struct
import warnings
import zipfile


def make_zip(*entries, corrupt=(), encrypted=(), compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP from ``(name, content)`` entries, setting a bad CRC or the encryption flag at the given indices."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
        central_directory_offset = buffer.tell()
    data = bytearray(buffer.getvalue())
    header_offset = central_directory_offset
    for index in range(len(entries)):
        if index in encrypted:
            data[header_offset + 8] |= 1
        if index in corrupt:
            data[header_offset + 16] ^= 0xFF
        header_offset += 46 + sum(struct.unpack_from("<HHH", data, header_offset + 28))
    return bytes(data)
