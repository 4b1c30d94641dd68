"""Column expressions for sizes in bytes and MiB."""

from pyspark.sql import Column
from pyspark.sql.functions import col, octet_length, rint, shiftright

MIB_BITS = 20
MIB = 1 << MIB_BITS


def byte_length(content: str) -> Column:
    """Return the byte length of a binary column as a bigint."""
    return octet_length(content).cast("bigint")


def bytes_to_mib(size_bytes: str) -> Column:
    """Convert a byte count to MiB, rounded half-even to one decimal place.

    Only the remainder below one MiB is rounded in floating point, so the rounding is exact at any size.
    """
    tenths = shiftright(size_bytes, MIB_BITS) * 10 + rint(
        col(size_bytes) % MIB * 10 / MIB
    )
    return tenths / 10
