"""Compute a payload's size and digest inside a task without loading it all into memory."""

import hashlib
from collections.abc import Iterable


def compute_size_and_digest(chunks: Iterable[bytes], algorithm: str) -> tuple[int, str]:
    """Return the total size of the chunks in bytes and their lowercase hex digest."""
    size = 0
    digest = hashlib.new(algorithm, usedforsecurity=False)
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()
