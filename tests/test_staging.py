"""Writers use separate staging directories to avoid contention."""

import os
from pathlib import Path

from tests.support.tables import read_store_files


def test_each_process_uses_separate_staging_directory(store, monkeypatch):
    staging_dirs = set()

    def generate_chunks():
        staging_dirs.update(
            path.parent
            for path in Path(store.root).glob("wardlake-staging-*/**/*")
            if path.is_file()
        )
        yield b"x"

    with store.staged() as staged_store, monkeypatch.context() as patcher:
        for pid in (1, 2):
            patcher.setattr(os, "getpid", lambda pid=pid: pid)
            staged_store.put("ward", str(pid), generate_chunks())
    assert len(staging_dirs) == 2
    assert read_store_files(store) == {"ward/1": b"x", "ward/2": b"x"} and os.listdir(
        store.root
    ) == ["ward"]
