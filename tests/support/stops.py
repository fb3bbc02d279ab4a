"""Fault injection: fail a job after a table's files are written but before they are committed."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from loadbay.sources.folders import Folder
from loadbay.sources.schemas import Table

_folders_to_fail: set[str] = set()


@contextmanager
def stoppable_writes():
    """Patch `Folder.touch` so `stopped_before_committing` can inject failures in any thread."""
    original_touch = Folder.touch

    def touch_or_fail(folder: Folder, name: str) -> None:
        if folder.path in _folders_to_fail:
            raise RuntimeError("stopped by the test")
        original_touch(folder, name)

    with patch.object(Folder, "touch", touch_or_fail):
        yield


@contextmanager
def stopped_before_committing(store, table: Table):
    """Fail the next commit to the table and assert that the block raises the injected error."""
    table_path = f"{store}/{table.name}"
    _folders_to_fail.add(table_path)
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        _folders_to_fail.remove(table_path)


def corrupt_files(folder, pattern: str = "*.parquet") -> None:
    """Corrupt the matching files under a folder to verify that a job does not read them."""
    paths = list(Path(folder).rglob(pattern))
    assert paths
    for path in paths:
        path.write_bytes(b"not to be read")
