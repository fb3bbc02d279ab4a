"""Lease-based file locks that prevent concurrent writes to the same stored tables."""

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from loadbay.sources.folders import Folder

# A lease that has not been renewed for this long expires, and its job is presumed dead.
LEASE_SECONDS = 300


class LockBusyError(RuntimeError):
    """Another job holds the lock."""


@contextmanager
def exclusive(folder: Folder, wait_seconds: float = 0) -> Iterator[None]:
    """Hold the folder's lock for the block, or raise `LockBusyError` after `wait_seconds`.

    A job writes its lease file before checking for others, so if two jobs race, at least one
    sees the other. This needs no atomic operation, so it also works on object stores.
    """
    deadline = time.monotonic() + wait_seconds
    backoff_seconds = 0.05
    while (lease_file := _try_acquire(folder)) is None:
        if time.monotonic() >= deadline:
            raise LockBusyError(f"another job holds {folder.path}")
        time.sleep(random.uniform(backoff_seconds, 2 * backoff_seconds))
        backoff_seconds = min(1.5 * backoff_seconds, 1)

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 5):
            folder.touch(lease_file)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        folder.discard(lease_file)


def _try_acquire(folder: Folder) -> str | None:
    lease_file = folder.new_name("claim")
    folder.touch(lease_file)
    lease_mtimes = folder.modification_times()
    now = lease_mtimes.pop(lease_file)
    if any(now - renewed_at < LEASE_SECONDS for renewed_at in lease_mtimes.values()):
        folder.discard(lease_file)
        return None
    return lease_file
