"""Lease-based single-writer lock, implemented with lock files in the warehouse's storage."""

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import timedelta

from py4j.protocol import Py4JError

from tillbook.errors import LostLockError, WarehouseBusyError
from tillbook.runtime.files import SharedPath

log = logging.getLogger(__name__)

LEASE = timedelta(minutes=3)

_RENEWALS_PER_LEASE = 6


class _LockClaim:
    """A run's lock file and the deadline until which its lease is guaranteed to be valid."""

    def __init__(self, folder: SharedPath, lease: timedelta):
        self.name = uuid.uuid4().hex
        self.folder, self.file = folder, folder / self.name
        self.interval = lease.total_seconds() / _RENEWALS_PER_LEASE
        self._valid_until = float("inf")
        self.renew()

    def is_valid(self) -> bool:
        return time.monotonic() < self._valid_until

    def renew(self) -> None:
        """Extend the lease, unless it expired before the lock file write completed."""
        started_at = time.monotonic()
        self.file.write_text()
        if self.is_valid():
            self._valid_until = started_at + self.interval * (_RENEWALS_PER_LEASE - 1)


_held_locks: ContextVar[tuple[_LockClaim, ...]] = ContextVar("held_locks", default=())


@contextmanager
def run_lock(
    folder: SharedPath, patience: timedelta = timedelta(0), lease: timedelta = LEASE
) -> Iterator[None]:
    """Hold the lock in ``folder``, or raise ``WarehouseBusyError`` if it is not acquired within ``patience``.

    Each run writes its lock file before checking for others, so two runs can never both acquire the lock.
    The lock is reentrant and is renewed while held. A lock file left by a killed run is ignored once
    it is older than ``lease``, so retries need no manual cleanup.
    """
    if any(claim.folder.uri == folder.uri for claim in _held_locks.get()):
        yield
        return
    deadline = time.monotonic() + patience.total_seconds()
    while (claim := _try_acquire_lock(folder, lease)) is None:
        if time.monotonic() >= deadline:
            raise WarehouseBusyError(f"another run holds the lock in {folder.uri}")
        time.sleep(random.uniform(0.5, 2))
    token = _held_locks.set((*_held_locks.get(), claim))
    try:
        with _auto_renew_lease(claim):
            yield
    finally:
        _held_locks.reset(token)
        claim.file.remove()


def require_held_locks() -> None:
    """Raise ``LostLockError`` if any lock acquired by this run has expired. Called before every table write."""
    for claim in _held_locks.get():
        if not claim.is_valid():
            raise LostLockError(
                f"the lock in {claim.folder.uri} could not be renewed in time"
            )


def _try_acquire_lock(folder: SharedPath, lease: timedelta) -> _LockClaim | None:
    claim = _LockClaim(folder, lease)
    lock_mtimes = folder.modification_times()
    expiry_cutoff = lock_mtimes.pop(claim.name) - lease.total_seconds()
    if all(mtime <= expiry_cutoff for mtime in lock_mtimes.values()):
        return claim
    claim.file.remove()
    return None


@contextmanager
def _auto_renew_lease(claim: _LockClaim) -> Iterator[None]:
    stop_event = threading.Event()

    def renew_until_stopped() -> None:
        while not stop_event.wait(claim.interval) and claim.is_valid():
            try:
                claim.renew()
            except (OSError, Py4JError) as error:
                log.warning("could not renew the lock, and will try again: %s", error)

    thread = threading.Thread(
        target=renew_until_stopped, name="tillbook-lock", daemon=True
    )
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
