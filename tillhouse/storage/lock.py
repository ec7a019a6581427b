"""A lease-based exclusive write lock on a directory, using only the file system.

A writer creates a lease, then checks for other active leases. If two writers race, at least one
sees the other and backs off. A heartbeat keeps the lease active, so a killed process's lease
expires automatically. Writers therefore renew their lease again before publishing any data.
"""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from tillhouse.storage.files import Location, OwnedFolder

log = logging.getLogger(__name__)

LEASE_SECONDS = 120
_HEARTBEAT = "heartbeat"


class LakeBusyError(RuntimeError):
    """Raised when another job is, or may be, writing to the same lake."""


class Lease:
    """A writer's lease on the lock. An expired lease cannot be renewed."""

    def __init__(self, lease_dir: Location) -> None:
        self._heartbeat = lease_dir / _HEARTBEAT
        self._lapsed = False
        self._renewing = threading.Lock()

    def renew(self) -> None:
        """Extend the lease, or raise if it expired and another writer may have taken the lock."""
        with self._renewing:
            if not self._lapsed and self._heartbeat.exists():
                last_heartbeat = self._heartbeat.modified_at()
                self._heartbeat.write_text("")
                if self._heartbeat.modified_at() - last_heartbeat < LEASE_SECONDS:
                    return
            self._lapsed = True
            raise LakeBusyError(f"the claim {self._heartbeat.path} has lapsed")


@contextmanager
def exclusive(claims: Location, wait_seconds: float = 0) -> Iterator[Lease]:
    """Hold an exclusive lease in the `claims` directory, waiting up to `wait_seconds` for it."""
    lease_dir = _acquire_lease(claims, time.monotonic() + wait_seconds)
    lease = Lease(lease_dir)
    released = threading.Event()
    heartbeat_thread = threading.Thread(
        target=_keep_alive, args=(lease, released), daemon=True
    )
    heartbeat_thread.start()
    try:
        yield lease
    finally:
        released.set()
        heartbeat_thread.join()
        lease_dir.remove()


def _acquire_lease(claims: Location, deadline: float) -> OwnedFolder:
    while True:
        lease_dir = claims.new_folder("claim")
        (lease_dir / _HEARTBEAT).write_text("")
        expiry_cutoff = (lease_dir / _HEARTBEAT).modified_at() - LEASE_SECONDS
        all_lease_dirs = (claims / name for name in claims.names())
        if not any(
            other.path != lease_dir.path and _is_lease_active(other, expiry_cutoff)
            for other in all_lease_dirs
        ):
            return lease_dir
        lease_dir.remove()
        if time.monotonic() >= deadline:
            raise LakeBusyError(f"another job holds a claim in {claims.path}")
        time.sleep(random.uniform(0.2, 1.0))


def _is_lease_active(claim: Location, expiry_cutoff: float) -> bool:
    try:
        return (claim / _HEARTBEAT).modified_at() >= expiry_cutoff
    except Py4JJavaError:
        return (claim / _HEARTBEAT).exists()


def _keep_alive(claim: Lease, released: threading.Event) -> None:
    while not released.wait(LEASE_SECONDS / 6):
        try:
            claim.renew()
        except (Py4JJavaError, LakeBusyError) as error:
            log.warning("could not renew the claim: %s", error)
