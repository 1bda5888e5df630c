"""File-based leases that prevent concurrent job runs on the same destination."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from devicetrail.filesystem import Location

LEASE_SECONDS = 60

_RENEWALS_PER_LEASE = 4


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds a lease on the same destination."""


@contextmanager
def exclusive(
    destination: Location, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold a lease on the destination within the context, or raise if another run holds one.

    Each run creates its own lease file before checking for others, so if two start concurrently at
    least one aborts. A heartbeat thread renews the file while the run is active. The lease of a
    killed run expires after ``lease_seconds``, so no cleanup is needed.
    """
    lease_dir = destination / "_leases"
    lease_file = lease_dir.private_child("run")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / _RENEWALS_PER_LEASE):
            lease_file.touch()

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        lease_file.touch()
        renewal_times = lease_dir.modification_times()
        now = renewal_times.pop(lease_file.name)
        if any(
            now - renewed_at < lease_seconds for renewed_at in renewal_times.values()
        ):
            raise AlreadyRunningError(f"another run is active in {destination.path}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.remove()
