"""File-based leases that enforce a single writer per table."""

import random
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gatherlake.sources.files import FileSystem

LEASE_SECONDS = 90


class TableBusyError(RuntimeError):
    """Another job is writing to one of the tables."""


class LeaseLostError(RuntimeError):
    """The job's lease has expired or was deleted, so another job may be writing."""


@contextmanager
def exclusive(
    spark: SparkSession,
    location: str,
    tables: Sequence[str],
    *,
    patience: float = 0,
    seconds: float = LEASE_SECONDS,
) -> Iterator[Callable[[], None]]:
    """Acquire an exclusive lease on ``tables`` under ``location``.

    Raises :class:`TableBusyError` if the lease is still unavailable after ``patience`` seconds.

    Each job writes its own lease file and then checks for conflicts. This needs no atomic create,
    so it works on object stores. A background thread renews the lease. If the job is killed, the
    lease expires after ``seconds``, so a retry needs no manual cleanup.

    Call the yielded function just before committing any output. It raises :class:`LeaseLostError`
    if the lease has expired at any point or its file is missing.
    """
    fs = FileSystem(spark, location)
    lease_dir, name = f"{location}/_claims", "-".join([uuid.uuid4().hex, *tables])
    lease_path, app_id = f"{lease_dir}/{name}", spark.sparkContext.applicationId
    deadline = time.monotonic() + patience
    fs.write_text(lease_path, app_id)
    while conflict := _find_conflicting_lease(
        fs.modification_times(lease_dir), name, seconds
    ):
        fs.remove_file(lease_path)
        if time.monotonic() >= deadline:
            raise TableBusyError(f"Another job is writing; see {lease_dir}/{conflict}")
        time.sleep(random.uniform(0, seconds / 6))
        fs.write_text(lease_path, app_id)

    released, renewed_at, renewal_error = threading.Event(), time.monotonic(), None

    def is_expired() -> bool:
        return time.monotonic() - renewed_at >= seconds

    def renew_lease() -> None:
        nonlocal renewed_at, renewal_error
        while not released.wait(seconds / 6) and not is_expired():
            started_at = time.monotonic()
            try:
                fs.write_text(lease_path, app_id)
            except Exception as error:
                renewal_error = error
            else:
                renewed_at = renewed_at if is_expired() else started_at

    def check_lease() -> None:
        if is_expired() or not fs.exists(lease_path):
            raise LeaseLostError(
                f"The claim {lease_path} is no longer valid"
            ) from renewal_error

    renewal_thread = threading.Thread(
        target=renew_lease, name="lease-renewal", daemon=True
    )
    renewal_thread.start()
    try:
        yield check_lease
    finally:
        released.set()
        renewal_thread.join()
        fs.remove_file(lease_path)


def _find_conflicting_lease(
    mtimes: Mapping[str, float], own_lease: str, ttl: float
) -> str | None:
    """Find another active lease on any of the same tables, using only the file system's clock."""
    for lease, mtime in mtimes.items():
        shared_tables = set(lease.split("-")) & set(own_lease.split("-"))
        if lease != own_lease and shared_tables and mtimes[own_lease] - mtime < ttl:
            return lease
    return None
