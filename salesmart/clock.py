"""Run timestamp helpers. Jobs take the timestamp as an argument so that runs are reproducible."""

from datetime import UTC, datetime


def to_utc(ts: datetime | None = None) -> datetime:
    """Convert ``ts`` to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if ts is None:
        return datetime.now(UTC)
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def format_iso_timestamp(ts: datetime) -> str:
    """Format ``ts`` as the ISO 8601 UTC string stored in the ledger and the reject audit."""
    return to_utc(ts).replace(tzinfo=None).isoformat(timespec="microseconds")


def make_batch_name(run_ts: datetime, *parts: object) -> str:
    """Build the batch name a run uses when appending to a table. Names sort by run timestamp."""
    return "-".join([f"{to_utc(run_ts):%Y%m%dT%H%M%S%f}", *map(str, parts)])
