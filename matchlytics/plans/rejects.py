"""Quarantine landing zone lines that cannot be parsed as responses."""

from matchlytics.ingest.responses import get_corrupt_lines
from matchlytics.sources.landing import Landing
from matchlytics.sources.store import Store


def quarantine_corrupt_lines(landing: Landing, store: Store, *feeds: str) -> None:
    """Add truncated or malformed lines of JSON ``feeds`` to their rejects tables. These lines match no job's requests."""
    if landing.has_lines:
        for feed in feeds:
            store.rejects(feed).insert_ignore(
                get_corrupt_lines(landing.scan(feed, keep_damaged=True))
            )
