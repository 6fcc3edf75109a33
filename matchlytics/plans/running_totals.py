"""Per-player event totals, updated incrementally per batch instead of recomputed from the full history."""

from pyspark.sql import DataFrame

from matchlytics.analytics.events import merge_event_totals, aggregate_event_totals
from matchlytics.sources.store import Store
from matchlytics.sources.tables import VersionedTable

RUNNING_TOTALS = "player_event_totals"


class BatchGapError(ValueError):
    """Raised when a batch arrives out of order and applying it would permanently skip an earlier batch."""


def add_batch_to_totals(
    store: Store, new_participants: DataFrame, batch_number: int
) -> None:
    """Merge a batch of participant rows into the totals, creating the table if needed.

    Batch numbers must be consecutive. The batch number is used as the table version, so a batch
    replayed after a failure or by mistake is detected and skipped.
    """
    table = _table(store)
    batch_totals = aggregate_event_totals(new_participants, "puuid")
    current_version = table.version()
    if current_version is None:
        table.write(batch_totals, batch_number)
    elif batch_number == current_version + 1:
        table.write(
            merge_event_totals(table.read(), batch_totals, "puuid"), batch_number
        )
    elif batch_number > current_version:
        raise BatchGapError(
            f"batch {batch_number} was offered, but the totals end with batch {current_version}"
        )


def initialize_totals(store: Store) -> None:
    """Backfill the totals from the stored rows once. Every subsequent ingest keeps them up to date."""
    if not _table(store).exists():
        add_batch_to_totals(
            store, store.participants.read(), store.participants.last_batch()
        )
    sync_totals(store)


def sync_totals(store: Store) -> None:
    """Apply any participant batches missing from the totals. No-op if the totals are not initialized."""
    if (current_version := _table(store).version()) is not None:
        for batch_number in range(
            current_version + 1, store.participants.last_batch() + 1
        ):
            add_batch_to_totals(
                store, store.participants.read_batch(batch_number), batch_number
            )


def read_totals(store: Store) -> DataFrame:
    return _table(store).read()


def _table(store: Store) -> VersionedTable:
    return VersionedTable(store.root / RUNNING_TOTALS)
