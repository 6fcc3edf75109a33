"""Streaming ingestion. Each micro-batch runs the same steps as the batch jobs, so replays are idempotent.

Deduplication relies on the target tables, so these queries are stateless and can alternate with the
batch jobs on the same store. ``widen`` enables schema evolution, adding a column for each undeclared
field in whichever batch it first appears.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchlytics.ingest.match_lists import mentions, find_new_matches
from matchlytics.ingest.responses import get_corrupt_lines
from matchlytics.plans import roster
from matchlytics.plans.match_ingest import ingest_matches
from matchlytics.plans.matches import cohort_games
from matchlytics.plans.publishing import publish_champion_results
from matchlytics.rules import COHORT_SIZE
from matchlytics.schemas import TEXT, build_struct
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import (
    LADDER_FEED,
    MATCH_FEED,
    MATCH_LIST_FEED,
    PROFILE_FEED,
    Landing,
)
from matchlytics.sources.store import Store
from matchlytics.sources.tables import AppendTable, create_if_missing
from matchlytics.streaming.runtime import start


def start_ladder_ingest(
    landing: Landing,
    store: Store,
    interval: str | None = None,
    cohort_size: int = COHORT_SIZE,
    widen: bool = False,
) -> StreamingQuery:
    """Append ladder snapshots as they arrive and republish the current ladder."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        roster.ingest_ladders(store, batch_df, widen=widen)
        roster.publish_current_ladder(store, store.ladder.read(), cohort_size)

    responses_df = landing.stream(LADDER_FEED, keep_damaged=True)
    return start(
        responses_df, store, roster.LADDER_CHECKPOINT, process_batch, interval=interval
    )


def start_profile_ingest(
    landing: Landing,
    store: Store,
    interval: str | None = None,
    cohort_size: int = COHORT_SIZE,
    widen: bool = False,
) -> StreamingQuery:
    """Upsert profiles, which may arrive out of order, and republish the player name lookup."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        roster.upsert_profiles(store, batch_df, widen=widen, in_any_order=True)
        roster.publish_player_lookup(store, store.profiles.read(), cohort_size)

    return start(
        landing.stream(PROFILE_FEED, keep_damaged=True),
        store,
        "profile_ingest",
        process_batch,
        interval=interval,
    )


def start_match_ingest(
    landing: Landing,
    store: Store,
    interval: str | None = None,
    cohort_size: int = COHORT_SIZE,
    widen: bool = False,
) -> StreamingQuery:
    """Insert new matches as they arrive and republish the champion results.

    A micro-batch that adds no rows skips publishing, unless it is the first since the query started: that one
    may be replaying a batch that was interrupted before publishing.
    """
    last_published_batch_id = None

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal last_published_batch_id
        ingest_matches(store, batch_df, widen=widen)
        if (
            last_written_batch_id := store.participants.last_batch()
        ) != last_published_batch_id:
            publish_champion_results(store, cohort_games(store, cohort_size))
            last_published_batch_id = last_written_batch_id

    create_if_missing(store.profiles)
    return start(
        landing.stream(MATCH_FEED, keep_damaged=True),
        store,
        "match_ingest",
        process_batch,
        interval=interval,
    )


def start_match_discovery(
    landing: Landing, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Add match IDs from incoming match lists to :func:`fetch_queue`, skipping those already stored or queued."""
    queue = fetch_queue(store)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if landing.has_lines:
            store.rejects(MATCH_LIST_FEED).insert_ignore(get_corrupt_lines(batch_df))
        with Scratch(store.spark) as scratch:
            queue.insert_ignore(
                find_new_matches(mentions(batch_df), store.headers.read(), scratch)
            )

    create_if_missing(store.headers)
    create_if_missing(queue)
    responses_df = landing.stream(MATCH_LIST_FEED, keep_damaged=True)
    return start(
        responses_df, store, "match_discovery", process_batch, interval=interval
    )


def fetch_queue(store: Store) -> AppendTable:
    """Return the table of unique matches for the collector to fetch, each with a player whose list included it."""
    return AppendTable(
        store.root / "fetch_queue", build_struct(matchId=TEXT, puuid=TEXT), ("matchId",)
    )
