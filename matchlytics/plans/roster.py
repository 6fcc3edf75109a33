"""Daily roster job: ingest ladder snapshots, then upsert the profiles of the latest ladder players."""

from datetime import datetime

from pyspark.sql import DataFrame

from matchlytics.analytics.cohort import Cohort, current_ladder, player_lookup
from matchlytics.concurrency import run_concurrently
from matchlytics.ingest.drift import with_entry_extras, with_profile_extras
from matchlytics.ingest.responses import rejected, stage_responses
from matchlytics.ingest.roster import (
    judge_ladders,
    judge_profiles,
    ladder_rows,
    merge_profiles,
    profile_rows,
)
from matchlytics.operators.joins import SizedFrame
from matchlytics.plans.rejects import quarantine_corrupt_lines
from matchlytics.plans.widening import Widening
from matchlytics.rules import COHORT_SIZE
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import LADDER_FEED, PROFILE_FEED, Landing
from matchlytics.sources.store import LADDER, PROFILES, Store
from matchlytics.sources.tables import create_if_missing
from matchlytics.streaming.runtime import start

# Names of the published results, and of the checkpoint that tracks ingested ladder files.
RANKING_TABLE = "ranking_table"
PLAYER_LOOKUP = "player_lookup"
LADDER_CHECKPOINT = "ladder_ingest"


def refresh_roster(
    landing: Landing,
    store: Store,
    cohort_size: int = COHORT_SIZE,
    run_time: datetime | None = None,
    *,
    widen: bool = False,
) -> None:
    """Run the full roster job. Every step is idempotent, so a failed run can be restarted from the beginning.

    ``widen`` enables schema evolution: undeclared fields of new ladder entries and new players are added as columns.
    """
    quarantine_corrupt_lines(landing, store, PROFILE_FEED)
    ingest_unseen_ladder_files(landing, store, widen=widen)
    ladder_cohort = Cohort.of_ladder(store.ladder.read(), cohort_size)
    run_concurrently(
        store.spark,
        lambda: publish_current_ladder(
            store, store.ladder.read(), cohort_size, run_time
        ),
        lambda: upsert_profiles(
            store,
            ladder_cohort.restrict(landing.read(PROFILE_FEED), "request_key"),
            widen=widen,
        ),
    )
    publish_player_lookup(store, store.profiles.read(), cohort_size, run_time)


def ingest_unseen_ladder_files(
    landing: Landing, store: Store, *, widen: bool = False
) -> None:
    """Ingest files not yet processed by a previous run or the ladder stream, regardless of response age.

    A single-file feed cannot receive new files, so it is read in full.
    """
    if not landing.folder(LADDER_FEED).is_folder():
        quarantine_corrupt_lines(landing, store, LADDER_FEED)
        ingest_ladders(store, landing.read(LADDER_FEED), widen=widen)
        return

    def process_batch(responses: DataFrame, _batch_id: int) -> None:
        ingest_ladders(store, responses, widen=widen)

    create_if_missing(store.ladder)
    start(
        landing.stream(LADDER_FEED, keep_damaged=True),
        store,
        LADDER_CHECKPOINT,
        process_batch,
    ).awaitTermination()


def ingest_ladders(store: Store, responses: DataFrame, *, widen: bool = False) -> None:
    """Append new ladder entries. Existing rows are never updated."""
    widening = Widening.of(store, LADDER, widen)
    validated = judge_ladders(responses)
    with Scratch(store.spark) as scratch:
        staged = stage_responses(
            with_entry_extras(validated) if widening.needs_extras else validated,
            scratch,
        )

        def append() -> None:
            if (
                new_rows := store.ladder.lacks(ladder_rows(staged), scratch)
            ) is not None:
                store.ladder.append(widening.apply(new_rows, scratch), widen=widen)

        run_concurrently(
            store.spark,
            append,
            lambda: store.rejects(LADDER_FEED).insert_ignore(rejected(staged)),
        )


def upsert_profiles(
    store: Store,
    responses: DataFrame,
    *,
    widen: bool = False,
    in_any_order: bool = False,
) -> None:
    """Upsert profiles into a new table version; readers see the previous version until the write completes.

    ``in_any_order`` is passed to :func:`merge_profiles`. If the batch's ids are small enough to broadcast,
    players absent from the batch are copied without a shuffle.
    """
    create_if_missing(store.profiles)
    widening = Widening.of(store, PROFILES, widen)
    validated = judge_profiles(responses)
    with Scratch(store.spark) as scratch:
        staged = stage_responses(
            with_profile_extras(validated) if widening.needs_extras else validated,
            scratch,
        )

        def merge() -> None:
            to_merge, unchanged = split_profiles(store.profiles.read_wide(), staged)
            merged = widening.apply(
                merge_profiles(to_merge, staged, in_any_order=in_any_order), scratch
            )
            store.profiles.write(
                merged.unionByName(unchanged, allowMissingColumns=True)
            )

        run_concurrently(
            store.spark,
            merge,
            lambda: store.rejects(PROFILE_FEED).insert_ignore(rejected(staged)),
        )


def split_profiles(stored: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored profiles into those to merge with the staged responses and those known to be unaffected."""
    batch_keys = SizedFrame.of(profile_rows(staged).select("puuid"))
    if not batch_keys.fits_broadcast:
        return stored, stored.limit(0)
    return stored.join(batch_keys.join_side, "puuid", "left_semi"), stored.join(
        batch_keys.join_side, "puuid", "left_anti"
    )


def publish_current_ladder(
    store: Store,
    ladder: DataFrame,
    cohort_size: int = COHORT_SIZE,
    run_time: datetime | None = None,
) -> DataFrame:
    return store.publish(RANKING_TABLE, current_ladder(ladder, cohort_size), run_time)


def publish_player_lookup(
    store: Store,
    profiles: DataFrame,
    cohort_size: int = COHORT_SIZE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the lookup table so that players who have left the cohort are removed."""
    return store.publish(PLAYER_LOOKUP, player_lookup(profiles, cohort_size), run_time)
