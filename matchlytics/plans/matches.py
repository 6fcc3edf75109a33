"""Hourly match job: find the cohort's new matches, ingest them, and rebuild all derived outputs."""

from datetime import datetime

from pyspark.sql import DataFrame

from matchlytics.analytics.cohort import Cohort
from matchlytics.ingest.match_lists import mentions, find_new_matches
from matchlytics.ingest.responses import filter_by_request_keys
from matchlytics.operators.balance import repartition_scan_if_needed
from matchlytics.operators.joins import broadcast_if_small
from matchlytics.plans.match_ingest import ingest_matches
from matchlytics.plans.publishing import publish_match_outputs
from matchlytics.plans.rejects import quarantine_corrupt_lines
from matchlytics.rules import COHORT_SIZE
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import MATCH_FEED, MATCH_LIST_FEED, Landing
from matchlytics.sources.store import Store

MATCHES_TO_FETCH = "matches_to_fetch"


def refresh_matches(
    landing: Landing,
    store: Store,
    cohort_size: int = COHORT_SIZE,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
    widen: bool = False,
) -> None:
    """Run the match job end to end. ``strict`` and ``widen`` are passed to :func:`ingest_matches`.

    Results are rebuilt even if there are no new matches, because the cohort may have changed or an earlier
    run may have failed before publishing.
    """
    store.create_missing_tables()
    quarantine_corrupt_lines(landing, store, MATCH_LIST_FEED, MATCH_FEED)
    cohort = Cohort.of_profiles(store.profiles.read(), cohort_size)
    requested_ids_df = list_matches_to_fetch(
        store, landing.read(MATCH_LIST_FEED), cohort, store.headers.read()
    )
    responses_df = repartition_scan_if_needed(
        filter_by_request_keys(
            landing.scan(MATCH_FEED), broadcast_if_small(requested_ids_df)
        )
    )
    ingest_matches(store, responses_df, strict=strict, widen=widen, sifted=True)
    publish_match_outputs(
        store, cohort.restrict(store.participants.read_wide()), run_time
    )


def list_matches_to_fetch(
    store: Store, match_lists_df: DataFrame, cohort: Cohort, headers_df: DataFrame
) -> DataFrame:
    """Publish the IDs of the cohort's latest matches that have no header yet, for the collector to fetch."""
    with Scratch(store.spark) as scratch:
        new_matches_df = find_new_matches(
            mentions(cohort.restrict(match_lists_df, "request_key")),
            headers_df,
            scratch,
        )
        return store.result(MATCHES_TO_FETCH).write(new_matches_df.select("matchId"))


def cohort_games(
    store: Store, cohort_size: int = COHORT_SIZE, *, wide: bool = False
) -> DataFrame:
    """Return the cohort's stored participant rows, including columns added by schema evolution if ``wide`` is set."""
    participants_df = (
        store.participants.read_wide() if wide else store.participants.read()
    )
    return Cohort.of_profiles(store.profiles.read(), cohort_size).restrict(
        participants_df
    )
