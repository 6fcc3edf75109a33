"""Match ingestion: quarantine, participant and header appends, schema evolution, and repair of partial matches."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from matchlytics.concurrency import run_concurrently
from matchlytics.ingest.drift import with_player_extras
from matchlytics.ingest.match_batch import MatchBatch, drop_stored_matches
from matchlytics.ingest.matches import judge_matches, pruned_match_schema
from matchlytics.ingest.responses import accepted, rejected, stage_responses
from matchlytics.operators.joins import SizedFrame
from matchlytics.plans.running_totals import sync_totals
from matchlytics.plans.widening import Widening
from matchlytics.rules import MATCH_SIZE, RANKED_QUEUE
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import MATCH_FEED
from matchlytics.sources.store import PARTICIPANTS, Store
from matchlytics.sources.tables import create_if_missing, create_empty_df

log = logging.getLogger(__name__)


class InvalidDocumentsError(ValueError):
    """Raised when a strict run finds invalid match documents. They are in the rejects table, and no match is stored."""


def ingest_matches(
    store: Store,
    responses_df: DataFrame,
    *,
    strict: bool = False,
    widen: bool = False,
    sifted: bool = False,
    between_writes: Callable[[], None] | None = None,
) -> DataFrame:
    """Append new valid matches to the participant and header tables, and return the added participant rows.

    The header is a match's commit marker, so participants are written first. If a run fails between the two
    writes, the matches still count as new, and the next run adds their headers without duplicating participants.
    ``between_writes`` is called at that point, as a hook for fault injection.

    Every existing column of the participant table is populated. ``widen`` also adds a column for each unknown field.
    ``sifted`` indicates that responses to requests for stored matches have already been filtered out.
    """
    create_if_missing(store.headers)
    create_if_missing(store.participants)
    widening = Widening.of(store, PARTICIPANTS, widen)
    validated_df = judge_matches(responses_df)
    if not sifted:
        validated_df = drop_stored_matches(
            validated_df, responses_df, store.headers.read()
        )
    with Scratch(store.spark) as scratch:
        batch = take_in(
            store,
            with_player_extras(validated_df) if widening.needs_extras else validated_df,
            scratch,
            strict=strict,
        )
        if batch.chosen.count:
            participants_df = widening.apply(
                batch.new_participants(store.participants.read()), scratch
            )
            added_df = store.participants.append(participants_df, widen=widen)
            if between_writes:
                between_writes()
            store.headers.append(batch.headers())
        else:
            added_df = create_empty_df(store.spark, store.participants.wide_schema())
    sync_totals(store)
    log.info("stored %d new matches", batch.chosen.count)
    return added_df


def take_in(
    store: Store, validated_df: DataFrame, scratch: Scratch, *, strict: bool = False
) -> MatchBatch:
    """Stage the responses so they are parsed once, quarantine the rejected ones, and return the batch of new matches."""
    staged = stage_responses(validated_df, scratch)
    _, batch = run_concurrently(
        store.spark,
        lambda: _quarantine(store, staged, strict),
        lambda: MatchBatch.unseen(staged, store.headers.read(), scratch),
    )
    return batch


def quarantine_matches(
    store: Store, responses_df: DataFrame, *, strict: bool = False
) -> None:
    """Validate the documents of successful responses and quarantine the invalid ones, without ingesting any matches."""
    with Scratch(store.spark) as scratch:
        invalid_df = rejected(
            judge_matches(accepted(responses_df), pruned_match_schema())
        )
        _quarantine(store, scratch.save(invalid_df), strict)


def repair_partial_matches(
    store: Store, responses_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Backfill missing participant rows of stored ranked matches, which ingestion skips because they have a header.

    Returns one row per incomplete match, with its row counts before and after the repair and the response used.
    """

    def count_rows_per_match(participants_df: DataFrame) -> DataFrame:
        return participants_df.groupBy("matchId").agg(F.count("*").alias("rows"))

    stored_df = store.participants.read()
    widening = Widening.of(store, PARTICIPANTS)
    partial_matches = SizedFrame.saved(
        store.headers.read()
        .filter(col("queueId") == RANKED_QUEUE)
        .join(count_rows_per_match(stored_df), "matchId", "left")
        .select("matchId", zeroifnull("rows").alias("rows_before"))
        .filter(col("rows_before") < MATCH_SIZE),
        scratch,
    )
    validated_df = judge_matches(accepted(responses_df)).join(
        partial_matches.join_side, "matchId", "left_semi"
    )
    batch = MatchBatch.of_all(
        stage_responses(
            with_player_extras(validated_df) if widening.needs_extras else validated_df,
            scratch,
        ),
        scratch,
    )
    store.participants.append(
        widening.apply(batch.new_participants(stored_df), scratch)
    )
    sync_totals(store)
    repaired_counts_df = count_rows_per_match(store.participants.read()).join(
        partial_matches.join_side, "matchId", "left_semi"
    )
    return (
        partial_matches.rows.join(repaired_counts_df, "matchId", "left")
        .join(batch.chosen.join_side, "matchId", "left")
        .select(
            "matchId",
            "rows_before",
            zeroifnull("rows").alias("rows_after"),
            "response_id",
        )
    )


def _quarantine(store: Store, validated_df: DataFrame, strict: bool) -> None:
    store.rejects(MATCH_FEED).insert_ignore(rejected(validated_df))
    if strict and (
        reason_counts := sorted(
            rejected(accepted(validated_df)).groupBy("reason").count().collect()
        )
    ):
        summary = ", ".join(f"{count} {reason}" for reason, count in reason_counts)
        raise InvalidDocumentsError(f"invalid match documents: {summary}")
